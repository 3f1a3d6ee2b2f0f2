"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "root",
    "digest",
    "score",
    "removed",
    "document",
    "found",
    "length",
    "count",
    "words",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\n ",
    "!!! ...",
    "\x00",
    "🙂 Ünïcödé 字字字",
    "x" * 30_000,
    "one two",
)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def generate_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def mutate_words(words, seed, count):
    mutated = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        generate_words(f"edit {seed}", count),
    ):
        mutated[index] = word
    return mutated


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
