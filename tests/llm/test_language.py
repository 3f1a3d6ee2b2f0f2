import math
import random
from collections import Counter

import pytest
import regex

from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcde", "bb": "cdefé", "cc": "aeжзи"}


def generate_text(alphabet, seed, count):
    rng = random.Random(f"{alphabet} {seed}")
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(count)
    ).title()


TRAINING_EXAMPLES = [
    (lang, generate_text(alphabet, seed, 30))
    for n_examples, (lang, alphabet) in enumerate(ALPHABETS.items(), start=3)
    for seed in range(n_examples)
]


def extract_words(text):
    return regex.findall(r"\p{L}+", (text or "").lower())


def extract_ngrams(word, size):
    """Return the character n-grams of the space-padded word, or the whole word if ``size`` is 0."""
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def brute_force_language(text):
    tables = [{lang: Counter() for lang in ALPHABETS} for _ in range(6)]
    for lang, example in TRAINING_EXAMPLES:
        for size, table in enumerate(tables):
            table[lang].update(
                ngram
                for word in extract_words(example)
                for ngram in extract_ngrams(word, size)
            )
    scores = dict.fromkeys(ALPHABETS, 0.0)
    for word in extract_words(text):
        size = next(
            n
            for n in (0, 5, 4, 3, 2, 1)
            if any(
                counts.keys() & extract_ngrams(word, n) for counts in tables[n].values()
            )
        )
        unseen_prob, ngrams = 0.5 / max(
            counts.total() for counts in tables[size].values()
        ), extract_ngrams(word, size)
        for lang, counts in tables[size].items():
            total = counts.total()
            scores[lang] += sum(
                math.log(counts[ngram] / total or unseen_prob) for ngram in ngrams
            ) / len(ngrams)
    best_lang = max(scores, key=scores.get)
    confidence = 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )
    return (
        (best_lang, pytest.approx(confidence, abs=1e-5))
        if extract_words(text)
        else ("und", 0.0)
    )


def create_examples_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_examples_df(
            spark, [*TRAINING_EXAMPLES, (None, "abc abc"), ("aa", None), ("bb", "")]
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1_000, 0])
def test_predictions_match_brute_force_for_any_broadcast_limit(
    spark, model, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 — 🙂",
        "xax",
        generate_text("cdefé", 0, 5_000),
        *(generate_text("abcdeжé", n, 2) for n in range(40)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "жзи")]
    actual = identify_languages(
        documents(spark, rows), model, broadcast_bytes
    ).collect()
    assert len(actual) == len(rows) - 1
    assert {row.doc_id: row[1:] for row in actual} == {
        doc_id: brute_force_language(text) for doc_id, text in rows
    }


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_language_model(
        create_examples_df(spark, [("zz", "same words"), ("yy", "same words")])
    )
    assert identify_languages(
        documents(spark, [(1, "same")]), tied_model
    ).collect() == [(1, "yy", 0.5)]


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(create_examples_df(spark, []), max_ngram=2)
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0.0)]


def test_language_job_is_accurate_on_held_out_documents(spark, medium_dir):
    joined_df = document_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
    )
    rows = joined_df.selectExpr("held_out", "lang_pred = lang as right").collect()
    is_correct = [row.right for row in rows if row.held_out]
    assert (
        len(rows) == 1_000
        and 150 < len(is_correct) < 250
        and sum(is_correct) >= 0.97 * len(is_correct)
    )
