import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from holdfast.llm.arrays import iter_group_batches
from holdfast.llm.components import connected_components, union_components
from holdfast.llm.frames import assign_join_tiles
from holdfast.llm.words import split_letter_words, split_alphanumeric_words
from tests.llm.corpora import find_connected_components, words_of

TEXTS = st.lists(st.none() | st.text("aAbZ09 \n\0_éÉ字—🙂", max_size=40), max_size=6)


def group_words_by_text(words):
    word_strings = words.spellings().to_pylist()
    return [word_strings[start:end] for start, end in itertools.pairwise(words.bounds)]


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert group_words_by_text(split_alphanumeric_words(array)) == list(
        map(words_of, texts)
    )
    assert group_words_by_text(split_letter_words(array)) == [
        regex.findall(r"\p{L}+", (text or "").lower()) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=30)))
def test_word_hashes_are_consistent_and_collision_free(words):
    hashes = split_alphanumeric_words(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 7))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        (batch["key"][start].as_py(), end - start)
        for batch, offsets in iter_group_batches(batches, ["key"])
        for start, end in itertools.pairwise(offsets)
    ]
    assert groups == sorted(Counter(keys).items())


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_matches_reference(edges):
    union_components(roots := np.arange(20), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (7_000, 7_000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "id long, root long")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id div 2) as bucket")
    sides_by_tile = {}
    for row in assign_join_tiles(df, df, lit(1 / 32)).collect():
        sides_by_tile.setdefault((row.bucket, row.tile), ([], []))[row.is_left].append(
            row.id
        )
    pair_counts = Counter(
        pair for tile in sides_by_tile.values() for pair in itertools.product(*tile)
    )
    assert len(pair_counts) == 200**2 + 50 * 4 and set(pair_counts.values()) == {1}
    assert max(len(side) for tile in sides_by_tile.values() for side in tile) < 64
