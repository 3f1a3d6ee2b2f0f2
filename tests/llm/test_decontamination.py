import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    find_longest_matches,
)
from holdfast.llm.queries import benchmark_contamination
from holdfast.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)

# Synthetic benchmark items, and documents that overlap with them to varying degrees.
PASSAGE = generate_words("passage", 40)
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[20:])),
    (3, "Short, item!"),
    (3, "Short, item!"),
    (4, None),
]
BENCHMARK_ITEMS += [(5, "..."), (6, "la " * 30), (7, "Été")]
ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            " ".join(PASSAGE),
            " ".join(PASSAGE[:12]),
            " ".join(PASSAGE[12:24]),
            "-\n".join(generate_words(1, 247) + PASSAGE[3:16]),
            " ".join(generate_words(2, 248) + PASSAGE[3:16]),
            " ".join(generate_words(3, 30_000) + PASSAGE[25:]),
            " ".join(PASSAGE[:20] + PASSAGE[5:30]),
            "a SHORT item and a short short item, short",
            "la " * 5_000,
            "été",
        ]
    )
)
ROWS += [(None, "short item"), (None, "clean"), ROWS[8]]


def brute_force_contamination(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words_of(item)
        size = min(len(item), 13)
        ngrams = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if item
            else ()
        )
        item_vocab = set(item)
        for start, word in enumerate(words):
            if word in item_vocab and tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 0]
    suffixes = [tokens[start : tokens.index(0, start)] for start in range(len(tokens))]
    assert [suffixes[start] for start in SuffixArray(np.array(tokens)).order] == sorted(
        filter(None, suffixes)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_overlap_matches_brute_force_for_any_block_size(spark, benchmark, block_bytes):
    actual = compute_benchmark_overlap(
        documents(spark, ROWS), benchmark, block_bytes=block_bytes
    ).collect()
    assert len(actual) == len(set(ROWS))
    assert {
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    } == {
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    }
    assert next(row.matches for row in actual if row.doc_id == 13) == [(30_000, 15)]


def test_finds_longest_matches_and_their_locations(spark, benchmark):
    rows = [
        (doc_id, text)
        for doc_id, text in reversed(ROWS)
        if doc_id is not None and len(text or "") < 5_000
    ]
    doc_words = {doc_id: words_of(text) for doc_id, text in rows}
    suffixes = [
        (doc_id, start, words[start:])
        for doc_id, words in doc_words.items()
        for start in range(len(words))
    ]
    expected = set()
    for item_id, item in BENCHMARK_ITEMS:
        for position in range(len(words_of(item))):
            query = words_of(item)[position:]
            neg_length, *loc = min(
                (-len(os.path.commonprefix([query, suffix])), *loc)
                for *loc, suffix in suffixes
            )
            expected |= (
                {(item_id, position, -neg_length, *loc)} if neg_length else set()
            )
    assert (
        set(
            map(
                tuple, find_longest_matches(documents(spark, rows), benchmark).collect()
            )
        )
        == expected
    )


def test_drops_only_contaminated_rows(spark, benchmark, nothing_fits_a_broadcast):
    df = documents(spark, ROWS)
    clean_df = drop_contaminated(df, benchmark)
    assert clean_df.schema == df.schema
    assert {row[:2] for row in clean_df.collect()} == {
        row
        for row in ROWS
        if not brute_force_contamination(row[1], BENCHMARK_ITEMS)[-1]
    }


def test_handles_empty_input(spark, benchmark):
    assert compute_benchmark_overlap(documents(spark, []), benchmark).count() == 0
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_contamination_job_matches_brute_force(spark, small_dir):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    actual = {
        row.doc_id: row[1:6]
        for row in benchmark_contamination(spark, small_dir).collect()
    }
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        n_words, n_hit, item_ids, contaminated = brute_force_contamination(
            row["text"], items
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[row["doc_id"]] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert any(metrics[-1] for metrics in actual.values())
