import itertools
import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from holdfast.llm import records
from holdfast.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from holdfast.llm.queries import sequence_packing, token_records
from holdfast.llm.tables import resolve_tokenizer_path
from holdfast.llm.tokens import DocumentEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZé字Σİ1'.,-\n\r\t\0\x1c\x85\xa0 ́🙂",
    " ",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_words(seed, seed)) for seed in range(60)),
        ]
    ),
    (3, "!!! ..."),
    (None, "no id"),
]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(BYTE_LEVEL), end_id=2)


@pytest.mark.parametrize(
    "name, prefix_space", [(BYTE_LEVEL, False), (WORD_LEVEL, False), (BYTE_LEVEL, True)]
)
def test_token_ids_match_full_text_tokenization(spark, tmp_path, name, prefix_space):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / name))
    doc_encoder = DocumentEncoder(spark, tmp_path / name, end_id=7)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = doc_encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    solution = solve_subset_sum(Counter(sorted(lengths, reverse=True)), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, size)
    )
    assert solution <= Counter(lengths) and sum(solution.elements()) == max(
        s for s in sums if s <= capacity
    )


def test_packing_plan_for_a_trillion_chunks_is_compact_and_near_optimal():
    histogram = {
        length: int(2e9 * math.exp(-length / 500)) for length in range(1, 2_049)
    }
    plan = list(plan_bins(histogram, 2_048))
    assert len(plan) < 10_000
    assert (
        sum(bins for _, bins in plan)
        <= 1.0001 * sum(length * count for length, count in histogram.items()) / 2_048
    )


def test_sequences_contain_every_document_exactly_once(spark, encoder, many_buckets):
    chunks_df = pack_documents(
        documents(spark, ROWS), encoder, capacity=128, with_ids=True
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    actual = [
        (c.doc_id, c.start, tuple(sequences[c.sequence_id][c.offset :][: c.length]))
        for c in chunks_df.collect()
    ]
    token_ids = reference_token_ids(BYTE_LEVEL, [text for _, text in ROWS], 2)
    expected = [
        (row[0], i, tuple(ids[i : i + 128]))
        for row, ids in zip(ROWS, token_ids)
        for i in range(0, len(ids), 128)
    ]
    total_tokens = sum(map(len, token_ids))
    assert (
        Counter(actual) == Counter(expected)
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert (
        max(map(len, sequences.values())) == 128
        and len(sequences) <= math.ceil(total_tokens / 128) + 1
    )


def test_packing_job_packs_all_chunks_contiguously_within_capacity(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    chunks = (
        sequence_packing(spark, medium_dir).orderBy("sequence_id", "offset").collect()
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (
            row.doc_id,
            chunk_index,
            2_048 * chunk_index,
            len(chunk_tokens),
            checksum(chunk_tokens),
        )
        for row, ids in zip(
            rows, reference_token_ids(WORD_LEVEL, [row.text for row in rows], 0)
        )
        for chunk_index, chunk_tokens in enumerate(itertools.batched(ids, 2_048))
    )
    seq_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(seq_lengths.values()) <= 2_048
        and len(seq_lengths) <= math.ceil(seq_lengths.total() / 2_048) + 1
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_records_round_trip_with_ordered_and_shuffled_reads(
    spark, tmp_path, many_buckets, end_id
):
    output_dir = str(tmp_path / "token set")
    records.write_records(
        documents(spark, ROWS),
        DocumentEncoder(spark, resolve_tokenizer_path(BYTE_LEVEL), end_id),
        output_dir,
    )
    rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    token_ids = reference_token_ids(BYTE_LEVEL, [text for _, text in rows], end_id)
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), checksum(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert (
        records.read_records(spark, output_dir).orderBy("start").collect() == expected
    )
    shuffled, same_seed, other_seed = (
        records.read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row.start) == expected
    )
    assert records.read_index(spark, output_dir).select("shard").distinct().count() > 1


def test_record_binary_format_overwrite_protection_and_corruption_detection(
    spark, encoder, tmp_path
):
    output_dir = tmp_path / "tokens"
    records.write_records(documents(spark, [(5, None)]), encoder, str(output_dir))
    (shard_file,) = (output_dir / "records").iterdir()

    def append_masked_crc(data):
        crc = zlib.crc32(data)
        return data + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    content = append_masked_crc(struct.pack("<Q", 12)) + append_masked_crc(
        struct.pack("<qBBH", 5, 1, 2, 2)
    )
    assert shard_file.read_bytes() == content
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, []), encoder, str(output_dir))
    # Simulate corruption: a bad length header, a bad payload, and a truncated file.
    for corrupted in (
        b"\xff" + content[1:],
        content[:22] + b"\xff" + content[23:],
        content[:-1],
    ):
        shard_file.write_bytes(corrupted)
        with pytest.raises(Exception, match="CorruptRecordError"):
            records.read_records(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, encoder, tmp_path):
    assert pack_documents(documents(spark, []), encoder).count() == 0
    records.write_records(documents(spark, []), encoder, str(tmp_path / "none"))
    assert records.read_records(spark, str(tmp_path / "none")).count() == 0


def test_token_records_job_matches_reference(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    token_ids = reference_token_ids(BYTE_LEVEL, [row.text for row in rows], 2)
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (row.doc_id, start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert sorted(token_records(spark, small_dir).collect()) == expected
