"""Detect benchmark text in a training corpus using suffix arrays, and drop contaminated documents.

Each task splits its partition into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every benchmark suffix. Training text is never shuffled. The benchmark is broadcast in
blocks of bounded size, with one corpus scan per block. Text is tokenized with ``words.split_alphanumeric_words``
and words are matched exactly.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from holdfast.llm.arrays import to_list_array, concat_ranges, split_text_batches
from holdfast.llm.frames import prepare_join_side, configure_text_session
from holdfast.llm.suffix_array import SuffixArray
from holdfast.llm.words import Words, split_alphanumeric_words
from holdfast.runtime import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 8 << 20


class _EncodedTexts:
    """Texts encoded as one sequence of token ids. Token 0 terminates each text and replaces out-of-vocabulary words."""

    def __init__(self, words: Words, token_ids: pa.Array):
        self.tokens = np.insert(
            token_ids.fill_null(-1).to_numpy() + 1, words.bounds[1:], 0
        )
        self.starts = words.bounds + np.arange(len(words.bounds))
        self.n_words = np.diff(words.bounds)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each token position."""
        text_idx = np.searchsorted(self.starts, positions, side="right") - 1
        return text_idx, positions - self.starts[text_idx]


class _BenchmarkBlock(_EncodedTexts):
    """A block of benchmark items whose words define the search vocabulary."""

    def __init__(self, block: pa.Table):
        words = split_alphanumeric_words(block["text"].combine_chunks())
        encoded = words.spellings().dictionary_encode()
        super().__init__(words, encoded.indices)
        self.ids = block["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary


class _CorpusShard(_EncodedTexts):
    """A shard of training documents and its suffix array."""

    def __init__(self, rows: pa.RecordBatch, items: _BenchmarkBlock):
        words = split_alphanumeric_words(rows["text"])
        super().__init__(words, pc.index_in(words.spellings(), items.vocabulary))
        self.rows, self.index = rows, SuffixArray(self.tokens)


def _search_shards(
    report: Callable, block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SHARD_BYTES):
        yield pa.record_batch(report(_CorpusShard(batch, block.value), block.value))


def _scan_corpus(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    report: Callable,
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``report`` to every pair of corpus shard and benchmark block, and union the results."""
    spark = documents_df.sparkSession
    configure_text_session(spark)
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) as doc_id", "xxhash64(text) as text_hash", "text"
    )
    items_df = materialize(benchmark_df.select("item_id", "text").distinct())
    num_blocks = math.ceil(
        (
            items_df.agg(F.sum(expr("32 + coalesce(octet_length(text), 0)"))).first()[0]
            or 1
        )
        / block_bytes
    )
    result_dfs = []
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        block_broadcast = spark.sparkContext.broadcast(
            _BenchmarkBlock(block_df.toArrow())
        )
        result_dfs.append(
            materialize(
                texts_df.mapInArrow(
                    functools.partial(_search_shards, report, block_broadcast), schema
                )
            )
        )
        block_broadcast.unpersist()
    return functools.reduce(DataFrame.unionByName, result_dfs)


def _find_document_item_pairs(
    shard: _CorpusShard, item_idx: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return ``doc_idx << 32 | item_idx`` for matches in these suffix array ranges, looking up each window once."""
    low, first_idx, window_idx = np.unique(low, return_index=True, return_inverse=True)
    counts = high[first_idx] - low
    doc_idx = shard.locate(shard.index.order[concat_ranges(low, counts)])[0]
    window_doc_pairs = np.unique(np.repeat(np.arange(len(low)), counts) << 32 | doc_idx)
    offsets = np.searchsorted(window_doc_pairs >> 32, np.arange(len(low) + 1))
    window_idx, item_idx = np.divmod(np.unique(window_idx << 32 | item_idx), 1 << 32)
    counts = np.diff(offsets)[window_idx]
    return (
        window_doc_pairs[concat_ranges(offsets[window_idx], counts)] & 0xFFFFFFFF
    ) << 32 | np.repeat(item_idx, counts)


def _compute_overlaps(window: int, shard: _CorpusShard, items: _BenchmarkBlock) -> dict:
    min_lengths = np.repeat(np.minimum(items.n_words, window), items.n_words + 1)
    match_lengths = np.zeros(len(shard.tokens), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, suffixes, low, high in shard.index.search(items.tokens):
        meets_min_length = min_lengths[suffixes] <= length
        range_starts, first_idx = np.unique(low[meets_min_length], return_index=True)
        match_lengths[
            shard.index.order[
                concat_ranges(
                    range_starts, high[meets_min_length][first_idx] - range_starts
                )
            ]
        ] = length
        if (is_window := min_lengths[suffixes] == length).any():
            item_idx = items.locate(suffixes[is_window])[0]
            pairs.append(
                _find_document_item_pairs(
                    shard, item_idx, low[is_window], high[is_window]
                )
            )
    starts = np.flatnonzero(match_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0) > 0
    ]
    matches = pa.StructArray.from_arrays(
        [shard.locate(starts)[1], match_lengths[starts]], ["start", "length"]
    )
    doc_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    return {
        "doc_id": shard.rows["doc_id"],
        "text_hash": shard.rows["text_hash"],
        "n_words": shard.n_words,
        "matches": to_list_array(matches, np.searchsorted(starts, shard.starts)),
        "item_ids": to_list_array(
            items.ids.take(item_idx),
            np.searchsorted(doc_idx, np.arange(len(shard.starts))),
        ),
    }


def _longest(shard: _CorpusShard, items: _BenchmarkBlock) -> dict:
    """Find each benchmark suffix's longest match in the shard, breaking ties by document id and then word offset."""
    match_lengths, match_locations = np.zeros((2, len(items.tokens)), np.int64)
    doc_order = (
        pc.sort_indices(shard.rows["doc_id"], null_placement="at_start")
        .to_numpy()
        .astype(np.int64)
    )
    doc_idx, offset = shard.locate(shard.index.order)
    packed_locations = np.append(np.argsort(doc_order)[doc_idx] << 32 | offset, 0)
    for matches in shard.index.search(items.tokens):
        boundaries = np.unique(np.concatenate([matches.low, matches.high]))
        match_lengths[matches.suffixes] = matches.length
        match_locations[matches.suffixes] = np.minimum.reduceat(
            packed_locations, boundaries
        )[np.searchsorted(boundaries, matches.low)]
    suffixes = np.flatnonzero(match_lengths)
    item_idx, position = items.locate(suffixes)
    return {
        "item_id": items.ids.take(item_idx),
        "position": position,
        "length": match_lengths[suffixes],
        "doc_id": shard.rows["doc_id"].take(doc_order[match_locations[suffixes] >> 32]),
        "start": match_locations[suffixes] & 0xFFFFFFFF,
    }


def find_longest_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``length`` of the longest exact match starting at each word ``position`` of each ``item_id``.

    ``doc_id`` and the word offset ``start`` locate the match. Ties are broken by ``doc_id`` (nulls first) and then
    ``start``. Positions whose word does not occur in any document are omitted.
    """
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, position long, length long, doc_id long, start long"
    best_match = expr("min((-length as shortness, doc_id, start)) as best")
    matches_df = (
        _scan_corpus(documents_df, benchmark_df, _longest, schema, block_bytes)
        .groupBy("item_id", "position")
        .agg(best_match)
    )
    return matches_df.selectExpr(
        "item_id", "position", "-best.shortness as length", "best.doc_id", "best.start"
    )


def compute_benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``matches``, ``item_ids``, ``n_hit`` (matched words) and ``contaminated`` per document.

    A match is a maximal word span, given as ``start`` and ``length``, that equals at least ``window`` consecutive
    words of a benchmark item, or the whole of a shorter item. A document is ``contaminated`` if it has matches and
    they cover at least ``min_hit_percent`` of its words. Null and empty texts in either input have no words, and
    long texts are never truncated. Rows are deduplicated on ``doc_id`` and text, with ``text_hash`` distinguishing
    different texts that share an id. Null is treated as a regular id. Other columns are ignored.
    """
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    schema = f"""doc_id long, text_hash long, n_words long,
        matches array<struct<start: long, length: long>>, item_ids array<{id_type}>"""
    merge_aggs = [
        expr(f"array_sort(array_distinct(flatten(collect_set({c})))) as {c}")
        for c in ("matches", "item_ids")
    ]
    hit_count_expr = """aggregate(matches, (0L as words, 0L as reach), (seen, next) -> (
        seen.words + greatest(next.start + next.length - greatest(next.start, seen.reach), 0) as words,
        greatest(next.start + next.length, seen.reach) as reach)).words"""
    return (
        _scan_corpus(
            documents_df,
            benchmark_df,
            functools.partial(_compute_overlaps, window),
            schema,
            block_bytes,
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(*merge_aggs)
        .withColumn("n_hit", expr(hit_count_expr))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 and 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **overlap_kwargs
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap_df = compute_benchmark_overlap(documents_df, benchmark_df, **overlap_kwargs)
    contaminated_df = prepare_join_side(
        overlap_df.filter("contaminated").select("doc_id", "text_hash")
    )
    join_condition = expr(
        "document.doc_id <=> found.doc_id and xxhash64(document.text) = found.text_hash"
    )
    return documents_df.alias("document").join(
        contaminated_df.alias("found"), join_condition, "left_anti"
    )
