"""Jaccard similarity self-join on word shingles using CPSJoin (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket and splits buckets recursively: a bucket samples about 1 / threshold
MinHash positions, and sets with the same token at a position go to the same child bucket. Small buckets are
searched by brute force on sketches. The number of runs is derived from the target recall, and all runs share the
same Spark jobs. Candidates are then verified on their full shingle sets, in tiles of bounded size.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    struct,
)

from holdfast.llm.arrays import (
    lengths_to_offsets,
    matrix_to_list_array,
    mixed,
    concat_ranges,
    find_group_offsets,
    to_string_array,
    split_text_batches,
    to_utf8_buffer,
    iter_group_batches,
)
from holdfast.llm.components import (
    LINK_COUNT_SCHEMA,
    Copies,
    Tally,
    connected_components,
    union_components,
)
from holdfast.llm.frames import (
    compact,
    repartition_and_sort,
    prepare_join_side,
    make_text_udf,
)
from holdfast.llm.words import split_alphanumeric_words
from holdfast.runtime import materialize

NUM_PERMUTATIONS = 128
_HASH_MULTIPLIERS = (
    mixed(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SKETCH_TYPE = (
    "struct<digest: binary, shingles: long, tokens: array<int>, sketch: binary>"
)
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings. A pair exactly at ``threshold`` is found with probability at least ``recall``.

    Buckets of up to ``small_bucket`` sets are not split further. Each side of a verification tile holds about
    ``tile_documents`` documents, or fewer if they are long.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 64
    max_depth: int = 5
    tile_documents: int = 1_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )

    def runs(self) -> int:
        """Return the number of runs needed to keep misses at the threshold within half the false negative budget."""
        extra_branch_prob, base_branches = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**base_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    def min_agreement(self) -> float:
        """Return the minimum number of matching sketch positions, using the other half of the false negative budget."""
        stddev = math.sqrt(NUM_PERMUTATIONS * self.threshold * (1 - self.threshold))
        return (
            NUM_PERMUTATIONS * self.threshold
            + NormalDist().inv_cdf((1 - self.recall) / 2) * stddev
            - 1
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and each text's offsets into them."""
    words = split_alphanumeric_words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(hashes)]
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    return mixed(
        hashes[concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)]
    ), lengths_to_offsets(counts)


def _compute_sketches(width: int, texts: pa.Array) -> pa.Array:
    """Compute each text's digest, shingle count, MinHash tokens and a compact sketch of one byte per token."""
    hashes, offsets = _hash_shingles(texts, width)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = hashes.astype(np.uint32)
    tokens = np.zeros((len(texts), NUM_PERMUTATIONS), np.int32)
    starts = offsets[non_empty]
    tokens[non_empty] = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ],
        1,
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) if a < b else None
        for a, b in itertools.pairwise(offsets)
    ]
    sketch = to_string_array(
        tokens.astype(np.uint8).ravel(),
        np.arange(len(offsets)) * NUM_PERMUTATIONS,
        pa.binary(),
    )
    columns = [
        pa.array(digests, pa.binary()),
        pa.array(np.diff(offsets)),
        matrix_to_list_array(tokens),
        sketch,
    ]
    return pa.StructArray.from_arrays(
        columns, ["digest", "shingles", "tokens", "sketch"]
    )


def _split_into_buckets(sets: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Split buckets recursively and return leaf members as ``id``, ``path``, ``size`` and ``root`` (the smallest id).

    Splitting stops when a bucket is small, reaches the maximum depth, or retains most of its parent's sets.
    In the last case the sets are near-duplicates that further splits would not separate.
    """
    extra_branch_prob, base_branches = math.modf(1 / settings.threshold)
    children_sql = f"""flatten(transform(parents, parent -> transform(
        sequence(1, {int(base_branches)} + int(pmod(xxhash64(parent.path), 65536) < {extra_branch_prob * 65536})),
        branch -> (
            xxhash64(parent.path, branch, tokens[int(pmod(xxhash64(parent.path, branch), {NUM_PERMUTATIONS}))]) as path,
            parent.size as parent_size))))"""
    runs_sql = f"transform(sequence(1L, {settings.runs()}), run -> (run as path, bigint(null) as size)) as parents"
    active_sets = sets.selectExpr("id", "tokens", runs_sql)
    leaves = []
    for depth in itertools.count(1):
        members = active_sets.selectExpr("id", f"inline({children_sql})")
        buckets = (
            members.groupBy("path")
            .agg(count("*").alias("size"), F.min("id").alias("root"))
            .filter("size > 1")
        )
        members = compact(members.join(prepare_join_side(buckets), "path"))
        has_shrunk = coalesce(
            col("size") < settings.threshold * col("parent_size"), lit(True)
        )
        should_split = (
            (col("size") > settings.small_bucket)
            & has_shrunk
            & lit(depth < settings.max_depth)
        )
        leaves.append(members.filter(~should_split))
        if not members.filter(should_split).count():
            return functools.reduce(DataFrame.unionByName, leaves)
        parents = (
            members.filter(should_split)
            .groupBy("id")
            .agg(collect_list(struct("path", "size")).alias("parents"))
        )
        active_sets = compact(
            active_sets.drop("parents").join(parents, "id"), 8 * NUM_PERMUTATIONS
        )


def _search_small_buckets(
    min_agreement: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _ in iter_group_batches(batches, ["path"]):
        ids = batch["id"].to_numpy()
        paths = batch["path"].to_numpy()
        sketches = to_utf8_buffer(batch["sketch"])[0].reshape(-1, NUM_PERMUTATIONS)
        roots = np.arange(len(ids))
        for lag in itertools.count(1):
            if not len(rows := np.flatnonzero(paths[lag:] == paths[:-lag])):
                break
            rows = rows[
                (sketches[rows] == sketches[rows + lag]).sum(axis=1) >= min_agreement
            ]
            union_components(roots, rows, rows + lag)
        yield pa.record_batch({"id": ids, "root": ids[roots]}).filter(
            np.bincount(roots)[roots] > 1
        )


def _find_candidate_groups(sets: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return overlapping groups of potentially similar sets, as ``id`` and the group key ``root``."""
    buckets = _split_into_buckets(sets, settings)
    is_small = col("size") <= settings.small_bucket
    small_buckets = repartition_and_sort(
        buckets.filter(is_small).join(sets, "id").select("id", "path", "sketch"),
        ["path"],
        "id",
    )
    matches = small_buckets.mapInArrow(
        functools.partial(_search_small_buckets, settings.min_agreement()),
        "id long, root long",
    )
    return compact(
        matches.unionByName(buckets.filter(~is_small).select("id", "root")).distinct()
    )


def _assign_candidate_blocks(
    groups: DataFrame, sets: DataFrame, tile_documents: int
) -> DataFrame:
    """Assign each candidate a ``block`` (a bounded slice of its component) and ``partners`` (blocks to compare with).

    A tile is a pair of blocks. Each candidate pair is therefore compared in exactly one tile, however many runs
    proposed it, and a document in a small component is shuffled only once.
    """
    candidates = compact(
        sets.select(
            "id",
            "copies",
            (greatest("shingles", lit(1_000)) / (1_000 * tile_documents)).alias(
                "share"
            ),
        )
        .join(groups, "id", "left_semi")
        .join(connected_components(groups), "id", "left")
        .withColumn("root", coalesce("root", "id"))
    )
    block_counts = candidates.groupBy("root").agg(ceil(F.sum("share")).alias("parts"))
    block_sql = "xxhash64(root, pmod(xxhash64(id), parts)) as block"
    blocks = compact(
        candidates.join(prepare_join_side(block_counts), "root").selectExpr(
            "id", "copies", block_sql
        )
    )
    group_blocks = prepare_join_side(
        groups.join(blocks, "id").select("root", "block").distinct()
    )
    return (
        groups.join(group_blocks, "root")
        .groupBy("id")
        .agg(collect_set("block").alias("partners"))
        .join(blocks, "id")
    )


def _jaccard_matrix(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarities between different sets, given as consecutive slices of ``counts`` hashes."""
    num_sets = len(counts)
    pair_keys = np.sort(
        np.unique(hashes, return_inverse=True)[1] * num_sets
        + np.repeat(np.arange(num_sets), counts)
    )
    shingle_idx, set_idx = np.divmod(
        pair_keys[find_group_offsets(pair_keys)[:-1]], num_sets
    )
    sizes = np.bincount(set_idx, minlength=num_sets)
    is_shared = np.bincount(shingle_idx) > 1
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    set_idx = set_idx[is_shared[shingle_idx]]
    intersections = np.zeros((num_sets, num_sets))
    for start, end in itertools.pairwise(
        find_group_offsets(col_idx // max(_MAX_MATRIX_CELLS // num_sets, 1))
    ):
        incidence = np.zeros(
            (num_sets, col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[set_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        intersections += incidence @ incidence.T
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)


def _verify_tiles(
    settings: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in iter_group_batches(
        split_text_batches(batches, 4 << 20), ["low", "high"]
    ):
        link_counter = Tally(batch)
        block = batch["block"].to_numpy()
        within_block = batch["low"].to_numpy() == batch["high"].to_numpy()
        hashes, offsets = _hash_shingles(batch["text"], settings.shingle_words)
        counts = np.diff(offsets)
        for start, end in itertools.pairwise(tile_offsets):
            rows = start + find_group_offsets(link_counter.ids[start:end])[:-1]
            is_linked = (
                _jaccard_matrix(
                    hashes[concat_ranges(offsets[rows], counts[rows])], counts[rows]
                )
                >= settings.threshold
            )
            is_linked &= within_block[start] | (block[rows, None] != block[rows])
            link_counter.add(rows, *np.nonzero(np.triu(is_linked, 1)))
        yield link_counter.result()


def cluster_near_duplicates(
    documents: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id``, ``n_links`` and ``n_rows``.

    ``class_id`` is the smallest id in the connected component. Documents are linked only if the Jaccard similarity
    of their shingle sets is at or above the threshold. Texts are tokenized by ``words.split_alphanumeric_words``,
    and a text shorter than one shingle counts as a single shingle. Null, empty and wordless texts are never linked,
    and long texts are not truncated. Rows with the same ``doc_id`` are treated as one document and counted in
    ``n_rows``. Rows with a null id are excluded, and other columns are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) as id", "text").filter(
        "id is not null"
    )
    sketch_fn = functools.partial(_compute_sketches, settings.shingle_words)
    sketches = texts.select(
        "id",
        make_text_udf(texts.sparkSession, sketch_fn, _SKETCH_TYPE, 1 << 19)(
            "text"
        ).alias("set"),
    )
    copies = Copies.of(materialize(sketches.select("id", "set.*")))
    assignments = _assign_candidate_blocks(
        _find_candidate_groups(copies.distinct, settings),
        copies.distinct,
        settings.tile_documents,
    )
    tile_rows = (
        texts.join(prepare_join_side(assignments, 64 + 8 * size("partners")), "id")
        .withColumn("partner", explode("partners"))
        .selectExpr(
            "least(block, partner) as low",
            "greatest(block, partner) as high",
            "block",
            "id",
            "copies",
            "text",
        )
    )
    verify_fn = functools.partial(_verify_tiles, settings)
    link_counts = repartition_and_sort(tile_rows, ["low", "high"], "id").mapInArrow(
        verify_fn, LINK_COUNT_SCHEMA
    )
    return copies.classes(link_counts).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    duplicates = prepare_join_side(
        cluster_near_duplicates(documents, settings).filter(
            "doc_id != class_id or n_rows > 1"
        )
    )
    deduplicated = documents.join(
        duplicates.filter("doc_id = class_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return (
        documents.join(duplicates, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .to(documents.schema)
    )
