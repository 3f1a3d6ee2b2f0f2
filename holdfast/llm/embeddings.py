"""Detect near-duplicate embeddings using an inverted multi-index.

Each vector is indexed in its nearest (primary) cell and also probes the next nearest cells. Candidates are verified
with exact cosine similarity. The probe count is increased until it reaches the target recall on both synthetic
neighbors exactly at the threshold and the true neighbors of sampled vectors, found by brute force over all rows.
"""

import functools
import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, size, xxhash64

from holdfast.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    concat_ranges,
    iter_group_batches,
)
from holdfast.llm.components import LINK_COUNT_SCHEMA, Copies, Tally
from holdfast.llm.frames import configure_text_session, assign_join_tiles
from holdfast.llm.multi_index import MultiIndex
from holdfast.runtime import materialize, create_small_df

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Cosine search settings. Codebooks are fitted on a hash-based sample of about ``sample_rows`` distinct vectors.

    To measure recall, ``recall_queries`` sampled vectors are compared with all rows. The index is sized for
    ``cell_rows`` vectors per cell. Regardless of cell size, a task compares about ``tile_rows`` query vectors with
    the same number of indexed vectors at a time.
    """

    threshold: float = 0.95
    recall: float = 0.98
    sample_rows: int = 32_768
    recall_queries: int = 256
    cell_rows: int = 128
    tile_rows: int = 1_024


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize valid (finite, non-zero) vectors, then truncate or zero-pad them to ``dim`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    # Scale by the largest absolute component first to avoid overflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)[row_idx]
    values /= np.sqrt(np.bincount(row_idx, values**2))[row_idx]
    matrix = np.zeros((len(vectors), dim + 1))
    matrix[row_idx, np.minimum(concat_ranges(np.zeros_like(lengths), lengths), dim)] = (
        values
    )
    return matrix[:, :dim]


def _probes_primary_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Check, for each row, whether the probed ``cells`` include the other vector's primary cell."""
    return (cells == other_cells[..., :1]).any(axis=-1)


def _is_candidate_pair(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    return _probes_primary_cell(cells, other_cells) | _probes_primary_cell(
        other_cells, cells
    )


def _estimate_num_probes(
    index: MultiIndex, sample: np.ndarray, config: CosineSearchConfig
) -> int:
    """Estimate the probe count that reaches the target recall for random synthetic neighbors at the threshold."""
    orthogonal = np.random.default_rng(0).standard_normal(sample.shape)
    orthogonal -= sample * (orthogonal * sample).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbors = (
        config.threshold * sample + math.sqrt(1 - config.threshold**2) * orthogonal
    )
    num_probes = 1
    while (
        _is_candidate_pair(
            index.nearest_cells(sample, num_probes),
            index.nearest_cells(neighbors, num_probes),
        ).mean()
        < config.recall
    ):
        num_probes += 1 + num_probes // 5
    return num_probes


def _count_recalled_neighbors(
    queries: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids, cells = batch["id"].to_numpy(), list_array_to_matrix(batch["cells"])
        query_ids, query_vectors, query_cells = queries.value
        similarities = (
            query_vectors
            @ _normalize_vectors(batch["embedding"], query_vectors.shape[1]).T
        )
        is_link = (similarities >= threshold) & (query_ids[:, None] != ids)
        num_recalled = sum(
            _is_candidate_pair(cells[link_mask], probe_cells).sum()
            for link_mask, probe_cells in zip(is_link, query_cells)
        )
        yield pa.record_batch({"links": [is_link.sum()], "found": [num_recalled]})


def _assign_probe_cells(
    vectors_df: DataFrame, num_vectors: int, config: CosineSearchConfig
) -> DataFrame:
    """Add a ``cells`` column listing the cells each vector probes, starting with its primary cell."""
    sample_key = pmod(xxhash64("id"), lit(num_vectors))
    sampled_rows = vectors_df.filter(sample_key < config.sample_rows).selectExpr(
        "id", "embedding", "xxhash64(1, id) as order"
    )
    sampled_rows = sampled_rows.toArrow().sort_by("order")
    dim = pc.mode(pc.list_value_length(sampled_rows["embedding"]))[0]["mode"].as_py()
    sampled_rows = sampled_rows.filter(
        pc.equal(pc.list_value_length(sampled_rows["embedding"]), dim)
    )
    sample = _normalize_vectors(sampled_rows["embedding"].combine_chunks(), dim)
    index = MultiIndex.fit(sample, math.ceil(math.sqrt(num_vectors / config.cell_rows)))
    sc = vectors_df.sparkSession.sparkContext
    index_broadcast, num_probes = sc.broadcast(index), _estimate_num_probes(
        index, sample[:2_048], config
    )
    query_ids = sampled_rows["id"].to_numpy()[: config.recall_queries]
    queries = sample[: config.recall_queries]
    while True:

        @arrow_udf("array<long>")
        def nearest_cells(embeddings: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                index_broadcast.value.nearest_cells(
                    _normalize_vectors(embeddings, dim), num_probes
                )
            )

        indexed_df = materialize(
            vectors_df.withColumn("cells", nearest_cells("embedding"))
        )
        queries_broadcast = sc.broadcast(
            (query_ids, queries, index.nearest_cells(queries, num_probes))
        )
        count_recalled = functools.partial(
            _count_recalled_neighbors, queries_broadcast, config.threshold
        )
        counts_df = indexed_df.filter(size("embedding") == dim).mapInArrow(
            count_recalled, "links long, found long"
        )
        num_links, num_recalled = counts_df.groupBy().sum().first()
        _log.info(
            "%d visits among %d cells find %d of %d sampled links.",
            num_probes,
            index.cells,
            num_recalled,
            num_links,
        )
        if num_recalled >= config.recall * num_links:
            return indexed_df
        num_probes *= 2


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in iter_group_batches(batches, ["bucket", "tile"]):
        link_counter = Tally(batch)
        cells = list_array_to_matrix(batch["cells"])
        is_query = batch["is_left"].to_numpy(zero_copy_only=False)
        dims = pc.list_value_length(batch["embedding"])
        for start, end in itertools.pairwise(offsets):
            vectors = _normalize_vectors(
                batch["embedding"][start:end], dims[start].as_py()
            )
            query_rows = np.flatnonzero(is_query[start:end])
            indexed_rows = np.flatnonzero(~is_query[start:end])
            query_idx, match_idx = np.nonzero(
                vectors[query_rows] @ vectors[indexed_rows].T >= threshold
            )
            _, unique_rows, inverse = np.unique(
                link_counter.ids[start:end], return_index=True, return_inverse=True
            )
            query_idx = inverse[query_rows][query_idx]
            match_idx = inverse[indexed_rows][match_idx]
            probe_cells = cells[start + unique_rows]
            # A pair can be found in both vectors' primary cells. Count it only where the smaller id is the query.
            keep_mask = (query_idx < match_idx) | ~_probes_primary_cell(
                probe_cells[match_idx], probe_cells[query_idx, :1]
            )
            link_counter.add(
                start + unique_rows, query_idx[keep_mask], match_idx[keep_mask]
            )
        yield link_counter.result()


def find_embedding_components(
    embeddings_df: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two vectors are linked if their cosine similarity, computed in double precision, is at or above the threshold.
    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Identical valid vectors are always linked. Rows sharing a ``vec_id`` count as
    one vector, rows with a null id are dropped, and columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    spark = embeddings_df.sparkSession
    configure_text_session(spark)
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    digest = (
        f"if({is_valid}, (xxhash64(embedding), xxhash64(1, embedding)), null) as digest"
    )
    duplicate_groups = Copies.of(
        embeddings_df.selectExpr("bigint(vec_id) as id", digest, "embedding").filter(
            "id is not null"
        )
    )
    link_counts_df = create_small_df(spark, [], LINK_COUNT_SCHEMA)
    if num_vectors := duplicate_groups.distinct.count():
        vectors_df = _assign_probe_cells(
            duplicate_groups.distinct.drop("digest"), num_vectors, config
        )
        buckets = "transform(cells, cell -> xxhash64(cell, size(embedding)))"
        query_df = vectors_df.selectExpr("*", f"explode({buckets}) as bucket")
        indexed_df = vectors_df.selectExpr("*", f"{buckets}[0] as bucket")
        tiled_df = assign_join_tiles(query_df, indexed_df, lit(1 / config.tile_rows))
        link_counts_df = tiled_df.mapInArrow(
            functools.partial(_verify_tiles, config.threshold), LINK_COUNT_SCHEMA
        )
    components_df = duplicate_groups.classes(link_counts_df)
    return components_df.selectExpr(
        "id as vec_id", "n_links", "class_id as component_id", "id = class_id as kept"
    )
