"""Duplicate clustering: exact-duplicate groups, connected components and link counts.

The number of links is quadratic in the size of a near-duplicate cluster, so tasks never emit individual links.
Instead, they emit each linked row's link count and the smallest id it is connected to within the task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from holdfast.llm.frames import compact, prepare_join_side
from holdfast.runtime import materialize

LINK_COUNT_SCHEMA = "id long, root long, n_links long"


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` pair in place. ``roots`` maps each row to the smallest row in its component."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class Tally:
    """Accumulates link counts and roots for a batch with columns ``id`` (ascending within each tile) and ``copies``."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["id"].to_numpy()
        self._copies = batch["copies"].to_numpy()
        self._roots = self.ids.copy()
        self._links = np.zeros(len(batch), np.int64)

    def add(self, tile_rows: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
        """Record all links of one tile. ``src`` and ``dst`` are indices into ``tile_rows``."""
        union_components(roots := np.arange(len(tile_rows)), src, dst)
        self._roots[tile_rows] = self.ids[tile_rows[roots]]
        np.add.at(self._links, tile_rows[src], self._copies[tile_rows[dst]])
        np.add.at(self._links, tile_rows[dst], self._copies[tile_rows[src]])

    def result(self) -> pa.RecordBatch:
        """Return the rows with at least one link, using ``LINK_COUNT_SCHEMA``."""
        return pa.record_batch(
            {"id": self.ids, "root": self._roots, "n_links": self._links}
        ).filter(self._links > 0)


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "inline(array((id as node, 1 as outgoing), (root as node, 0 as outgoing)))"
    )
    return (
        not endpoints_df.groupBy("node")
        .agg(expr("max(outgoing) = 1 and count(*) > 1 as open"))
        .filter("open")
        .count()
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``root`` (the smallest id in its component) for every linked id that is not itself a root.

    ``links_df`` has the same two columns, of any orderable type. The algorithm alternates large-star and small-star
    steps (Kiveris et al., 2014). Each step is a map-side min aggregation and a join, so no task has to hold a whole
    component or adjacency list.
    """
    edges_df = links_df.filter("id != root").selectExpr(
        "greatest(id, root) as id", "least(id, root) as root"
    )
    while not _is_star_forest(edges_df := compact(edges_df.distinct())):
        min_neighbor_df = prepare_join_side(
            edges_df.groupBy(col("id").alias("via")).agg(F.min("root").alias("lowest"))
        )
        edges_df = edges_df.withColumnRenamed("root", "via").join(
            min_neighbor_df, "via", "left"
        )
        edges_df = edges_df.selectExpr("id", "coalesce(lowest, via) as root")
        edges_df = edges_df.join(
            prepare_join_side(
                edges_df.groupBy("id").agg(F.min("root").alias("lowest"))
            ),
            "id",
        )
        edges_df = edges_df.selectExpr(
            "if(root = lowest, id, root) as id", "lowest as root"
        )
    return edges_df


@dataclass
class Copies:
    """Exact duplicates grouped by content ``digest``, so that a search processes each distinct value once.

    ``members`` has ``id``, ``digest`` and ``n_rows``, the number of input rows with that id. ``distinct`` has one
    row per digest, with the smallest ``id``, the number of ``copies`` and the remaining input columns.
    """

    members: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Copies":
        """Group rows by ``id`` and ``digest``, scanning ``df`` twice. Items with a null digest remain singletons."""
        members_df = compact(
            df.groupBy("id").agg(
                F.min("digest").alias("digest"), count("*").alias("n_rows")
            )
        )
        groups_df = members_df.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        return cls(
            members_df,
            materialize(
                groups_df.join(df.drop("id").dropDuplicates(["digest"]), "digest")
            ),
        )

    def classes(self, link_counts_df: DataFrame) -> DataFrame:
        """Return each item's ``id``, ``class_id``, ``n_links`` and ``n_rows`` from the distinct items' link counts."""
        link_counts_df = compact(link_counts_df)
        linked_df = (
            self.distinct.select("id", "digest", "copies")
            .join(
                link_counts_df.groupBy("id").agg(F.sum("n_links").alias("others")),
                "id",
                "left",
            )
            .join(connected_components(link_counts_df), "id", "left")
            .selectExpr(
                "digest",
                "coalesce(root, id) as class_id",
                "copies - 1 + coalesce(others, 0) as n_links",
            )
            .filter("n_links > 0")
        )
        return self.members.join(
            prepare_join_side(linked_df), "digest", "left"
        ).selectExpr(
            "id",
            "coalesce(class_id, id) as class_id",
            "coalesce(n_links, 0) as n_links",
            "n_rows",
        )
