"""DataFrame utilities that keep memory usage bounded under data skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, greatest, lit, when

from holdfast.llm.arrays import iter_slices_by_bytes
from holdfast.runtime import materialize, ship_package, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20


def configure_text_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size in bytes, unless a limit is already configured.

    Spark's default suits narrow rows. With large text columns, each task holds several 64 MiB off-heap buffers.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def _materialize_and_check_size(
    df: DataFrame, row_bytes: int | Column
) -> tuple[DataFrame, bool]:
    materialized_df = materialize(df)
    coalesced_df = materialized_df.coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    is_small = (
        coalesced_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    ) <= BROADCAST_BYTES
    return coalesced_df if is_small else materialized_df, is_small


def compact(df: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """Materialize a DataFrame and, if it is small, coalesce it to at most one partition per core."""
    return _materialize_and_check_size(df, row_bytes)[0]


def prepare_join_side(df: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits in ``BROADCAST_BYTES``.

    Larger inputs use a shuffle join. Materializing also lets Spark split skewed join keys, which it cannot do when
    the join directly follows an aggregation.
    """
    materialized_df, is_small = _materialize_and_check_size(df, row_bytes)
    return broadcast(materialized_df) if is_small else materialized_df


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies ``function`` to batches of about ``max_bytes``, never splitting a text."""
    configure_text_session(spark)

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice])
                for row_slice in iter_slices_by_bytes(texts, max_bytes)
            ]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and evaluate it twice.
    return apply_in_batches.asNondeterministic()


def repartition_and_sort(df: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Repartition by ``keys`` and sort each partition for ``arrays.iter_group_batches``. Group size must be bounded."""
    configure_text_session(df.sparkSession)
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order)


def assign_join_tiles(
    left_df: DataFrame, right_df: DataFrame, row_weight: Column
) -> DataFrame:
    """Split each ``bucket`` into tiles of bounded size, so that every left/right row pair shares exactly one tile.

    ``row_weight`` is the fraction of a tile's per-side capacity that a row uses. A bucket that fits is a single
    tile; a skewed bucket is split into a grid by hashing ``id``. The result adds ``tile`` and ``is_left``, and is
    partitioned and sorted with ``repartition_and_sort``. Both inputs are scanned twice.
    """
    combined_df = left_df.withColumn("is_left", lit(True)).unionByName(
        right_df.withColumn("is_left", lit(False))
    )
    is_left = col("is_left")
    grid_dims = [
        greatest(ceil(F.sum(when(side, row_weight))), lit(1))
        for side in (is_left, ~is_left)
    ]
    skewed_buckets_df = (
        combined_df.groupBy("bucket")
        .agg(grid_dims[0].alias("height"), grid_dims[1].alias("width"))
        .filter("height * width > 1")
    )
    tile_expr = """explode(if(is_left,
        transform(sequence(0, width - 1), other -> pmod(xxhash64(id), height) * width + other),
        transform(sequence(0, height - 1), other -> other * width + pmod(xxhash64(id), width)))) as tile"""
    with_grid_df = combined_df.join(
        prepare_join_side(skewed_buckets_df), "bucket", "left"
    ).fillna(1, ["height", "width"])
    return repartition_and_sort(
        with_grid_df.selectExpr(*combined_df.columns, tile_expr),
        ["bucket", "tile"],
        "id",
    )
