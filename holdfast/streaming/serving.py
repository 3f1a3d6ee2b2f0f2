"""Streaming jobs that score prediction requests and upsert new customer snapshots into the scored portfolio."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.model import Bundle
from holdfast.models.scoring import (
    FINAL_BUNDLE_NAME,
    RESPONSE_TYPES,
    Scorer,
    make_request_scorer,
    score_customers,
)
from holdfast.operators.portfolio import EXPOSURE_TYPES, latest_per_key
from holdfast.runtime import materialize, resolve_output_dir, path_exists, spread
from holdfast.schema import FEATURES, ID_COLUMN, to_ddl
from holdfast.sources.model_store import load_bundle, load_bundles
from holdfast.sources.requests import Field, catalog_fields, validate_requests
from holdfast.sources.sinks import overwrite_partitions, write_parquet
from holdfast.sources.tables import read_feature_catalog, read_subscribers, stream_table
from holdfast.streaming import batches

CUSTOMERS_PER_SHARD = 1_000_000
MERGE_THRESHOLD_RATIO = 0.25
_MIN_SHARDS = 4
_PORTFOLIO_TYPES = {
    ID_COLUMN: "string",
    "snapshot_id": "bigint",
    "snapshot_at": "timestamp_ntz",
    **EXPOSURE_TYPES,
}


def serve_requests(
    requests_df: DataFrame,
    fields: Sequence[Field],
    bundles: Mapping[str, Bundle],
    output_dir: str,
    trigger: Mapping = batches.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Process each request exactly once: score valid ones into ``replies`` and write the rest to ``rejected``.

    Rejected rows include the request body and the rejection reason.
    """
    candidate_names = bundles.keys() - {FINAL_BUNDLE_NAME}
    score_requests = make_request_scorer(requests_df.sparkSession, bundles)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_requests(spread(batch_df), fields, candidate_names)
        )
        responses_df = score_requests(validated_df.filter("status = 'valid'"), "true")
        rejected_df = validated_df.filter("status != 'valid'").selectExpr(
            "request_id",
            "status",
            "if(status = 'invalid', violations, concat('unknown model: ', requested_model)) as reason",
            "body",
        )
        responses_df = responses_df.selectExpr(
            "request_id", "'scored' as status", *RESPONSE_TYPES, "input_record"
        )
        batches.append_idempotent(responses_df, f"{output_dir}/replies", batch_id)
        batches.append_idempotent(rejected_df, f"{output_dir}/rejected", batch_id)

    payloads_df = requests_df.select("request_id", "body")
    return batches.start_deduplicated(
        payloads_df, "request_id", output_dir, process_batch, trigger
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available prediction requests and return the status and response of every request so far."""
    output_path = resolve_output_dir(spark, "score_request_stream", output_dir)
    fields = catalog_fields(read_feature_catalog(spark, data_dir))
    requests_df = stream_table(spark, data_dir, "predict_requests", files_per_batch)
    serve_requests(
        requests_df, fields, load_bundles(spark, model_dir or data_dir), output_path
    ).awaitTermination()
    column_types = {"request_id": "bigint", "status": "string", **RESPONSE_TYPES}
    responses_df, rejected_df = (
        batches.read_or_empty(
            spark, f"{output_path}/{table}", to_ddl(column_types)
        ).select(*column_types)
        for table in ("replies", "rejected")
    )
    return responses_df.union(rejected_df)


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, [ID_COLUMN], ["snapshot_at", "snapshot_id"]).drop(
        "versions"
    )


def _read_unmerged_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    merge_log_df = batches.read_or_empty(
        spark, f"{output_dir}/portfolio_merges", "changes bigint, batch_id bigint"
    )
    (last_merged_batch_id,) = merge_log_df.selectExpr(
        "coalesce(max(batch_id), -1)"
    ).first()
    schema = f"{to_ddl(_PORTFOLIO_TYPES)}, shard int, batch_id bigint"
    changes_df = batches.read_or_empty(spark, f"{output_dir}/portfolio_changes", schema)
    return changes_df.filter(f"batch_id > {last_merged_batch_id}").drop("batch_id")


def read_portfolio(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest record per customer across the base table and its unmerged changes (merge-on-read)."""
    base_df = batches.read_or_empty(
        spark, f"{output_dir}/portfolio", f"{to_ddl(_PORTFOLIO_TYPES)}, shard int"
    )
    return _get_latest_per_customer(
        base_df.unionByName(_read_unmerged_changes(spark, output_dir))
    ).select(*_PORTFOLIO_TYPES)


def maintain_portfolio(
    customers_df: DataFrame,
    snapshots_df: DataFrame,
    bundle: Bundle,
    output_dir: str,
    trigger: Mapping = batches.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Initialize the portfolio from ``customers_df``, then upsert the score of each customer's latest snapshot.

    Each micro-batch appends its scores to ``portfolio_changes``. These are merged into ``portfolio`` once they exceed
    a quarter of its row count, so the amortized cost of a batch is proportional to its size. ``portfolio`` is
    hash-partitioned by customer ID, with the shard count fixed on the first run. Snapshots with a null customer ID or
    timestamp are written to ``rejected``. Use ``read_portfolio`` to read the current state.
    """
    spark, portfolio_path, layout_path = (
        customers_df.sparkSession,
        f"{output_dir}/portfolio",
        f"{output_dir}/portfolio_layout",
    )
    is_first_run = not path_exists(spark, batches.get_checkpoint_dir(output_dir))
    if is_first_run:
        target_shards_expr = (
            f"greatest(count(*) div {CUSTOMERS_PER_SHARD}, {_MIN_SHARDS})"
        )
        write_parquet(
            customers_df.selectExpr(
                f"least({target_shards_expr}, {batches.MAX_TOUCHED_PARTITIONS}) as shards"
            ),
            layout_path,
        )
    (num_shards,) = spark.read.schema("shards bigint").parquet(layout_path).first()
    scorer = Scorer(spark, [bundle.model])

    def score_records(records_df: DataFrame) -> DataFrame:
        shard_expr = f"int(pmod(xxhash64({ID_COLUMN}), {num_shards})) as shard"
        return score_customers(records_df, bundle, scorer).selectExpr(
            *_PORTFOLIO_TYPES, shard_expr
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal unmerged_count, portfolio_count
        reason_expr = f"case when {ID_COLUMN} is null then 'no customer' when snapshot_at is null then 'no time' end as reason"
        validated_df = batch_df.selectExpr("*", reason_expr)
        batches.append_idempotent(
            validated_df.filter("reason is not null"),
            f"{output_dir}/rejected",
            batch_id,
        )
        changes_df = score_records(validated_df.filter("reason is null"))
        unmerged_count += batches.append_idempotent(
            changes_df, f"{output_dir}/portfolio_changes", batch_id
        ).count()
        if (
            unmerged_count > MERGE_THRESHOLD_RATIO * portfolio_count
            or batches.is_staged(spark, portfolio_path, batch_id)
        ):
            batches.merge_into(
                _read_unmerged_changes(spark, output_dir),
                batch_id,
                portfolio_path,
                "shard",
                _get_latest_per_customer,
            )
            batches.append_idempotent(
                spark.sql(f"select {unmerged_count}L as changes"),
                f"{output_dir}/portfolio_merges",
                batch_id,
            )
            unmerged_count, portfolio_count = 0, count_portfolio_rows()

    def count_portfolio_rows() -> int:
        return batches.read_or_empty(
            spark, portfolio_path, to_ddl(_PORTFOLIO_TYPES)
        ).count()

    if is_first_run:
        null_snapshot_exprs = [
            "bigint(null) as snapshot_id",
            "cast(null as timestamp_ntz) as snapshot_at",
        ]
        overwrite_partitions(
            score_records(
                customers_df.selectExpr(ID_COLUMN, *FEATURES, *null_snapshot_exprs)
            ),
            portfolio_path,
            "shard",
        )
    unmerged_count, portfolio_count = (
        _read_unmerged_changes(spark, output_dir).count(),
        count_portfolio_rows(),
    )
    return batches.start(snapshots_df, output_dir, process_batch, trigger)


def rescore_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score and upsert all available customer snapshots, and return the updated portfolio."""
    output_path = resolve_output_dir(spark, "rescore_upsert_stream", output_dir)
    snapshots_df = stream_table(
        spark, data_dir, "subscriber_snapshots", files_per_batch
    )
    bundle = load_bundle(spark, model_dir or data_dir)
    maintain_portfolio(
        read_subscribers(spark, data_dir), snapshots_df, bundle, output_path
    ).awaitTermination()
    return read_portfolio(spark, output_path)
