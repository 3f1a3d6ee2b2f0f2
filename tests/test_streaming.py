"""Streams must reach the result of the whole table, whatever the order, the batches and the interruptions."""

import random
import shutil
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.explain.trees import tree_attributions
from holdfast.models.scoring import score_customers
from holdfast.schema import TABLE_SCHEMAS
from holdfast.sources.model_store import load_bundle
from holdfast.sources.tables import read_subscribers, read_table, stream_table
from holdfast.streaming import batches, monitors, monitors_sql, serving, serving_sql
from tests.helpers import assert_matches_sql, assert_same_rows, read_table_rows

STREAM_CASES = [
    (
        serving.score_request_stream,
        "predict_requests",
        serving_sql.PREDICTION_RESPONSES,
    ),
    (
        serving.rescore_upsert_stream,
        "subscriber_snapshots",
        serving_sql.CURRENT_PORTFOLIO,
    ),
    (monitors.batch_metrics_stream, "score_log", monitors_sql.DAILY_METRICS),
    (
        monitors.category_drift_stream,
        "subscriber_snapshots",
        monitors_sql.WEEKLY_CATEGORY_DRIFT,
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_shuffled_repeated_deliveries_with_a_crash_in_between(
    spark, small_dir, tmp_path, monkeypatch, job, table, sql
):
    data_dir = tmp_path / "tables"
    output = str(tmp_path / "output")
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    for name in TABLE_SCHEMAS.keys() - {table}:
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    rows = pq.read_table(f"{small_dir}/{table}.parquet")
    order = [*range(len(rows)), *range(0, len(rows), 3)]
    random.Random(7).shuffle(order)

    def deliver(part):
        pq.write_table(
            rows.take(order[part::3]),
            data_dir / f"{table}.parquet" / f"part-{part}.parquet",
        )

    start = batches.start

    def start_with_a_crash(stream, output_dir, handle, trigger):
        def handle_then_crash(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("Lost before the batch was committed.")

        return start(stream, output_dir, handle_then_crash, trigger)

    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batches, "start", start_with_a_crash)
        job(spark, str(data_dir), output, files_per_batch=1)
    deliver(2)
    assert_matches_sql(
        job(spark, str(data_dir), output, files_per_batch=1), small_dir, sql
    )
    assert_matches_sql(job(spark, str(data_dir), output), small_dir, sql)


def test_a_merge_that_dies_while_swapping_partitions_is_repaired_by_its_replay(
    spark, tmp_path
):
    path = str(tmp_path / "totals")
    schema = "amount long, part int"

    def merge(rows, batch_id):
        def added_up(frame):
            return frame.groupBy("part").sum("amount").toDF("part", "amount")

        batches.merge_into(
            spark.createDataFrame(rows, schema), batch_id, path, "part", added_up
        )

    merge([(1, 0), (2, 1)], 0)
    merge([(10, 1)], 1)
    # As if the old partition had been dropped and the new one not yet moved in.
    spark.createDataFrame([], "amount long").write.mode("overwrite").parquet(
        f"{path}/part=1"
    )
    merge([(10, 1)], 1)
    merge([], 2)
    assert sorted(spark.read.parquet(path).collect()) == [(1, 0), (12, 1)]


def test_a_batch_adds_only_its_new_keys_to_a_state_that_outlives_restarts(
    spark, tmp_path
):
    source, handled = str(tmp_path / "ids"), []

    def handle(batch, batch_id):
        handled.append([row.id for row in batch.collect()])

    for count in (1, 2, 2, 3):
        spark.range(count, numPartitions=1).write.parquet(source, "append")
        stream = spark.readStream.schema("id long").parquet(source)
        query = batches.start_deduplicated(
            stream, "id", str(tmp_path), handle, batches.AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert handled == [[0], [1], [], [2]] and (
        state.numRowsUpdated,
        state.numRowsTotal,
    ) == (1, 3)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_a_repeat_counts_once_even_with_another_time_of_arrival(
    spark, small_dir, tmp_path
):
    (folder := tmp_path / "score_log.parquet").mkdir()
    rows = pq.read_table(f"{small_dir}/score_log.parquet")
    output = str(tmp_path / "output")
    for days in (0, 30):
        arrivals = pc.add(rows["logged_at"], timedelta(days))
        delivery = rows.set_column(
            rows.schema.get_field_index("logged_at"), "logged_at", arrivals
        )
        pq.write_table(delivery, folder / f"part-{days}.parquet")
    stream = stream_table(spark, str(tmp_path), "score_log", files_per_batch=1)
    monitors.track_daily_metrics(
        stream, read_table(spark, small_dir, "monitor_settings"), output
    ).awaitTermination()
    metrics = spark.read.parquet(f"{output}/daily_metrics").drop("batch_month")
    assert_matches_sql(metrics, small_dir, monitors_sql.DAILY_METRICS)


def test_small_batches_leave_the_portfolio_alone_until_they_add_up(
    spark, small_dir, tmp_path
):
    (tmp_path / "subscriber_snapshots.parquet").mkdir()
    snapshots = pq.read_table(f"{small_dir}/subscriber_snapshots.parquet")
    output = tmp_path / "output"

    def files_after(starts):
        for start in starts:
            file = tmp_path / "subscriber_snapshots.parquet" / f"part-{start}.parquet"
            pq.write_table(snapshots.slice(start, 20), file)
        stream = stream_table(
            spark, str(tmp_path), "subscriber_snapshots", files_per_batch=1
        )
        customers = read_subscribers(spark, small_dir)
        bundle = load_bundle(spark, small_dir)
        serving.maintain_portfolio(
            customers, stream, bundle, str(output)
        ).awaitTermination()
        return set(output.glob("portfolio/*/*.parquet"))

    first = files_after([0])
    assert files_after(range(20, 100, 20)) == first
    changed = {
        row["customer_id"] for row in snapshots[:100].to_pylist() if row["snapshot_at"]
    } - {None}
    current = serving.read_portfolio(spark, str(output)).collect()
    assert {row.customer_id for row in current if row.snapshot_at} == changed
    assert (
        not files_after(range(100, 160, 20)) & first
        and len(list(output.glob("portfolio_merges/batch_id=*"))) == 1
    )


def test_rejected_requests_keep_their_body_and_replies_their_input(
    spark, small_dir, tmp_path
):
    serving.score_request_stream(spark, small_dir, str(tmp_path))
    sent = {
        row["request_id"]: row["body"]
        for row in read_table_rows(small_dir, "predict_requests")
    }
    replies, rejected = (
        spark.read.parquet(str(tmp_path / table)).collect()
        for table in ("replies", "rejected")
    )
    assert sorted(row.request_id for row in replies + rejected) == sorted(sent)
    assert all(row.reason and row.body == sent[row.request_id] for row in rejected)
    assert all(
        row.expected_monthly_loss
        == row.input_record.monthly_fee * row.churn_probability
        for row in replies
    )


def test_snapshots_without_customer_or_time_are_set_aside(spark, medium_dir, tmp_path):
    serving.rescore_upsert_stream(spark, medium_dir, str(tmp_path))
    snapshots = read_table_rows(medium_dir, "subscriber_snapshots")
    unusable = {
        row["snapshot_id"]
        for row in snapshots
        if row["customer_id"] is None or row["snapshot_at"] is None
    }
    assert (
        {
            row.snapshot_id
            for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
        }
        == unusable
        != set()
    )


def test_scores_and_explanations_are_plain_transformations_of_a_stream(
    spark, small_dir, tmp_path
):
    bundle = load_bundle(spark, small_dir)

    def explained(customers):
        frame = tree_attributions(
            score_customers(customers, bundle), bundle.model, "customer_id"
        ).frame
        return frame.select("customer_id", "churn_probability", "output")

    writer = explained(
        stream_table(spark, small_dir, "subscribers")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "scores"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "scores"))
    assert_same_rows(
        streamed.collect(), explained(read_subscribers(spark, small_dir)).collect()
    )
