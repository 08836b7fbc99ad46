"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanecost.operators.cleaning import primary_payment
from lanecost.operators.partitioning import deduplicate_by_key
from lanecost.plans.workspaces import open_workspace
from lanecost.sources.tables import input_path
from lanecost.sources.workspace import Workspace
from lanecost.streaming import items, orders
from lanecost.streaming.feeds import FileStreamSource
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def lookups(spark, odd_dir):
    return items.prepare_lookups(Workspace(spark, odd_dir))


@pytest.fixture
def workspace(spark, odd_dir, tmp_path):
    return Workspace(spark, tmp_path / "workspace", Workspace(spark, odd_dir).read)


@pytest.fixture
def deliver(workspace, odd_dir, tmp_path):
    """Return a function that streams a table as two files, restarting the query between them.

    The first run's commit log is deleted to simulate a crash just after writing to the sink.
    """

    def run_stream(table_name, start_query):
        rows = pq.read_table(input_path(odd_dir, table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = FileStreamSource(str(input_dir), files_per_batch=1, state_partitions=2)
        pq.write_table(rows[len(rows) // 2 :], input_dir / "first.parquet")
        start_query(workspace, source).awaitTermination()
        commit_files = list(Path(workspace.root).glob("_progress/*/commits/*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        pq.write_table(rows[: len(rows) // 2], input_dir / "second.parquet")
        start_query(workspace, source).awaitTermination()

    return run_stream


def test_streamed_facts_match_batch_facts(spark, odd_dir, workspace, lookups, deliver):
    deliver("order_items", partial(items.stream_facts, lookups=lookups))
    expected_df = open_workspace(spark, odd_dir).facts()
    assert_same_rows(
        workspace.read(items.LIVE_FACTS).collect(), expected_df.collect(), tolerance=0
    )


def test_streamed_corridors_match_batch_report(
    spark, odd_dir, workspace, lookups, deliver
):
    deliver("order_items", partial(items.stream_corridors, lookups=lookups))
    expected_df = open_workspace(spark, odd_dir).corridors()
    assert_same_rows(
        workspace.read(items.LIVE_CORRIDORS).collect(),
        expected_df.collect(),
        tolerance=0,
    )


def test_payments_are_deduplicated_and_match_batch_primary_payment(
    spark, workspace, deliver
):
    original_conf = spark.conf.getAll
    deliver("order_payments", orders.stream_payments)
    actual_df = workspace.read(orders.LIVE_PAYMENTS)
    payments_df = workspace.read("order_payments")
    expected_df = primary_payment(payments_df).join(
        payments_df.distinct().groupBy("order_id").count(), "order_id"
    )
    assert_same_rows(
        actual_df.drop("payment_sequential").collect(), expected_df.collect()
    )
    assert spark.conf.getAll == original_conf


def test_outcomes_reflect_latest_order_version(workspace, deliver):
    deliver("order_updates", orders.stream_outcomes)
    actual = workspace.read(orders.LIVE_OUTCOMES).collect()
    updates_df = workspace.read("order_updates")
    assert_same_rows(actual, orders.order_outcomes(updates_df).collect())
    sorted_updates = (
        updates_df.toPandas().drop_duplicates().sort_values(["changed_at", "update_id"])
    )
    versions = sorted_updates.groupby("order_id").update_id
    assert_same_rows(
        (row[:3] for row in actual), versions.agg(["count", "last"]).itertuples()
    )


def test_late_updates_are_aggregated_by_event_date(workspace, deliver):
    deliver("order_updates", orders.stream_daily_problems)
    actual = workspace.read(orders.LIVE_DAILY_PROBLEMS).collect()
    updates_df = workspace.read("order_updates")
    assert_same_rows(actual, orders.daily_problems(updates_df).collect())
    versions = updates_df.toPandas().drop_duplicates()
    is_late = (versions.received_at - versions.changed_at).dt.total_seconds() > 86_400
    late_by_day = is_late.groupby(versions.changed_at.dt.date)
    assert_same_rows(
        ((*row[:2], row.late_arrivals) for row in actual),
        late_by_day.agg(["count", "sum"]).itertuples(),
    )


def test_messages_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 100 = 0, id, 0) AS key"
    ).write.parquet(f"{tmp_path}/inbox")
    messages_df = deduplicate_by_key(
        spark.readStream.schema("key long").parquet(f"{tmp_path}/inbox"), "key"
    )
    writer = messages_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 300
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )
