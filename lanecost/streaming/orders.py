"""Aggregate payments and order updates that may be late, out of order or duplicated.

No watermark is set, because late rows must never be dropped. Deduplication stores one state row per ID
and each aggregate holds only a few values, so state entries stay bounded even for a high-volume order or day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanecost.functions.columns import named_columns
from lanecost.operators.cleaning import LARGEST_PAYMENT, with_order_timestamps
from lanecost.operators.facts import with_delivery_flags
from lanecost.operators.partitioning import deduplicate_by_key
from lanecost.sources.workspace import Workspace
from lanecost.streaming.feeds import FileStreamSource, start_upsert_stream

LIVE_PAYMENTS = "live_payments"
LIVE_OUTCOMES = "live_outcomes"
LIVE_DAILY_PROBLEMS = "live_daily_problems"


def running_primary_payment(payments: DataFrame) -> DataFrame:
    """Return each order's largest payment so far and its count of distinct payments."""
    payments_by_order = deduplicate_by_key(
        payments, "order_id", "payment_sequential"
    ).groupBy("order_id")
    primary_payments = payments_by_order.agg(
        *named_columns(payment=LARGEST_PAYMENT, payment_count="count(*)")
    )
    return primary_payments.select("order_id", "payment.*", "payment_count")


def order_outcomes(updates: DataFrame) -> DataFrame:
    """Return each order's flags from its latest update, and when it was first flagged as a problem."""
    latest_update_expr = """max_by(
        struct(update_id, changed_at, order_status, delivery_delay_days, is_delayed, is_cancelled, is_problem_order),
        struct(changed_at, update_id))"""
    orders = (
        _flag_order_updates(updates)
        .groupBy("order_id")
        .agg(
            *named_columns(
                version_count="count(*)",
                current=latest_update_expr,
                first_problem_at="min(if(is_problem_order = 1, changed_at, NULL))",
            )
        )
    )
    return orders.select("order_id", "version_count", "current.*", "first_problem_at")


def daily_problems(updates: DataFrame) -> DataFrame:
    """Count updates, reported problems and late arrivals by event date (``changed_at``)."""
    return (
        _flag_order_updates(updates)
        .groupBy(*named_columns(change_date="date(changed_at)"))
        .agg(
            *named_columns(
                update_count="count(*)",
                delayed_updates="sum(is_delayed)",
                cancelled_updates="sum(is_cancelled)",
                problem_updates="sum(is_problem_order)",
                late_arrivals="count_if(received_at > changed_at + interval 24 hours)",
            )
        )
    )


def stream_payments(workspace: Workspace, feed: FileStreamSource) -> StreamingQuery:
    """Apply ``running_primary_payment`` to the feed and upsert the results into ``live_payments``."""
    payments = running_primary_payment(feed.read(workspace.spark, "order_payments"))
    return start_upsert_stream(workspace, LIVE_PAYMENTS, payments, ["order_id"], feed)


def stream_outcomes(workspace: Workspace, feed: FileStreamSource) -> StreamingQuery:
    """Apply ``order_outcomes`` to the feed and upsert the results into ``live_outcomes``."""
    outcomes = order_outcomes(feed.read(workspace.spark, "order_updates"))
    return start_upsert_stream(workspace, LIVE_OUTCOMES, outcomes, ["order_id"], feed)


def stream_daily_problems(
    workspace: Workspace, feed: FileStreamSource
) -> StreamingQuery:
    """Upsert the feed's ``daily_problems`` into ``live_daily_problems``, updating past days as late data arrives."""
    daily_counts = daily_problems(feed.read(workspace.spark, "order_updates"))
    return start_upsert_stream(
        workspace, LIVE_DAILY_PROBLEMS, daily_counts, ["change_date"], feed
    )


def _flag_order_updates(updates: DataFrame) -> DataFrame:
    return with_delivery_flags(
        with_order_timestamps(deduplicate_by_key(updates, "update_id"))
    )
