"""Build facts and corridor metrics by joining streaming order items to static tables.

Each micro-batch is joined as a batch DataFrame, so adaptive query execution can split a skewed seller, product
or order key across tasks. The batch ID is committed with the output, so replayed batches are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanecost.concurrency import map_concurrently
from lanecost.operators.corridors import (
    compute_corridor_contributions,
    compute_corridor_means,
    aggregate_corridor_totals,
)
from lanecost.operators.facts import costed_items, processed_orders
from lanecost.operators.master import ItemLookups, attach_lookups
from lanecost.sources.scratch import materialize
from lanecost.sources.stored_table import StoredTable
from lanecost.sources.workspace import Workspace
from lanecost.streaming.feeds import FileStreamSource, start_foreach_batch_stream

LIVE_FACTS = "live_facts"
LIVE_CORRIDORS = "live_corridors"
_LIVE_TOTALS = "live_corridor_totals"


def prepare_lookups(workspace: Workspace) -> ItemLookups:
    """Clean, join and materialize the static lookup tables once. The result can be shared across streams."""
    tables = vars(ItemLookups.from_tables(workspace.read))
    return ItemLookups(
        *map_concurrently(
            workspace.spark, lambda name: materialize(tables[name], name), tables
        )
    )


def stream_facts(
    workspace: Workspace, feed: FileStreamSource, lookups: ItemLookups | None = None
) -> StreamingQuery:
    """Enrich incoming items with locations and costs, and append them to ``live_facts``."""
    lookups, facts_table = lookups or prepare_lookups(workspace), workspace.table(
        LIVE_FACTS
    )

    def process_batch(items: DataFrame, batch: int) -> None:
        if not _is_batch_committed(facts_table, batch):
            facts_table.append(
                processed_orders(attach_lookups(items, lookups)), batch=batch
            )

    return start_foreach_batch_stream(
        workspace,
        LIVE_FACTS,
        feed.read(workspace.spark, "order_items"),
        process_batch,
        feed,
    )


def stream_corridors(
    workspace: Workspace, feed: FileStreamSource, lookups: ItemLookups | None = None
) -> StreamingQuery:
    """Overwrite ``live_corridors`` with cumulative corridor metrics after each micro-batch."""
    lookups = lookups or prepare_lookups(workspace)
    totals_table = workspace.table(_LIVE_TOTALS)
    corridors_table = workspace.table(LIVE_CORRIDORS)

    def process_batch(items: DataFrame, batch: int) -> None:
        if not _is_batch_committed(totals_table, batch):
            contributions = compute_corridor_contributions(
                costed_items(attach_lookups(items, lookups))
            )
            contributions = (
                contributions.unionByName(totals_table.read())
                if totals_table.latest()
                else contributions
            )
            totals_table.replace(aggregate_corridor_totals(contributions), batch=batch)
        corridors_table.replace(compute_corridor_means(totals_table.read()))

    return start_foreach_batch_stream(
        workspace,
        LIVE_CORRIDORS,
        feed.read(workspace.spark, "order_items"),
        process_batch,
        feed,
    )


def _is_batch_committed(table: StoredTable, batch: int) -> bool:
    latest = table.latest()
    return latest is not None and latest.notes.get("batch") == batch
