"""Compute connected components from a table of links (an edge list)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lanecost.llm.execution import WorkTables

LINK_COLUMNS = "doc_id long, parent long"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, work: WorkTables, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given links from ``doc_id`` to a smaller ``parent``, link each non-root document to its component's smallest id.

    Each iteration partitions the links by ``doc_id``, contracts each partition locally, and then
    redirects each link to its grandparent (pointer jumping). No step collects a whole component: links
    to a high-degree parent stay distributed, and each task emits at most one link per document.
    """
    links = work.store(links, "links")
    while True:
        num_partitions = math.ceil(links.count() / links_per_task) or 1
        contracted = work.store(
            links.repartition(num_partitions, "doc_id").mapInArrow(
                _contract_links, LINK_COLUMNS
            ),
            "contracted",
        )
        endpoints = contracted.selectExpr("stack(2, doc_id, 1, parent, 0) AS (id, up)")
        degrees = endpoints.groupBy("id").agg(
            F.sum("up").alias("parents"), count("*").alias("links")
        )
        if not degrees.filter("parents > 0 AND links > 1").count():
            return contracted
        grandparents = contracted.groupBy(col("doc_id").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        with_grandparents = contracted.join(
            work.store(grandparents, "parents"), "parent", "left"
        )
        links = work.store(
            with_grandparents.select(
                "doc_id", coalesce("grandparent", "parent").alias("parent")
            ),
            "links",
        )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with one link from each non-root id to the smallest id in its local component."""
    pairs = [np.column_stack([batch["doc_id"], batch["parent"]]) for batch in batches]
    if not pairs:
        return
    ids, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
    roots = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    has_parent = ids[roots] != ids
    yield pa.record_batch({"doc_id": ids[has_parent], "parent": ids[roots][has_parent]})
