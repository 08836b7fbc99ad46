"""Write the item-level cost facts and the corridor report."""

import logging

from pyspark.sql import DataFrame, Observation

from lanecost.operators.cleaning import zip_centroids
from lanecost.operators.corridors import corridor_summary, rank_corridors
from lanecost.operators.facts import processed_orders
from lanecost.operators.master import master_table
from lanecost.sources.reports import write_corridor_report
from lanecost.sources.workspace import CENTROIDS, CORRIDOR_REPORT, FACTS, Workspace

log = logging.getLogger(__name__)


def store_facts(workspace: Workspace) -> dict[str, int]:
    """Overwrite the fact table and return the ``dropped`` and ``remaining`` item counts observed during the write.

    Also saves the centroids, so that updates can geocode items without the raw geolocation points.
    """
    workspace.table(CENTROIDS).replace(zip_centroids(workspace.read("geolocation")))
    master = master_table(workspace.read, workspace.read(CENTROIDS))
    observation = Observation()
    workspace.table(FACTS).replace(processed_orders(master, observation))
    counts = observation.get
    log.info("Dropped %(dropped)d unlocated items; %(remaining)d remain.", counts)
    return counts


def save_corridor_report(workspace: Workspace, corridors: DataFrame) -> None:
    """Replace the saved corridor report with ``corridors``."""
    workspace.output(CORRIDOR_REPORT).publish(
        lambda path: write_corridor_report(corridors, path)
    )


def summarize_corridors(workspace: Workspace) -> None:
    """Rebuild the corridor report from the stored facts."""
    save_corridor_report(workspace, corridor_summary(workspace.facts()))


def run_corridor_costing(workspace: Workspace) -> DataFrame:
    """Write the facts and the corridor report, then read the report back and return it with ranks."""
    store_facts(workspace)
    summarize_corridors(workspace)
    return rank_corridors(workspace.corridors())
