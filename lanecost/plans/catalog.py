"""Catalog of predefined queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "facts",
    "corridors",
    "breakdowns",
    "risk",
    "causal",
    "policy",
    "siting",
    "updates",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's query module, in definition order."""
    module = import_module(f"lanecost.plans.{topic}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
