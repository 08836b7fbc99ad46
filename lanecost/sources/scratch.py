"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import itertools
import threading
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lanecost.errors import ConfigurationError
from lanecost.sources.files import ScratchFolder
from lanecost.sources.tables import parquet_writer

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()
_path_counter = itertools.count(1)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which MLlib's checkpoints will use as well.

    Only a single-machine session may leave the setting out; it then uses its SQL warehouse folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(
            configured_dir or ScratchFolder(spark, warehouse_dir, "checkpoints").path
        )
    return configured_dir or context.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, which is deleted when the application exits."""
    with _lock:
        parent = get_checkpoint_folder(spark)
        folder_cache = _application_folders.setdefault(spark.sparkContext, {})
        if parent not in folder_cache:
            folder_cache[parent] = ScratchFolder(spark, parent, "application").path
        return folder_cache[parent]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the application folder."""
    return f"{get_application_folder(spark)}/{label}-{next(_path_counter)}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning downstream
    and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


class IterationState:
    """State table for an iterative job. Only the latest version is kept on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next version and delete the old one, invalidating the previously returned DataFrame."""
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, ScratchFolder(
            spark, get_application_folder(spark), self._label
        )
        materialized_df = _materialize_to_parquet(df, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    parquet_writer(df)(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
