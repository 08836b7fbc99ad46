"""A Parquet file stream source, and checkpointed sinks that avoid duplicate output after a restart."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lanecost.sources.schemas import INPUT_SCHEMAS
from lanecost.sources.workspace import Workspace

# Late and duplicate rows must always be handled, so state is never evicted and must be able to exceed memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """The landing folder for one table's files, with its rate limit and trigger settings.

    ``files_per_batch`` limits how much one micro-batch, and thus one hot key, can send to a task. Without a
    trigger ``interval`` such as ``"1 minute"``, the job processes all available files and stops. The number of
    ``state_partitions`` is fixed on a job's first start; it defaults to the number of shuffle partitions.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema. Files are read regardless of age."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        ).parquet(self.path)


def start_append_stream(
    workspace: Workspace, name: str, df: DataFrame, feed: FileStreamSource
) -> StreamingQuery:
    """Append each micro-batch to a table. The file sink's commit log ensures exactly-once output."""
    table = workspace.table(name)
    schema = StructType(df.schema.fields).toNullable()
    folder = (table.latest() or table.record(schema=schema.jsonValue())).path
    return _start_query(
        workspace, name, df.writeStream.format("parquet").option("path", folder), feed
    )


def start_upsert_stream(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    feed: FileStreamSource,
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch. Replaying a batch is idempotent."""
    table = workspace.table(name)
    writer = df.writeStream.outputMode("update")
    return _start_query(
        workspace,
        name,
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, key)),
        feed,
    )


def start_foreach_batch_stream(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    feed: FileStreamSource,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of a stateless stream and its ID. The last batch may be replayed."""
    return _start_query(
        workspace, name, df.writeStream.foreachBatch(process_batch), feed
    )


def _start_query(
    workspace: Workspace, name: str, writer: DataStreamWriter, feed: FileStreamSource
) -> StreamingQuery:
    spark = workspace.spark
    settings = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if feed.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    writer = (
        writer.trigger(processingTime=feed.interval)
        if feed.interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_spark_conf(spark, settings):
        return writer.option(
            "checkpointLocation", f"{workspace.root}/_progress/{name}"
        ).start()


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
