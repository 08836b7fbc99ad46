"""Read corpus tables from a Parquet input directory."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.sources.tables import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
