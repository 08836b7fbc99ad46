"""Convert raw documents to training token ids: filter, deduplicate twice, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null or empty texts pass through the first three stages unchanged and are dropped by mixing.
Duplicate rows are reduced to one. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanecost.llm import queries
from lanecost.llm.classifiers.toxicity import drop_toxic
from lanecost.llm.mixing.mix import mix_sources
from lanecost.llm.near_duplicates.clusters import drop_near_duplicates
from lanecost.llm.repeats.removal import remove_repeats
from lanecost.llm.tables import ensure_parallelism, read_table
from lanecost.session import build_session
from lanecost.sources.scratch import IterationState


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = queries.toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    return drop_toxic(ensure_parallelism(docs), model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate passages of at least 200 bytes, and drop documents that become empty."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, in shuffled shards. Documents may be repeated or omitted."""
    return mix_sources(docs, queries.TRAINING_MIX, label=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, their text offsets, and digests of the ids and the decoded text."""
    columns = (
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "source",
        "ids",
        "starts",
        "ends",
    )
    return queries.piece_digests(docs).select(*columns)


STAGES = [
    ("toxicity", filter_toxic),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
