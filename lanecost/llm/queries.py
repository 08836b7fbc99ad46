"""Queries that run each corpus operator with production settings on the full tables in a Parquet input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    sha1,
    sha2,
    size,
    zeroifnull,
)

from lanecost.llm.chat.conversations import format_conversations
from lanecost.llm.classifiers.quality import grade_documents, train_quality
from lanecost.llm.classifiers.toxicity import (
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from lanecost.llm.classifiers.training import is_held_out
from lanecost.llm.columns import to_utf8_bytes
from lanecost.llm.mixing.mix import MixSettings, mix_report
from lanecost.llm.near_duplicates.clusters import near_duplicate_clusters
from lanecost.llm.repeats.removal import find_repeats
from lanecost.llm.tables import ensure_parallelism, read_table
from lanecost.llm.tokenization.pieces import encode_pieces, model_path
from lanecost.llm.vectors.approximate import build_index, nearest_neighbours
from lanecost.llm.vectors.exact import quantize, top_matches
from lanecost.llm.warc.reader import read_archives
from lanecost.llm.warc.writer import write_archives
from lanecost.sources.scratch import new_scratch_path

TOKENIZER = "piece_bpe_32k.model"
TRAINING_MIX = MixSettings(weights=(3, 1, 2), budget_ratio=1.5, max_epochs=2)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return piece_digests(_load_texts(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def piece_digests(documents: DataFrame) -> DataFrame:
    """Encode and decode each text, adding a token count and SHA-256 digests for comparing runs."""
    return encode_pieces(documents, model_path(TOKENIZER), round_trip=True).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for every 50th embedding, after quantizing at scale 256."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return top_matches(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, recomputing each response's digest from its payload."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    digest = coalesce(sha1("payload"), "payload_digest").alias("payload_digest")
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target in the training mix and the number of words sampled from it."""
    return mix_report(read_table(spark, data_dir, "documents"), TRAINING_MIX).drop(
        "shards"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask that selects the assistant's words."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicate_clusters(_load_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated passages of at least 200 bytes, and a digest of the remainder."""
    num_bytes = length(to_utf8_bytes("text")).cast("long")
    return find_repeats(_load_texts(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("remainder")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of toxic sentences."""
    model = toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    return score_toxicity(_load_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("n_offending"),
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    return train_toxicity(
        documents, _load_training_labels(documents.sparkSession, data_dir)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade: 0 for low quality, 1 for good but toxic, 2 for good and non-toxic.

    ``score`` is the probability of grade 1 or higher, and ``kept`` is true when it is at least 0.5.
    """
    grade = col("quality") * (2 - zeroifnull("toxic"))
    labels = _load_training_labels(spark, data_dir).withColumn("grade", grade)
    model = train_quality(read_table(spark, data_dir, "documents"), labels, grades=3)
    meets_threshold = col("tail_probability") >= 0.5
    return grade_documents(_load_texts(spark, data_dir), model, min_grade=1).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "expected_grade",
        col("tail_probability").alias("score"),
        meets_threshold.cast("int").alias("predicted"),
        meets_threshold.alias("kept"),
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
