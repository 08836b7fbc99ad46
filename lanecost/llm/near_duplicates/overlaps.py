"""Build groups of candidate near-duplicates from an inverted index of sketch values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from lanecost.llm.execution import WorkTables
from lanecost.llm.near_duplicates.sketches import SimilaritySettings


def overlap_groups(
    sketches: DataFrame, similarity: SimilaritySettings, work: WorkTables
) -> DataFrame:
    """Return rows of ``leader`` and ``doc_id``. Any two documents with enough sketch overlap share a leader.

    The leader of a posting list is its most representative document, and lists with the same leader
    form a group. This merges the dozens of lists in which the same near-duplicates appear together.
    Output size scales with the number of documents rather than pairs, regardless of posting list length.
    """
    postings = work.store(
        _prefix_filtered_postings(sketches, similarity, work), "postings"
    )
    leader_id = F.max(struct("typicality", "doc_id"))["doc_id"]
    posting_lists = postings.groupBy("value").agg(
        leader_id.alias("leader"), count("*").alias("length")
    )
    leaders = work.store(
        posting_lists.filter("length > 1").select("value", "leader"), "leaders"
    )
    return work.store(
        postings.join(leaders, "value").select("leader", "doc_id").distinct(), "groups"
    )


def _prefix_filtered_postings(
    sketches: DataFrame, similarity: SimilaritySettings, work: WorkTables
) -> DataFrame:
    """Return postings for each document's shared sketch values, excluding its most frequent ones.

    Near-duplicates share at least ``n`` values, so their rarest shared value is not among the ``n - 1``
    most frequent in either sketch (Chaudhuri, Ganti and Kaushik, 2006). This prefix filter removes
    documents that share only a common line or passage, without losing any near-duplicates.
    """
    # The hash distinguishes sketches with the same id, so each list collected below is bounded by the sketch size.
    keyed = sketches.withColumns(
        {"sketch_hash": F.hash("sketch"), "retained": size("sketch")}
    )
    postings = keyed.select(
        "doc_id", "sketch_hash", "retained", explode("sketch").alias("value")
    )
    frequencies = work.store(
        postings.groupBy("value").count().filter("count > 1"), "frequencies"
    )
    by_document = postings.join(frequencies, "value").groupBy(
        "doc_id", "sketch_hash", "retained"
    )
    shared_values = by_document.agg(
        sort_array(collect_list(struct("count", "value")), asc=False)["value"].alias(
            "values"
        ),
        (F.sum("count") / col("retained")).alias("typicality"),
    )
    numerator, denominator = similarity.ratio()
    min_matches = least(
        lit(similarity.sketch_matches()),
        ceil(col("retained") * numerator / denominator).cast("int"),
    )
    return shared_values.select(
        "doc_id",
        "typicality",
        explode(F.slice("values", min_matches, size("values"))).alias("value"),
    )
