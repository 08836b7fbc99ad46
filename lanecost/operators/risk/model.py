"""Training, scoring and persistence of gradient-boosted trees that predict late or cancelled orders."""

from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc

from lanecost.functions.columns import with_derived_columns, named_columns
from lanecost.functions.draws import DEFAULT_SEED, RandomStream
from lanecost.operators.risk import tree_scores
from lanecost.operators.risk.boosting import ROW_KEY, fit_boosted_trees
from lanecost.operators.risk.features import FeatureLayout
from lanecost.sources.files import Location
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.tables import create_small_dataframe

# Pickle the scoring module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_scores)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters, random seed, parallelism and sample size for training.

    Each level of each tree runs as a Spark job of ``tasks`` tasks, by default up to one per core. Training
    uses all balanced rows, unless ``max_rows`` is set for a trial run on a random sample of about that size.
    """

    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = DEFAULT_SEED
    tasks: int | None = None
    max_rows: int | None = None


@dataclass(frozen=True)
class RiskModel:
    """A trained tree ensemble and its feature layout. ``nodes`` holds the flattened trees for scoring on executors."""

    trees: GBTClassificationModel
    nodes: list[tree_scores.Nodes] = field(repr=False)
    layout: FeatureLayout
    auc: float | None = None

    @classmethod
    def fit(
        cls, balanced_df: DataFrame, layout: FeatureLayout, settings: BoostingSettings
    ) -> "RiskModel":
        """Train on materialized ``smote_balance`` output. The result does not depend on row order or the cluster."""
        if settings.max_rows is not None:
            random_index = RandomStream("fit", settings.seed).below(
                max(balanced_df.count(), 1), *ROW_KEY
            )
            balanced_df = balanced_df.filter(f"{random_index} < {settings.max_rows}")
        tree_params = settings.trees, settings.max_depth
        path = fit_boosted_trees(
            balanced_df,
            layout,
            *tree_params,
            settings.learning_rate,
            settings.seed,
            settings.tasks,
        )
        return cls(*_read_trees(balanced_df.sparkSession, path), layout)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with the nine features. Requires no shuffle and supports streaming input.

        Rows are scored in batches without one-hot expansion, so the cost does not grow with the number of indicators.
        """
        nodes, inputs = self.nodes, self.layout.inputs

        @arrow_udf("double")
        def probability(points: pa.Array) -> pa.Array:
            return tree_scores.predict_probabilities(points, nodes, inputs)

        return (
            self.layout.with_point(df)
            .withColumn("probability", probability("point"))
            .drop("point")
        )

    def first_trees(self, num_trees: int) -> "RiskModel":
        """Return the model as it was after ``num_trees`` iterations. Boosting never modifies earlier trees."""
        # The constructor that takes trees is public in Scala but has no Python wrapper.
        java_model_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        java_model = self.trees._java_obj
        truncated_model = java_model_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
        return replace(
            self,
            trees=GBTClassificationModel(truncated_model),
            nodes=self.nodes[:num_trees],
            auc=None,
        )

    def save(self, path: str) -> None:
        """Write the model package: the trees, plus JSON metadata with the feature layout and AUC."""
        self.trees.save(f"{path}/trees")
        Location(SparkSession.active(), f"{path}/package.json").write_json(
            {
                "feature_names": self.layout.names,
                "numeric_features": self.layout.numeric,
                "categorical_features": list(self.layout.levels),
                "vocabularies": self.layout.levels,
                "auc": self.auc,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model package written by ``save``."""
        return cls(
            *_read_trees(spark, f"{path}/trees"),
            read_saved_layout(spark, path),
            read_saved_auc(spark, path),
        )


def read_saved_auc(spark: SparkSession, path: str) -> float | None:
    """Read a saved model's holdout ROC AUC without loading its trees."""
    return _read_package_metadata(spark, path)["auc"]


def read_saved_layout(spark: SparkSession, path: str) -> FeatureLayout:
    """Read a saved model's feature layout without loading its trees."""
    metadata = _read_package_metadata(spark, path)
    levels = {
        name: metadata["vocabularies"][name]
        for name in metadata["categorical_features"]
    }
    return FeatureLayout(metadata["numeric_features"], levels)


def feature_importance(spark: SparkSession, path: str, top_n: int = 10) -> DataFrame:
    """Return a saved model's ``top_n`` features, ranked by average split gain."""
    nodes = spark.read.parquet(f"{path}/trees/data").select("nodeData.*")
    # MLlib stores split gain per row, so multiply by the node's row count to get the total.
    gains = nodes.filter("leftChild >= 0").groupBy(
        *named_columns(position="split.featureIndex")
    )
    gains = gains.agg(
        *named_columns(gain="avg(gain * rawCount)", split_count="count(*)")
    )
    feature_names = create_small_dataframe(
        spark,
        enumerate(read_saved_layout(spark, path).names),
        "position int, feature string",
    )
    top_features = (
        gains.join(feature_names, "position")
        .orderBy(desc("gain"), "feature")
        .limit(top_n)
    )
    rank_expr = "row_number() OVER (ORDER BY gain DESC, feature)"
    return with_derived_columns(top_features, importance_rank=rank_expr).select(
        "importance_rank", "feature", "gain", "split_count"
    )


def _read_trees(
    spark: SparkSession, path: str
) -> tuple[GBTClassificationModel, list[tree_scores.Nodes]]:
    trees = GBTClassificationModel.read().session(spark).load(path)
    weights = trees.treeWeights
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    split_exprs = [
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
        "leftChild",
        "rightChild",
    ]
    nodes = [[] for _ in weights]
    for tree_id, _, prediction, *split_fields in sorted(
        nodes_df.selectExpr("treeID", "id", "prediction", *split_exprs).collect()
    ):
        nodes[tree_id].append((weights[tree_id] * prediction, *split_fields))
    return trees, nodes


def _read_package_metadata(spark: SparkSession, path: str) -> dict:
    return Location(spark, f"{path}/package.json").read_json()
