"""Predict from a source row alone whether its copy is missing or mismatched."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.frames import create_local_df, unpivot
from tieout.functions.columns import named, make_struct
from tieout.learning.features import (
    CATEGORY,
    Feature,
    fit_features,
    level_column_names,
    with_feature_levels,
)
from tieout.operators.comparison import Comparison
from tieout.operators.status import MATCHING
from tieout.storage.files import AnyPath, Location
from tieout.storage.scratch import TemporaryTable, materialize

# Minimum number of distinct rows per leaf, so that its exception rate is a reliable estimate.
MIN_LEAF_CELLS = 40
MAX_TREE_DEPTH = 9
# Categorical values are target-encoded into grades by exception rate. Grade 0 is the baseline.
NUM_RISK_GRADES = 32

_GRADES_SCHEMA = "place int, value string, grade int"


def label_exceptions(comparison: Comparison) -> DataFrame:
    """Label every left row with ``is_exception``: whether its copy is missing or mismatched."""
    left_columns = [
        comparison.left(name).alias(name) for name in comparison.layout.names["left"]
    ]
    label = (comparison.status != MATCHING).alias("is_exception")
    return comparison.pairs.filter(F.col("in_left")).select(*left_columns, label)


@dataclass(frozen=True)
class RiskModel:
    """A decision tree over binned features. Replication errors tend to follow rules a tree can learn,
    such as one channel after a given date. A row's risk is the exception rate of its leaf.
    """

    features: list[Feature]
    grades: DataFrame
    tree: DecisionTreeRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str = "is_exception",
        categories: Collection[str] = (),
    ) -> RiskModel:
        """Fit on all of ``df``, first aggregating rows with identical levels into weighted examples.

        List nominal numeric columns, such as IDs, in ``categories``.
        """
        features = fit_features(df, columns, categories=categories)
        grades = _fit_category_grades(df, features, named(label))
        level_columns = level_column_names(features)
        training_df = (
            _encode_features(df, features, grades)
            .groupBy(*level_columns, named(label).cast("double").alias("label"))
            .agg(F.count("*").cast("double").alias("weight"))
        )
        # Spark requires more examples than levels. Padding with near-zero-weight examples of both
        # labels guarantees that, and yields a risk of 0.5 when there is no training data.
        max_levels = max(map(_level_count, features))
        prior_df = df.sparkSession.range(2 * max_levels, numPartitions=1).select(
            *[F.lit(0)] * len(level_columns),
            (F.col("id") < max_levels).cast("double"),
            F.lit(2.0**-8),
        )
        # Use a regression tree on 0/1 labels: Spark's classifier merges leaves that predict the
        # same class, even when their rates differ widely.
        regressor = DecisionTreeRegressor(
            featuresCol="_tieout_features",
            predictionCol="risk",
            weightCol="weight",
            maxDepth=MAX_TREE_DEPTH,
            maxBins=max_levels,
            minInstancesPerNode=MIN_LEAF_CELLS,
            seed=0,
        )
        return cls(
            features,
            grades,
            regressor.fit(_with_feature_vector(training_df.union(prior_df), features)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: AnyPath) -> RiskModel:
        """Load the latest model version that ``save`` fully wrote under ``path``."""
        root = Location(spark, path)
        complete_versions = [
            name for name in root.names() if (root / name / "features.json").exists()
        ]
        if not complete_versions:
            raise FileNotFoundError(f"no model has been stored at {root}")
        latest_dir = root / complete_versions[-1]
        features = [
            Feature(**fields)
            for fields in json.loads((latest_dir / "features.json").read_text())
        ]
        tree = DecisionTreeRegressionModel.load(str(latest_dir / "tree"))
        return cls(features, (latest_dir / "grades").read_rows(), tree)

    def save(self, spark: SparkSession, path: AnyPath) -> RiskModel:
        """Save the model as the next numbered version under ``path``, keeping earlier versions."""
        root = Location(spark, path)
        version = (
            max((int(name) for name in root.names() if name.isdigit()), default=0) + 1
        )
        version_dir = root / f"{version:06d}"
        self.tree.save(str(version_dir / "tree"))
        (version_dir / "grades").create_rows(self.grades)
        (version_dir / "features.json").create_text(
            json.dumps([asdict(feature) for feature in self.features])
        )
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``risk`` score from 0 to 1. ``df`` must have the columns the model was fitted on."""
        vectorized_df = _with_feature_vector(
            _encode_features(df, self.features, self.grades), self.features
        )
        return self.tree.transform(vectorized_df).select(
            *map(named, df.columns), "risk"
        )


def _fit_category_grades(
    df: DataFrame, features: Sequence[Feature], label: Column
) -> DataFrame:
    """Grade each categorical value whose exception rate differs significantly from the base rate.

    The significance threshold increases with the feature's cardinality.
    """
    value_structs = [
        make_struct(place=index, value=feature.measure())
        for index, feature in enumerate(features)
        if feature.kind == CATEGORY
    ]
    if not value_structs:
        return create_local_df(df.sparkSession, [], _GRADES_SCHEMA)
    key_count = F.col("keys")
    hit_count = F.col("hits")
    grouped = unpivot(df, value_structs, keep=[label.alias("label")]).groupBy(
        "place", "value"
    )
    with TemporaryTable(
        grouped.agg(F.count("*"), F.count_if("label"))
    ) as materialized_df:
        counts_df = materialized_df.toDF("place", "value", "keys", "hits")
        feature_stats = counts_df.groupBy("place").agg(
            F.sum(hit_count) / F.sum(key_count), 2 * F.log(F.count("*"))
        )
        # The square root spreads low rates, which are the most common, over more grades.
        grade = 1 + F.round(F.sqrt(hit_count / key_count) * (NUM_RISK_GRADES - 2)).cast(
            "int"
        )
        return materialize(
            counts_df.join(
                F.broadcast(feature_stats.toDF("place", "base_rate", "needed")), "place"
            )
            .filter(
                _log_likelihood_ratio(key_count, hit_count, F.col("base_rate"))
                > F.col("needed")
            )
            .select("place", "value", grade.alias("grade"))
        )


def _log_likelihood_ratio(
    key_count: Column, hit_count: Column, base_rate: Column
) -> Column:
    """Return the log-likelihood ratio of the observed hit rate against the base rate."""
    outcomes = ((hit_count, base_rate), (key_count - hit_count, 1 - base_rate))
    terms = (
        count * F.log(F.try_divide(count, key_count * probability))
        for count, probability in outcomes
    )
    return sum(map(F.zeroifnull, terms))


def _encode_features(
    df: DataFrame, features: Sequence[Feature], grades: DataFrame
) -> DataFrame:
    level_columns = level_column_names(features)
    lookup_row_count = grades.count()
    encoded_df = with_feature_levels(df, features)
    for index, name in enumerate(level_columns):
        if features[index].kind == CATEGORY:
            lookup_df = (
                grades.filter(F.col("place") == index)
                .drop("place")
                .toDF(name, "_tieout_grade")
            )
            joined_df = join_lookup(
                encoded_df,
                lookup_df,
                [name],
                spread_by=level_columns,
                table_rows=lookup_row_count,
            )
            encoded_df = joined_df.withColumn(name, F.zeroifnull("_tieout_grade")).drop(
                "_tieout_grade"
            )
    return encoded_df


def _level_count(feature: Feature) -> int:
    return NUM_RISK_GRADES if feature.kind == CATEGORY else feature.level_count


def _with_feature_vector(
    encoded_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    # Mark features as nominal so Spark evaluates every level; it samples splits for continuous ones.
    nominal_attrs = [
        {"idx": i, "num_vals": _level_count(feature)}
        for i, feature in enumerate(features)
    ]
    metadata = {
        "ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": len(features)}
    }
    vector = array_to_vector(F.array(*level_column_names(features)))
    return encoded_df.select("*", vector.alias("_tieout_features", metadata=metadata))
