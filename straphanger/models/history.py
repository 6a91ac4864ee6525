"""Shared forecasting model: hierarchical target encoding followed by a regression.

Services follow a timetable, so their own history is the best predictor. The model stores the mean
label per group at several *levels*, from coarse (a line) to fine (one service on weekends). Sparse
groups are smoothed towards the previous level, which is also the fallback for unseen categories. A
regression then combines these estimates with any numeric features. It is trained on all examples,
using out-of-fold estimates to avoid target leakage.

The number of groups grows with the network, so their statistics are stored as tables and joined
at scoring time. Only the few regression weights are held in memory.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.storage import Storage, literal_path

# Smoothing strength: at this many examples, a group's mean and its prior have equal weight.
PRIOR_WEIGHT = 1.0

# Huber loss threshold in median absolute deviations, equivalent to 1.345 standard deviations.
_HUBER_DEVIATIONS = 2.0

_HISTORY_SCHEMA = "key bigint, total double, mass double, fold_totals array<double>, fold_masses array<double>"


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for predicting ``label`` from grouping ``levels`` and numeric ``features``.

    With ``is_robust``, the label must be an integer, and is fitted with Huber loss using one
    reweighting step from its median. ``folds`` is the number of folds that trips are split into.
    """

    label: str
    levels: Sequence[Sequence[str]]
    features: Sequence[str] = ()
    is_classifier: bool = False
    is_robust: bool = False
    folds: int = 10

    @property
    def estimates(self) -> list[str]:
        """The names of the columns that hold each level's estimate."""
        return [f"estimate_{level}" for level in range(len(self.levels))]


def _group_key(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash null indicators to distinguish which columns are null.
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])


def _huber_weight(examples: DataFrame) -> Column:
    """Return Huber weights: 1 near the median, inversely proportional to deviation for outliers."""
    median = examples.agg(F.median("label")).first()[0] or 0.0
    deviation = F.abs(F.col("label") - median)
    threshold = _HUBER_DEVIATIONS * (
        examples.agg(F.median(deviation)).first()[0] or 1.0
    )
    return threshold / F.greatest(deviation, F.lit(threshold))


class HistoryModel:
    """A model saved in ``folder``, so it can be trained once and reused to score new data."""

    def __init__(self, spark: SparkSession, spec: ModelSpec, folder: str):
        self._spark = spark
        self._spec = spec
        self._history = f"{folder}/history"
        self._parameters = f"{folder}/parameters.json"

    def train(self, examples: DataFrame) -> None:
        """Train on rows that have ``trip_no`` and the spec's label, level and feature columns."""
        spec = self._spec
        examples = examples.select(
            F.col(spec.label).cast("double").alias("label"),
            F.pmod(F.hash("trip_no"), spec.folds).alias("fold"),
            *dict.fromkeys(
                name for columns in (*spec.levels, spec.features) for name in columns
            ),
        ).persist()
        try:
            weight = _huber_weight(examples) if spec.is_robust else F.lit(1.0)
            weighted = examples.withColumn("weight", weight)
            mean = F.sum(F.col("weight") * F.col("label")) / F.sum("weight")
            count, mean = weighted.agg(F.count("*"), mean).first()
            parameters = {"examples": count, "mean": mean or 0.0}
            if count:
                self._write_history(weighted)
                encoded = self._with_estimates(weighted, mean, out_of_fold=True)
                parameters |= self._fit_weights(encoded)
        finally:
            examples.unpersist()
        Storage(self._spark).write_text(
            self._parameters, json.dumps(parameters, indent=1)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a finite ``prediction`` column. For a classifier it is a probability."""
        parameters_json = Storage(self._spark).read_text(self._parameters)
        if parameters_json is None:
            raise FileNotFoundError(f"no trained model at {self._parameters}")
        parameters = json.loads(parameters_json)
        if not parameters["examples"]:
            return df.withColumn("prediction", F.lit(0.0))
        terms = [weight * F.col(name) for name, weight in parameters["weights"].items()]
        raw_score = sum(terms, F.lit(parameters["intercept"]))
        prediction = (
            1 / (1 + F.exp(-raw_score)) if self._spec.is_classifier else raw_score
        )
        encoded = self._with_estimates(df, parameters["mean"], out_of_fold=False)
        return encoded.select(*df.columns, prediction.alias("prediction"))

    def _write_history(self, examples: DataFrame) -> None:
        def sum_by_fold(value: Column) -> Column:
            fold_conditions = [
                F.col("fold") == fold for fold in range(self._spec.folds)
            ]
            return F.array(
                *[F.sum(F.when(cond, value).otherwise(0.0)) for cond in fold_conditions]
            )

        keys = F.array(*[_group_key(columns) for columns in self._spec.levels])
        weight = F.col("weight")
        weighted_label = F.col("weight") * F.col("label")
        history = (
            examples.select(
                "label", "weight", "fold", F.posexplode(keys).alias("level", "key")
            )
            .groupBy("level", "key")
            .agg(
                F.sum(weighted_label).alias("total"),
                F.sum(weight).alias("mass"),
                sum_by_fold(weighted_label).alias("fold_totals"),
                sum_by_fold(weight).alias("fold_masses"),
            )
        )
        history.write.partitionBy("level").parquet(self._history, mode="overwrite")

    def _with_estimates(
        self, df: DataFrame, global_mean: float, out_of_fold: bool
    ) -> DataFrame:
        """Add each level's smoothed mean, excluding the row's own fold if ``out_of_fold``."""
        label_sum = F.col("total")
        weight_sum = F.col("mass")
        if out_of_fold:
            label_sum -= F.get("fold_totals", F.col("fold"))
            weight_sum -= F.get("fold_masses", F.col("fold"))
        prior = F.lit(global_mean)
        for level, (columns, name) in enumerate(
            zip(self._spec.levels, self._spec.estimates)
        ):
            # Read levels separately so Spark can size each one and broadcast only the small ones.
            partition_path = literal_path(f"{self._history}/level={level}")
            group_stats = self._spark.read.schema(_HISTORY_SCHEMA).parquet(
                partition_path
            )
            smoothed_mean = (label_sum + PRIOR_WEIGHT * prior) / (
                weight_sum + PRIOR_WEIGHT
            )
            df = (
                df.withColumn("key", _group_key(columns))
                .join(group_stats, "key", "left")
                .withColumn(name, F.coalesce(smoothed_mean, prior))
                .drop(*group_stats.columns)
            )
            prior = F.col(name)
        return df.fillna(0, subset=list(self._spec.features))

    def _fit_weights(self, examples: DataFrame) -> dict:
        inputs = [*self._spec.estimates, *self._spec.features]
        features = array_to_vector(F.array(*inputs)).alias("features")
        training_df = examples.select(features, "label", "weight")
        if self._spec.is_classifier:
            estimator = LogisticRegression(
                regParam=0.01, maxIter=20, weightCol="weight"
            )
        else:
            estimator = LinearRegression(
                regParam=1.0, solver="normal", weightCol="weight"
            )
        try:
            model = estimator.fit(training_df.persist())
        finally:
            training_df.unpersist()
        # Distributed float sums vary slightly between runs; round to keep the model reproducible.
        weights = [round(float(weight), 6) for weight in model.coefficients.toArray()]
        return {
            "intercept": round(model.intercept, 6),
            "weights": dict(zip(inputs, weights)),
        }
