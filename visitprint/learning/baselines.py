"""Lightweight baseline models for benchmarking the boosted trees."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys, clean_vectors
from visitprint.features.layout import FeatureLayout
from visitprint.features.matrix import melt_features
from visitprint.functions.values import sample_std_sql, sigmoid
from visitprint.operators.lookups import flag_matches
from visitprint.sources.folders import read_metadata, write_metadata

log = logging.getLogger(__name__)

MAX_ITERATIONS = 500


def topic_share_baseline(
    requests: DataFrame, vectors: DataFrame, component: str = "component0"
) -> DataFrame:
    """Estimate `probability` as the share of a user's `requests` to pages where `component` is positive.

    Requires no training. Laplace (add-one) smoothing keeps users with few requests close to 0.5.
    """
    fractions = topic_share_fractions(requests, vectors, component)
    return fractions.selectExpr(
        "user_id", "requests", "numerator / denominator AS probability"
    )


def topic_share_fractions(
    requests: DataFrame, vectors: DataFrame, component: str = "component0"
) -> DataFrame:
    """Return the `topic_share_baseline` probability as an integer `numerator` and `denominator`."""
    positive_vectors = clean_vectors(vectors).filter(F.col(component) > 0)
    flagged = flag_matches(
        drop_null_keys(requests), positive_vectors, "referer", "leaning"
    )
    return flagged.groupBy("user_id").agg(
        F.count("*").alias("requests"),
        (F.count_if("leaning") + 1).alias("numerator"),
        (F.count("*") + 2).alias("denominator"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression on standardised feature matrix slots. All lists are in the same order as `slots`."""

    layout: FeatureLayout
    slots: list[str]
    centres: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability of class 1 for a row of the feature matrix."""
        features = _standardise_sql(self.slots, self.centres, self.scales)
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {z}" for weight, z in zip(self.coefficients, features)),
        ]
        return sigmoid(
            F.expr(
                f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_metadata(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        metadata = read_metadata(spark, path)
        return cls(**{**metadata, "layout": FeatureLayout(**metadata["layout"])})


def fit_logistic(
    examples: DataFrame, layout: FeatureLayout, l2_penalty: float = 0.005
) -> LinearModel | None:
    """Fit an L2-regularised logistic regression, or return None if either class is missing.

    Minimises the mean log loss plus `l2_penalty` times the sum of squared coefficients. `examples` contains feature
    matrix rows with a `target`. Zero-variance slots are dropped.
    """
    log_odds = examples.selectExpr(
        "ln(try_divide(count_if(target = 1), count_if(target = 0)))"
    ).first()[0]
    if log_odds is None:
        return None
    stats = (
        melt_features(examples, layout)
        .groupBy("position")
        .agg(F.avg("value"), F.expr(sample_std_sql("value")))
    )
    non_constant_stats = sorted(
        (position, mean, stddev)
        for position, mean, stddev in stats.collect()
        if stddev > 0
    )
    if not non_constant_stats:
        return LinearModel(layout, [], [], [], [], log_odds)
    positions, means, stddevs = map(list, zip(*non_constant_stats))
    slot_names = [slot.name for slot in layout.slots]
    slots = [slot_names[position] for position in positions]
    features = array_to_vector(
        F.expr(f"array({', '.join(_standardise_sql(slots, means, stddevs))})")
    )
    estimator = LogisticRegression(
        labelCol="target", regParam=2 * l2_penalty, maxIter=MAX_ITERATIONS, tol=1e-7
    )
    model = estimator.fit(examples.select("target", features.alias("features")))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The logistic regression did not converge within %d iterations",
            MAX_ITERATIONS,
        )
    return LinearModel(
        layout,
        slots,
        means,
        stddevs,
        model.coefficients.toArray().tolist(),
        model.intercept,
    )


def _standardise_sql(
    slots: list[str], means: list[float], stddevs: list[float]
) -> list[str]:
    return [
        f"({slot} - {mean!r}D) / {stddev!r}D"
        for slot, mean, stddev in zip(slots, means, stddevs)
    ]
