"""Feature distribution reports: overall statistics, class separation, and drift between training and scoring."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.layout import FeatureLayout
from visitprint.features.matrix import melt_features
from visitprint.features.vocabulary import DEFAULT_TOP_N, rank_values, value_counts
from visitprint.functions.values import sample_std_sql
from visitprint.operators.frames import create_small_dataframe, union_all
from visitprint.operators.matrices import as_matrix, sum_over_batches
from visitprint.operators.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DATASET_NAMES = ("train", "test")


def category_drift(
    train_log: DataFrame, test_log: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compare train and test rank and share for each value in its field's `top_n` in either dataset."""
    ranked = rank_values(
        _union_train_test(value_counts(train_log), value_counts(test_log)),
        ["side", "field"],
    )
    return (
        ranked.groupBy("field", "value")
        .agg(
            *(
                F.expr(f"max(rank) FILTER (WHERE side = '{dataset}') AS {dataset}_rank")
                for dataset in DATASET_NAMES
            ),
            *(
                F.expr(f"max(if(side = '{dataset}', share, 0D)) AS {dataset}_share")
                for dataset in DATASET_NAMES
            ),
        )
        .filter(F.least("train_rank", "test_rank") <= top_n)
    )


def feature_drift(
    train: DataFrame, test: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Compare each feature's mean, standard deviation and share of zeros between the train and test matrices.

    `shift` is the change in the mean, measured in training standard deviations.
    """
    value_exprs = {
        dataset: f"if(side = '{dataset}', value, NULL)" for dataset in DATASET_NAMES
    }
    aggregates = (
        *(f"avg({expr}) AS {dataset}_mean" for dataset, expr in value_exprs.items()),
        *(
            f"{sample_std_sql(expr)} AS {dataset}_std"
            for dataset, expr in value_exprs.items()
        ),
        *(
            f"avg(int({expr} = 0)) AS {dataset}_zero_share"
            for dataset, expr in value_exprs.items()
        ),
    )
    melted = _union_train_test(
        melt_features(train, layout), melt_features(test, layout)
    )
    report = _attach_slot_names(
        melted.groupBy("position").agg(*map(F.expr, aggregates)), layout
    )
    return report.withColumn(
        "shift", F.expr("try_divide(test_mean - train_mean, train_std)")
    )


def feature_separation(
    labelled_features: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Compute each feature's per-class means and Pearson correlation with `target` (null if either is constant)."""
    aggregates = (
        "avg(value) FILTER (WHERE target = 0) AS mean_0",
        "avg(value) FILTER (WHERE target = 1) AS mean_1",
        "count_if(value != 0) AS nonzero_users",
        f"try_divide(covar_samp(value, target), {sample_std_sql('value')} * {sample_std_sql('target')}) AS correlation",
    )
    by_slot = melt_features(labelled_features, layout, "target").groupBy("position")
    return _attach_slot_names(by_slot.agg(*map(F.expr, aggregates)), layout).fillna(
        {"nonzero_users": 0}
    )


def feature_correlations(features: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute the Pearson `correlation` of each feature pair (`slot_a` < `slot_b`); null if either is constant.

    Features are first centred and scaled by their range to avoid precision loss on large values such as epoch times.
    """
    names = sorted(slot.name for slot in layout.slots)
    vectors = materialize(
        features.select(F.array(*names).cast("array<double>").alias("values"))
    )
    by_slot = vectors.select(F.posexplode("values").alias("position", "value")).groupBy(
        "position"
    )
    means, ranges = np.zeros((2, len(names)))
    for position, mean, value_range in by_slot.agg(
        F.avg("value"), F.max("value") - F.min("value")
    ).collect():
        means[position], ranges[position] = mean, value_range
    is_valid = np.isfinite(means) & np.isfinite(ranges) & (ranges > 0)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(batch), len(names)))
        matrix[:, is_valid] = (
            as_matrix(batch["values"])[:, is_valid] - means[is_valid]
        ) / ranges[is_valid]
        return matrix.T @ matrix

    gram = sum_over_batches(vectors, compute_gram_matrix, (len(names), len(names)))

    def compute_correlation(a: int, b: int) -> float | None:
        return (
            np.clip(gram[a, b] / np.sqrt(gram[a, a] * gram[b, b]), -1, 1)
            if is_valid[a] and is_valid[b]
            else None
        )

    rows = (
        (names[a], names[b], compute_correlation(a, b))
        for a, b in combinations(range(len(names)), 2)
    )
    return create_small_dataframe(
        features.sparkSession, rows, "slot_a string, slot_b string, correlation double"
    )


def approx_feature_quantiles(
    features: DataFrame,
    layout: FeatureLayout,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each feature's `value` at each `percentile`, with a relative rank error of about 1 / `accuracy`."""
    sketch = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    stats = (
        melt_features(features, layout)
        .groupBy("position")
        .agg(F.count("*").alias("users"), sketch.alias("values"))
    )
    quantiles = _attach_slot_names(stats, layout).select(
        "slot", "users", F.posexplode("values").alias("index", "value")
    )
    return quantiles.select(
        "slot",
        F.get(F.lit(list(percentiles)), "index").alias("percentile"),
        "users",
        "value",
    )


def _union_train_test(*dfs: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("side", F.lit(dataset)) for dataset, df in zip(DATASET_NAMES, dfs)
    )


def _attach_slot_names(stats: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace `position` with the `slot` name, adding a row of nulls for each slot missing from `stats`."""
    names = enumerate(slot.name for slot in layout.slots)
    slots = create_small_dataframe(
        stats.sparkSession, names, "position int, slot string"
    )
    return slots.join(stats, "position", "left").drop("position")
