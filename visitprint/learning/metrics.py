"""Binary classification metrics. Every function takes rows with a 0/1 `target` and a `probability` of class 1."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from visitprint.functions.values import floor_scaled, threshold_label
from visitprint.operators.frames import create_small_dataframe
from visitprint.operators.limits import group_limit
from visitprint.operators.ordering import SLICE_COLUMN, add_row_numbers
from visitprint.operators.sketches import MERGE_GROUPS
from visitprint.operators.workspace import checkpoint

# Clip probabilities so that the log loss of a fully confident wrong prediction stays finite.
MIN_PROBABILITY = 1e-15

# Counts concordant pairs across slices, given one row per slice: each positive outranks all negatives in lower slices.
CROSS_SLICE_WINS_SQL = f"""aggregate(
    sort_array(collect_list(struct({SLICE_COLUMN}, positives, negatives))),
    struct(0D AS wins, 0D AS below),
    (sums, slice) -> struct(sums.wins + slice.positives * sums.below AS wins, sums.below + slice.negatives AS below)
).wins"""

# Scores of model variants are shuffled in quantile bands, with edges estimated from this many sampled users per band.
MAX_BANDS, SAMPLED_PER_BAND = 1000, 20
BANDS_PER_TASK = 200
SCORE_COUNTS_DTYPE = np.dtype(
    [("probability", float), ("positives", np.int32), ("negatives", np.int32)]
)
BAND_SUMS_SCHEMA = (
    "positives bigint, negatives bigint, wins double, correct bigint, loss double"
)

MarginsFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


def evaluate(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `users`, `positives`, `negatives`, `accuracy`, `log_loss` and the exact `auc` for each group.

    The AUC is the fraction of concordant positive-negative pairs, with ties counting half, or null if only one class
    is present. Pairs are counted without materializing them: within slices of the sorted scores, then across slices.
    """
    return _evaluate_counts(
        _class_counts(scored_df, *group_cols, "probability"), group_cols
    )


def evaluate_variants(examples: DataFrame, margins_fn: MarginsFn) -> DataFrame:
    """Compute the `evaluate` metrics per model `variant`. `margins_fn` yields (variant id, log-odds) for a batch.

    Identical scores are pre-aggregated within each batch and shuffled once, as one row per score band rather than
    one per user. Band edges only affect load balancing across tasks, never the result.
    """
    schema = StructType.fromDDL(
        f"variant int, {SLICE_COLUMN} int, below bigint, {BAND_SUMS_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        running_negatives = 0
        for (variant, _, slice_id), parts in groupby(rows, lambda row: row[:3]):
            sums = _band_sums(
                np.frombuffer(b"".join(part[3] for part in parts), SCORE_COUNTS_DTYPE)
            )
            band_position = {
                "variant": variant,
                SLICE_COLUMN: slice_id,
                "below": running_negatives,
            }
            yield pa.RecordBatch.from_pylist([band_position | sums], arrow_schema)
            running_negatives += sums["negatives"]

    keys = ["variant", "probability"]
    sorted_df = (
        ScoreBands(examples)
        .pack(margins_fn)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    sliced_df = sorted_df.select(
        *keys, F.spark_partition_id().alias(SLICE_COLUMN), "scores"
    )
    return _metrics_from_slices(
        sliced_df.mapInArrow(aggregate_partition, schema), ["variant"]
    )


class ScoreBands:
    """Buckets example scores into bands of roughly equal user count, using a sample that is drawn only once."""

    def __init__(self, examples: DataFrame, users: int | None = None):
        users = examples.count() if users is None else users
        self.examples, self._sample = examples, []
        self._bands = min(
            MAX_BANDS, math.ceil(users / group_limit(examples.sparkSession))
        )
        if self._bands > 1:
            sample_df = examples.sample(
                min(1.0, SAMPLED_PER_BAND * self._bands / users), seed=0
            )
            self._sample = sample_df.toArrow().combine_chunks().to_batches()

    def pack(self, margins_fn: MarginsFn) -> DataFrame:
        """Serialize score counts into one row per batch, `variant` and band.

        `probability` is the band's lower edge, and `scores` holds its `SCORE_COUNTS_DTYPE` records as binary.
        """
        edges_by_variant = {
            variant: np.unique(
                [
                    0.0,
                    *np.quantile(
                        _sigmoid(margins), np.arange(1, self._bands) / self._bands
                    ),
                ]
            )
            for batch in self._sample
            for variant, margins in margins_fn(batch)
        }

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_positive = batch["target"].to_numpy() == 1
                for variant, margins in margins_fn(batch):
                    counts = np.rec.fromarrays(
                        _count_scores(_sigmoid(margins), is_positive, ~is_positive),
                        dtype=SCORE_COUNTS_DTYPE,
                    )
                    lower_edges = edges_by_variant.get(variant, np.zeros(1))
                    spans = pairwise(
                        [*counts["probability"].searchsorted(lower_edges), len(counts)]
                    )
                    scores = [
                        np.asarray(counts)[start:end].tobytes() for start, end in spans
                    ]
                    variant_ids = np.full(len(lower_edges), variant, np.int32)
                    yield pa.record_batch(
                        {
                            "variant": variant_ids,
                            "probability": lower_edges,
                            "scores": scores,
                        }
                    )

        return self.examples.mapInArrow(
            pack_batches, "variant int, probability double, scores binary"
        )

    def figures(
        self, margins_fn: MarginsFn, n_variants: int
    ) -> list[tuple[int, float, float, float | None]]:
        """Return (variant id, accuracy, log loss, exact AUC) for each of the `n_variants` variants, sorted by id.

        Takes one pass and one shuffle. Only band aggregates are collected, at most `MAX_BANDS` rows per variant.
        """
        schema = StructType.fromDDL(
            f"variant int, probability double, {BAND_SUMS_SCHEMA}"
        )
        keys = ["variant", "probability"]
        arrow_schema = to_arrow_schema(schema)

        def aggregate_bands(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            sums = [
                dict(zip(keys, band_key))
                | _band_sums(
                    np.frombuffer(
                        b"".join(part[2] for part in parts), SCORE_COUNTS_DTYPE
                    )
                )
                for band_key, parts in groupby(rows, lambda row: row[:2])
            ]
            yield pa.RecordBatch.from_pylist(sums, arrow_schema)

        n_cores = self.examples.sparkSession.sparkContext.defaultParallelism
        n_bands = n_variants * self._bands
        n_partitions = max(1, min(n_cores, n_bands), n_bands // BANDS_PER_TASK)
        sums_df = (
            self.pack(margins_fn)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(aggregate_bands, schema)
        )
        sorted_bands = sums_df.toArrow().sort_by([(key, "ascending") for key in keys])
        variant_ids, starts, sizes = np.unique(
            sorted_bands["variant"].to_numpy(), return_index=True, return_counts=True
        )
        return [
            (int(variant), *_metrics_from_bands(sorted_bands.slice(*span)))
            for variant, *span in zip(variant_ids, starts, sizes)
        ]


def _metrics_from_bands(bands: pa.Table) -> tuple[float, float, float | None]:
    """Compute accuracy, log loss and AUC from band aggregates sorted by ascending score."""
    positives, negatives, wins, correct, loss = (
        bands[name].to_numpy().astype(float)
        for name in ("positives", "negatives", "wins", "correct", "loss")
    )
    n_users = positives.sum() + negatives.sum()
    n_pairs = positives.sum() * negatives.sum()
    wins += positives * (negatives.cumsum() - negatives)
    return (
        float(correct.sum() / n_users),
        float(loss.sum() / n_users),
        float(wins.sum() / n_pairs) if n_pairs else None,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _count_scores(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, with the positive and negative counts for each."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return distinct_scores, *(
        np.bincount(inverse, weights).astype(np.int64)
        for weights in (positives, negatives)
    )


def _band_sums(counts: np.ndarray) -> dict[str, float]:
    """Aggregate one band's score counts into a `BAND_SUMS_SCHEMA` row. `wins` only counts pairs within the band."""
    probs, positives, negatives = _count_scores(
        *(counts[name] for name in SCORE_COUNTS_DTYPE.names)
    )
    positive_loss, negative_loss = (
        -np.log(np.maximum(prob, MIN_PROBABILITY)) for prob in (probs, 1 - probs)
    )
    return {
        "positives": positives.sum(),
        "negatives": negatives.sum(),
        "wins": (positives * (negatives.cumsum() - negatives / 2)).sum(),
        "correct": np.where(probs > 0.5, positives, negatives).sum(),
        "loss": (positives * positive_loss + negatives * negative_loss).sum(),
    }


def _evaluate_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def add_running_negatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_negatives = 0
        for batch in batches:
            negatives = batch["negatives"].to_numpy()
            yield batch.append_column(
                "below", pa.array(running_negatives + negatives.cumsum() - negatives)
            )
            running_negatives += negatives.sum()

    # Neither grouping by the range partition key nor scanning each sorted partition needs another shuffle.
    keys = [*group_cols, "probability"]
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    scores_df = (
        counts_df.repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(*sums)
        .sortWithinPartitions(*keys)
    )
    scores_df = scores_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    per_score_metrics = {
        "wins": positives * (negatives / 2),
        "correct": F.when(threshold_label(probability) == 1, positives).otherwise(
            negatives
        ),
        "loss": positives * _negative_log_likelihood(probability)
        + negatives * _negative_log_likelihood(1 - probability),
    }
    cumulative_df = scores_df.mapInArrow(
        add_running_negatives,
        StructType([*scores_df.schema, StructField("below", LongType())]),
    )
    return _metrics_from_slices(
        cumulative_df.withColumns(per_score_metrics), group_cols
    )


def _metrics_from_slices(bands_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the `evaluate` metrics from band aggregates and `below`, the preceding negative count in each slice."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    cross_group_wins = F.sum(positives).cast("double") * F.min("below")
    slices_df = bands_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(
            F.sum(name).alias(name)
            for name in ("positives", "negatives", "correct", "loss")
        ),
        (
            F.sum(F.col("wins") + positives.cast("double") * F.col("below"))
            - cross_group_wins
        ).alias("wins"),
    )
    n_users = F.sum(positives + negatives)
    wins = F.sum("wins") + F.expr(CROSS_SLICE_WINS_SQL)
    return slices_df.groupBy(*group_cols).agg(
        F.zeroifnull(n_users).alias("users"),
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
        (F.sum("correct") / n_users).alias("accuracy"),
        (F.sum("loss") / n_users).alias("log_loss"),
        F.try_divide(wins, F.sum(positives).cast("double") * F.sum(negatives)).alias(
            "auc"
        ),
    )


def roc_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the exact area under the ROC curve."""
    return evaluate(scored_df).select("positives", "negatives", "auc")


def accuracy(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row with the confusion matrix counts and the accuracy."""
    return scored_df.withColumn(
        "prediction", threshold_label(F.col("probability"), threshold)
    ).selectExpr(
        "count(*) AS users",
        "count_if(prediction = 1 AND target = 1) AS true_positives",
        "count_if(prediction = 1 AND target = 0) AS false_positives",
        "count_if(prediction = 0 AND target = 0) AS true_negatives",
        "count_if(prediction = 0 AND target = 1) AS false_negatives",
        "try_divide(count_if(prediction = target), count(*)) AS accuracy",
    )


def log_loss(scored_df: DataFrame) -> DataFrame:
    """Return one row with the mean cross-entropy and the `baseline_loss` of always predicting the positive rate."""
    true_class_prob = F.when(F.col("target") == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    base_rate = F.avg("target")
    return scored_df.agg(
        F.count("*").alias("users"),
        F.avg(_negative_log_likelihood(true_class_prob)).alias("log_loss"),
        (
            base_rate * _negative_log_likelihood(base_rate)
            + (1 - base_rate) * _negative_log_likelihood(1 - base_rate)
        ).alias("baseline_loss"),
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC curve and accuracy, using each distinct probability as an exclusive threshold."""
    steps_df = add_row_numbers(
        _class_counts(scored_df, "probability"),
        [],
        ["probability"],
        "step",
        ["positives", "negatives"],
    )
    return steps_df.selectExpr(
        "step",
        "probability AS threshold",
        "positives_total - positives_running AS true_positives",
        "negatives_total - negatives_running AS false_positives",
        "try_divide(true_positives, positives_total) AS tpr",
        "try_divide(false_positives, negatives_total) AS fpr",
        "(true_positives + negatives_running) / (positives_total + negatives_total) AS accuracy",
    )


def calibration_table(scored_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate, in equal-width bands numbered from 0."""
    band = F.least(
        floor_scaled(F.col("probability"), n_bands), F.lit(n_bands - 1)
    ).cast("int")
    return scored_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("users"),
        F.sum("target").alias("positives"),
        F.avg("probability").alias("mean_probability"),
        F.avg("target").alias("positive_rate"),
    )


def metrics_by_activity(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for users bucketed by 1, 2-3, 4-7, ... `requests`. `min_requests` is the bucket's lower bound."""
    bucketed_df = scored_df.withColumn(
        "min_requests", F.expr("shiftleft(1L, length(bin(requests)) - 1)")
    )
    return evaluate(bucketed_df, ["min_requests"]).select(
        "min_requests", "users", "accuracy", "log_loss", "auc"
    )


def approx_roc_auc(
    scored_df: DataFrame, score_col: str = "probability", n_quantiles: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC of any finite score from a fixed-size histogram, to within about 0.6 / `n_quantiles`.

    The splits are quantiles of the positives' scores. Each gets its own bucket, so frequent ties are counted
    exactly, and only pairs within the narrow bucket between two quantiles are miscounted as ties.
    """
    scores_df = checkpoint(
        scored_df.select("target", (F.col(score_col) + 0.0).alias("score"))
    )
    fractions = ", ".join(f"{step / n_quantiles}D" for step in range(n_quantiles + 1))
    quantiles_sql = f"percentile_approx(score, array({fractions}), {10 * n_quantiles}) FILTER (WHERE target = 1)"
    quantiles = scores_df.coalesce(MERGE_GROUPS).selectExpr(quantiles_sql).first()[
        0
    ] or [0.0]
    splits = sorted(
        {
            -math.inf,
            *quantiles,
            *(math.nextafter(quantile, math.inf) for quantile in quantiles),
            math.inf,
        }
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="bucket"
    ).transform(scores_df)
    positives = negatives = wins = 0
    for bucket in sorted(_class_counts(bucketed_df, "bucket").collect()):
        wins += bucket.positives * (negatives + bucket.negatives / 2)
        positives += bucket.positives
        negatives += bucket.negatives
    auc = wins / (positives * negatives) if positives and negatives else None
    schema = "positives bigint, negatives bigint, auc double"
    return create_small_dataframe(
        scored_df.sparkSession, [(positives, negatives, auc)], schema
    )


def _class_counts(scored_df: DataFrame, *keys: str) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        F.sum("target").alias("positives"),
        F.sum(1 - F.col("target")).alias("negatives"),
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))
