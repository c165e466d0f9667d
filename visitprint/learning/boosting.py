"""Gradient-boosted trees with log loss, early stopping and resumable training.

Each round fits one regression tree to the Newton step at the current margins: the residual divided by the Hessian of
the loss, weighted by that Hessian. A round depends only on the earlier trees and its own index, so resuming from a
saved forest gives exactly the same result as an uninterrupted run. Features are binned once for all rounds.

The early stopping rule gives the earliest round at which it could trigger. Rounds up to that point are validated in
one batch, so no tree is fitted twice or after the stopping round.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import TrainingError
from visitprint.learning.forest import (
    NO_SPLIT,
    Forest,
    Tree,
    to_feature_major,
    to_matrix,
    to_float32_features,
)
from visitprint.learning.histograms import (
    PartialTree,
    TreeLearner,
    build_user_blocks,
    add_tree_outputs,
    with_leaf_counts,
)
from visitprint.learning.metrics import ScoreBands
from visitprint.operators.frames import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    map_concurrently,
)
from visitprint.operators.matrices import as_arrays, as_bytes
from visitprint.operators.sampling import SEED
from visitprint.operators.workspace import RollingCheckpoint, checkpoint, stored_rdd

REPORT_EVERY = 50

# New trees are applied on top of the cached margins. The cache is refreshed once this many have accumulated.
TREES_PER_CACHE = 10
# Checkpoint the margins at least every this many trees, so that the cost per round does not grow during training.
TREES_PER_CHECKPOINT = 50
# Number of upcoming rounds whose trees are built speculatively while the current tree is fitted.
DRAFTED_ROUNDS = 2

# Every task returns histograms of the same size, so small partitions are not worth the overhead.
MIN_TASK_USERS, MAX_TASK_USERS = 25_000, 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    `leaves` is rounded up to a power of two. Bin edges are computed from a sample of at most `bin_users` users; this
    limit does not apply to tree fitting.
    """

    learning_rate: float = 0.05
    leaves: int = 31
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    seed: int = SEED
    max_rounds: int = 1000
    patience: int = 50
    min_leaf_users: int = 20
    bins: int = 32
    bin_users: int = 20_000

    def __post_init__(self) -> None:
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.row_fraction, self.feature_fraction)
        ):
            raise TrainingError(
                "The learning rate and the row and feature fractions must lie in (0, 1]"
            )
        if min(self.max_rounds, self.patience, self.min_leaf_users, self.bin_users) < 1:
            raise TrainingError(
                "max_rounds, patience, min_leaf_users and bin_users must be at least 1"
            )
        if min(self.leaves, self.bins) < 2:
            raise TrainingError("A tree needs at least two leaves and two bins")


class RoundMetrics(NamedTuple):
    round: int
    accuracy: float
    log_loss: float
    auc: float | None


class TrainingProgress(NamedTuple):
    """The current forest and its per-round validation metrics. Reports add the latest training metrics in `on_train`."""

    forest: Forest = Forest()
    curve: Sequence[RoundMetrics] = ()
    on_train: RoundMetrics | None = None


class BinnedUsers:
    """Training rows (`user_id`, `target`, `features`), binned once for `num_models` concurrently trained models.

    The models must use the same `bins`, `bin_users` and `seed` settings.
    """

    def __init__(
        self, train: DataFrame, settings: BoostingSettings, num_models: int = 1
    ):
        self.count, positive_count = train.selectExpr(
            "count(*)", "count_if(target = 1)"
        ).first()
        if not 0 < positive_count < self.count:
            raise TrainingError("The training users must include both classes")
        self._inputs = train.select("user_id", "target", "features")
        self.cuts = fit_cuts(
            self._inputs.withColumn("features", to_float32_features(F.col("features"))),
            self.count,
            settings,
        )
        # A model runs tasks only about half of the time, so two models can share the same cores.
        cores = math.ceil(
            train.sparkSession.sparkContext.defaultParallelism / max(1, num_models / 2)
        )
        self._tasks = max(
            min(cores, math.ceil(self.count / MIN_TASK_USERS)),
            math.ceil(self.count / MAX_TASK_USERS),
        )
        self._shared = (
            checkpoint(self._with_margins(Forest())) if num_models > 1 else None
        )

    def rows(self, forest: Forest) -> DataFrame:
        """Return each user's sampling hash (`lot`), `target`, `bins` and the `margin` predicted by the forest."""
        return (
            self._with_margins(forest)
            if forest.rounds or self._shared is None
            else self._shared
        )

    def _with_margins(self, forest: Forest) -> DataFrame:
        features = F.col("features")
        sample_hash = F.xxhash64("user_id", F.lit("lot")).alias("lot")
        margin = (
            forest.margin(to_float32_features(features))
            if forest.rounds
            else F.lit(0.0)
        )
        columns = _bin_features(features.cast("array<float>"), self.cuts).alias(
            "bins"
        ), margin.alias("margin")
        return self._inputs.select(sample_hash, "target", *columns).repartition(
            self._tasks, "lot"
        )


class Booster:
    """Adds boosting rounds to forests using a fixed, optionally pre-binned set of `user_id`, `target` and `features`."""

    def __init__(self, train: DataFrame | BinnedUsers, settings: BoostingSettings):
        self.settings = settings
        self._users = (
            train if isinstance(train, BinnedUsers) else BinnedUsers(train, settings)
        )
        self._learner = TreeLearner(
            depth=(settings.leaves - 1).bit_length(),
            widths=tuple(len(edges) + 1 for edges in self._users.cuts),
            min_leaf_users=settings.min_leaf_users,
            row_fraction=settings.row_fraction,
            feature_fraction=settings.feature_fraction,
            learning_rate=settings.learning_rate,
        )
        # Maps the latest forest to its checkpointed rows and the trees not yet applied to their margins.
        self._carried: dict[Forest, tuple[RollingCheckpoint, list[Tree]]] = {}

    def extend(self, forest: Forest, rounds: int) -> Forest:
        """Return the forest extended to a total of `rounds` rounds."""
        while forest.rounds < rounds:
            rows, pending = self._rows(forest, TREES_PER_CHECKPOINT - 1)
            round_indices = range(forest.rounds, rounds)[
                : TREES_PER_CHECKPOINT - len(pending)
            ]
            new_trees, (checkpointed, _) = (
                self._fit_trees(rows, pending, round_indices),
                self._carried[forest],
            )
            forest = Forest((*forest.trees, *map(self._on_features, new_trees)))
            self._carried = {forest: (checkpointed, [*pending, *new_trees])}
        return forest

    def quality(self, forest: Forest) -> RoundMetrics:
        """Compute the forest's training metrics, reusing the margins maintained during training."""
        rows, _ = self._rows(forest, 0)
        scores = ScoreBands(rows.select("target", "margin"), self._users.count)
        return _compute_curve(forest, scores, [forest.rounds], applied=forest.rounds)[0]

    def _rows(self, forest: Forest, max_pending: int) -> tuple[DataFrame, list[Tree]]:
        """Return the binned rows and the forest's trees not yet applied to their margins."""
        checkpointed, pending = self._carried.get(forest) or (
            RollingCheckpoint(self._users.rows(forest)),
            [],
        )
        if len(pending) > max_pending:
            margin = Forest(tuple(pending)).margin(F.col("bins"), F.col("margin"))
            pending = []
            checkpointed.update(lambda rows: rows.withColumn("margin", margin))
        self._carried = {forest: (checkpointed, pending)}
        return checkpointed.rows, pending

    def _fit_trees(
        self, rows: DataFrame, pending: Sequence[Tree], round_indices: range
    ) -> list[Tree]:
        drafts = [
            PartialTree(self._learner.depth, [self.settings.seed % 2**64, index])
            for index in round_indices
        ]
        with stored_rdd(
            rows.sparkSession, add_tree_outputs(pending, build_user_blocks(rows))
        ) as blocks:
            trees, uncached, cached_rdds = (
                [],
                [],
                [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)],
            )
            try:
                aggregate = self._learner.counter(cached_rdds[0])
                while drafts:
                    if len(uncached) == TREES_PER_CACHE:
                        cached_rdds.append(
                            add_tree_outputs(uncached, cached_rdds[0]).persist(
                                StorageLevel.MEMORY_AND_DISK_DESER
                            )
                        )
                        aggregate, uncached = self._learner.counter(cached_rdds[-1]), []
                    trees.append(
                        self._learner.fit(
                            aggregate,
                            uncached,
                            [drafts.pop(0), *drafts[:DRAFTED_ROUNDS]],
                        )
                    )
                    uncached.append(trees[-1])
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
                return with_leaf_counts(trees, cached_rdds[0])
            finally:
                for rdd in cached_rdds:
                    rdd.unpersist()

    def _on_features(self, tree: Tree) -> Tree:
        """Return the tree with its thresholds converted from bin indices to feature values."""
        splits = zip(tree.features, tree.thresholds)
        thresholds = [
            (
                last_bin
                if feature == NO_SPLIT
                else self._users.cuts[feature][int(last_bin)]
            )
            for feature, last_bin in splits
        ]
        return replace(tree, thresholds=np.array(thresholds))


def fit_cuts(
    rows: DataFrame, users: int, settings: BoostingSettings
) -> list[np.ndarray]:
    """Compute ascending, approximately equal-frequency bin edges per feature, at midpoints between observed values."""
    sample_hash = F.pmod(F.xxhash64("user_id", F.lit(settings.seed)), F.lit(users))
    sample_df = (
        rows.filter(sample_hash < 2 * settings.bin_users + 100)
        .orderBy(sample_hash, "user_id")
        .limit(settings.bin_users)
    )

    def compute_bin_edges(column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column.astype(float), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) <= settings.bins:
            return midpoints
        quantile_indices = counts.cumsum().searchsorted(
            np.arange(1, settings.bins) * len(column) / settings.bins
        )
        return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]

    return list(
        map(
            compute_bin_edges,
            to_matrix(sample_df.toArrow()["features"].combine_chunks()).T,
        )
    )


def _bin_features(features: Column, cuts: Sequence[np.ndarray]) -> Column:
    sql_type, encode_rows = (
        ("binary", as_bytes) if max(map(len, cuts)) < 256 else ("array<int>", as_arrays)
    )

    @F.arrow_udf(sql_type)
    def bin_numbers(batch: pa.Array) -> pa.Array:
        return encode_rows(
            np.column_stack(
                list(map(np.searchsorted, cuts, to_matrix(batch).T))
            ).astype(np.int32)
        )

    return bin_numbers(features)


def train_classifier(train: DataFrame, settings: BoostingSettings) -> Forest:
    """Train for exactly `max_rounds` boosting rounds."""
    return Booster(train, settings).extend(Forest(), settings.max_rounds)


def train_with_early_stopping(
    train: DataFrame,
    valid: DataFrame,
    settings: BoostingSettings,
    watch_auc: bool = True,
    start: TrainingProgress = TrainingProgress(),
    until: int | None = None,
    report: Callable[[TrainingProgress], None] | None = None,
) -> tuple[Forest, list[RoundMetrics], int]:
    """Train with early stopping and return the forest up to the last round, its validation curve and the best round.

    Training resumes from `start` and pauses no later than round `until`. `report` is called every `REPORT_EVERY`
    rounds, before the next round is fitted.
    """
    booster, validation_set = run_concurrently(
        train.sparkSession,
        lambda: Booster(train, settings),
        lambda: _prepare_validation_set(valid),
    )
    return _boost_until_stopped(
        booster, validation_set, watch_auc, start, until, report
    )


def train_candidates(
    train: DataFrame,
    valid: DataFrame,
    candidates: Sequence[BoostingSettings],
    watch_auc: bool = True,
) -> list[tuple[Forest, list[RoundMetrics], int]]:
    """Train candidates concurrently, as in `train_with_early_stopping`, binning once per distinct binning config."""
    spark = train.sparkSession
    binning_key = attrgetter("bins", "bin_users", "seed")
    num_models = min(len(candidates), MAX_CONCURRENT_JOBS)
    binning_jobs = {
        binning_key(settings): partial(BinnedUsers, train, settings, num_models)
        for settings in candidates
    }
    validation_set, *binned = run_concurrently(
        spark, partial(_prepare_validation_set, valid), *binning_jobs.values()
    )
    binned_by_key = dict(zip(binning_jobs, binned))
    boosters = [
        Booster(binned_by_key[binning_key(settings)], settings)
        for settings in candidates
    ]
    return map_concurrently(
        spark,
        lambda booster: _boost_until_stopped(booster, validation_set, watch_auc),
        boosters,
    )


def _prepare_validation_set(valid: DataFrame) -> ScoreBands:
    return ScoreBands(
        checkpoint(valid.select("target", F.col("features").cast("array<float>")))
    )


def _boost_until_stopped(
    booster: Booster,
    validation_set: ScoreBands,
    watch_auc: bool,
    start: TrainingProgress = TrainingProgress(),
    until: int | None = None,
    report: Callable[[TrainingProgress], None] | None = None,
) -> tuple[Forest, list[RoundMetrics], int]:
    settings = booster.settings
    forest = start.forest
    curve = list(start.curve)
    while True:
        stop_round, best_round = find_stopping_rounds(curve, settings, watch_auc)
        target_round = min(
            stop_round,
            until or stop_round,
            forest.rounds - forest.rounds % REPORT_EVERY + REPORT_EVERY,
        )
        if target_round <= forest.rounds:
            return forest, curve, best_round
        forest = booster.extend(forest, target_round)
        eval_jobs = [
            partial(
                _compute_curve,
                forest,
                validation_set,
                range(len(curve) + 1, target_round + 1),
            )
        ]
        if report and target_round % REPORT_EVERY == 0:
            eval_jobs.append(partial(booster.quality, forest))
        valid_metrics, *train_metrics = run_concurrently(
            validation_set.examples.sparkSession, *eval_jobs
        )
        curve += valid_metrics
        if len(curve) < target_round:
            raise TrainingError("Early stopping needs at least one validation user")
        if train_metrics:
            report(TrainingProgress(forest, curve, *train_metrics))


def find_stopping_rounds(
    curve: Sequence[RoundMetrics], settings: BoostingSettings, watch_auc: bool = True
) -> tuple[int, int]:
    """Return the stopping round and the best round. A stopping round beyond the curve is the earliest possible one.

    Training stops once log loss, or AUC if `watch_auc` is set, has not improved for `patience` rounds. That metric
    determines the best round. Log loss is used if both or neither of the metrics triggered the stop.
    """
    best_loss_round = best_auc_round = 1
    for metrics in curve:
        if metrics.log_loss < curve[best_loss_round - 1].log_loss:
            best_loss_round = metrics.round
        if (
            not watch_auc
            or metrics.auc is None
            or metrics.auc > curve[best_auc_round - 1].auc
        ):
            best_auc_round = metrics.round
        if metrics.round - min(best_loss_round, best_auc_round) >= settings.patience:
            return metrics.round, min(best_loss_round, best_auc_round)
    return (
        min(
            min(best_loss_round, best_auc_round) + settings.patience,
            settings.max_rounds,
        ),
        best_loss_round,
    )


def evaluation_curve(
    forest: Forest, examples: DataFrame, rounds: Iterable[int], applied: int = 0
) -> list[RoundMetrics]:
    """Compute the forest's exact metrics after each of `rounds`.

    `applied` is the number of leading trees already included in the examples' `margin` column, if there is one.
    """
    input_cols = [
        "target",
        *(["margin"] if applied else []),
        *(["features"] if forest.rounds > applied else []),
    ]
    return _compute_curve(
        forest, ScoreBands(examples.select(input_cols)), rounds, applied
    )


def _compute_curve(
    forest: Forest, scores: ScoreBands, rounds: Iterable[int], applied: int = 0
) -> list[RoundMetrics]:
    eval_rounds = frozenset(rounds)
    trees = forest.trees[applied:]

    def iter_staged_margins(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        columns = to_feature_major(to_matrix(batch["features"])) if trees else None
        outputs = (tree.values.take(tree.places(columns)) for tree in trees)
        base_margins = batch["margin"].to_numpy() if applied else np.zeros(len(batch))
        stages = enumerate(accumulate(outputs, initial=base_margins), applied)
        return (
            (round_num, margins)
            for round_num, margins in stages
            if round_num and round_num in eval_rounds
        )

    return [
        RoundMetrics(*metrics)
        for metrics in scores.figures(iter_staged_margins, len(eval_rounds))
    ]
