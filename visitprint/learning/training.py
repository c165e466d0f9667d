"""Training pipeline: build examples from requests and labels, then fit and validate a model."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from visitprint.errors import TrainingError
from visitprint.features.layout import FeatureLayout, fit_layout
from visitprint.features.matrix import (
    assemble_features,
    user_features,
    build_vector_block,
)
from visitprint.features.vocabulary import DEFAULT_TOP_N
from visitprint.learning.boosting import (
    BoostingSettings,
    TrainingProgress,
    RoundMetrics,
    find_stopping_rounds,
    evaluation_curve,
    train_with_early_stopping,
)
from visitprint.learning.forest import Forest
from visitprint.learning.labels import labelled_users
from visitprint.learning.model import UserModel
from visitprint.operators.frames import run_concurrently, create_small_dataframe
from visitprint.operators.sampling import SEED, stratified_split
from visitprint.operators.workspace import checkpoint, materialize
from visitprint.sources.schemas import select_components

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """The feature layout and one example per labelled user: `user_id`, `target`, `split` and `features`."""

    layout: FeatureLayout
    examples: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.examples.filter("split = 'train'")

    @property
    def valid(self) -> DataFrame:
        return self.examples.filter("split = 'valid'")


@dataclass(frozen=True)
class TrainingRun:
    """The trained model, with the full forest and validation curve up to the round where training stopped."""

    model: UserModel
    data: TrainingData
    grown: Forest
    valid_curve: list[RoundMetrics]

    def curve(self) -> DataFrame:
        """Return the training and validation log loss and AUC per round. `kept` flags the round the model uses."""
        train_curve = evaluation_curve(
            self.grown, self.data.train, range(1, self.grown.rounds + 1)
        )
        selected_round = self.model.forest.rounds
        rows = [
            (
                valid.round,
                train.log_loss,
                train.auc,
                valid.log_loss,
                valid.auc,
                valid.round == selected_round,
            )
            for train, valid in zip(train_curve, self.valid_curve, strict=True)
        ]
        schema = "round int, train_loss double, train_auc double, valid_loss double, valid_auc double, kept boolean"
        return create_small_dataframe(self.data.examples.sparkSession, rows, schema)


def prepare_training(
    requests: DataFrame,
    labels: DataFrame,
    vectors: DataFrame,
    geo: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    seed: int = SEED,
) -> TrainingData:
    """Fit the feature layout, split the labelled users 80/20 and build their features.

    Labels are joined only after the requests are aggregated, so duplicate label rows do not affect the features.
    """
    spark = requests.sparkSession
    components = select_components(vectors)

    def build_features() -> tuple[FeatureLayout, DataFrame]:
        fitted_layout, vector_block = run_concurrently(
            spark,
            lambda: fit_layout(requests, components, top_n),
            lambda: build_vector_block(requests, vectors, geo, components),
        )
        return fitted_layout, user_features(
            requests, vectors, geo, fitted_layout, vector_block
        ).select("user_id", assemble_features(fitted_layout))

    users, (layout, features) = run_concurrently(
        spark, lambda: _split_users(requests, labels, seed), build_features
    )
    return TrainingData(layout, materialize(users.join(features, "user_id")))


def train_model(
    data: TrainingData,
    settings: BoostingSettings = BoostingSettings(),
    until: int | None = None,
    on_report: Callable[[UserModel], None] | None = None,
) -> TrainingRun:
    """Train a boosted model with early stopping on the validation set, and keep the best round.

    The validation set both selects the round and provides the reported metrics, so they are slightly optimistic.
    Every 50 rounds, metrics for both sets are logged and `on_report` receives the unfinished model for
    checkpointing. If training has not finished by round `until`, it pauses there and returns an unfinished model.
    """
    return _train(data, settings, TrainingProgress(), [], until, on_report)


def continue_training(
    data: TrainingData,
    model: UserModel,
    until: int | None = None,
    on_report: Callable[[UserModel], None] | None = None,
) -> TrainingRun:
    """Resume `train_model` from an unfinished model trained on the same data, without refitting completed rounds."""
    if model.finished:
        raise TrainingError("This model is finished, so there is nothing to continue")
    if model.layout.slots != data.layout.slots:
        raise TrainingError(
            "This model was started on data with other vocabularies or features"
        )
    start = TrainingProgress(model.forest, model.open_curve)
    return _train(
        data, model.settings, start, list(model.history["train"]), until, on_report
    )


def _train(
    data: TrainingData,
    settings: BoostingSettings,
    start: TrainingProgress,
    train_history: list[RoundMetrics],
    until: int | None,
    on_report: Callable[[UserModel], None] | None,
) -> TrainingRun:
    def build_unfinished_model(
        forest: Forest, valid_curve: Sequence[RoundMetrics]
    ) -> UserModel:
        history = {
            "train": list(train_history),
            "valid": [valid_curve[metrics.round - 1] for metrics in train_history],
        }
        return UserModel(
            data.layout,
            forest,
            settings,
            valid_curve[-1],
            history,
            open_curve=list(valid_curve),
        )

    def report_progress(progress: TrainingProgress) -> None:
        n_rounds = progress.forest.rounds
        train_history.append(progress.on_train)
        log.info(
            "Round %d: train %s; valid %s",
            n_rounds,
            describe(train_history[-1]),
            describe(progress.curve[-1]),
        )
        if on_report:
            on_report(build_unfinished_model(progress.forest, progress.curve))

    if until is not None and until < 1:
        raise TrainingError("Training cannot pause before its first round")
    full_forest, valid_curve, best_round = train_with_early_stopping(
        data.train, data.valid, settings, True, start, until, report_progress
    )
    model = build_unfinished_model(full_forest, valid_curve)
    if find_stopping_rounds(valid_curve, settings)[0] > full_forest.rounds:
        log.info(
            "Paused after round %d: valid %s",
            full_forest.rounds,
            describe(valid_curve[-1]),
        )
    else:
        log.info(
            "Kept round %d of %d: valid %s",
            best_round,
            full_forest.rounds,
            describe(valid_curve[best_round - 1]),
        )
        model = replace(
            model,
            forest=full_forest.first(best_round),
            validation=valid_curve[best_round - 1],
            open_curve=[],
        )
    return TrainingRun(model, data, full_forest, valid_curve)


def describe(metrics) -> str:
    """Format the `accuracy`, `auc` and `log_loss` of a row or a `RoundMetrics` for logging."""
    auc = "undefined" if metrics.auc is None else f"{metrics.auc:.4f}"
    return f"accuracy {metrics.accuracy:.4f}, ROC AUC {auc}, log loss {metrics.log_loss:.4f}"


def _split_users(requests: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    users = checkpoint(labelled_users(requests, labels).select("user_id", "target"))
    n_negatives, n_positives = users.selectExpr(
        "count_if(target = 0)", "count_if(target = 1)"
    ).first()
    if min(n_negatives, n_positives) < 2:
        raise TrainingError(
            f"Each class needs at least two labelled users with requests; class 0 has {n_negatives} and class 1 has {n_positives}"
        )
    return stratified_split(users, seed=seed)
