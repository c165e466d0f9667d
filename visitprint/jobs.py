"""The end-to-end batch job: load input files, build features, train a model and write predictions.

The output directory contains `tables` (the typed inputs), `train_features`, `model`, `predictions` and `scores` (the
predictions with their probabilities, as Parquet). Training can be resumed from the `unfinished_model` checkpoint.
"""

import hashlib
import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from visitprint.features.events import filter_to_roster
from visitprint.features.layout import FeatureLayout
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.model import UserModel, load_model, save_model
from visitprint.learning.scoring import (
    model_inputs,
    score_roster,
    score_users,
    store_inputs,
)
from visitprint.learning.training import (
    TrainingData,
    TrainingRun,
    continue_training,
    prepare_training,
    train_model,
)
from visitprint.operators.frames import run_concurrently
from visitprint.operators.workspace import temporary_tables
from visitprint.sources.delimited import load_inputs, require_inputs
from visitprint.sources.exports import write_features, write_predictions
from visitprint.sources.folders import (
    fingerprint_files,
    has_metadata,
    read_metadata,
    overwrite_table,
)
from visitprint.sources.tables import Tables

log = logging.getLogger(__name__)

# Default file or directory name for each input.
INPUT_FILES = {
    "train_log": "train.csv",
    "train_labels": "train_labels.csv",
    "test_log": "test.csv",
    "test_users": "test_users.csv",
    "referer_vectors": "referer_vectors.csv",
    "geo_info": "geo_info.csv",
}
TRAINING_INPUTS = ("train_log", "train_labels", "referer_vectors", "geo_info")
SCORING_INPUTS = ("test_log", "test_users", "referer_vectors", "geo_info")
UNFINISHED_MODEL_DIR = "unfinished_model"


def input_paths(input_dir: str) -> dict[str, str]:
    """Return the paths of the six inputs under `input_dir`, using the default file names."""
    return {name: f"{input_dir}/{filename}" for name, filename in INPUT_FILES.items()}


def train_and_score(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    multiline: Collection[str] = (),
) -> DataFrame:
    """Run the full job on six semicolon-delimited inputs and return one prediction per roster row.

    All inputs are loaded first, so a malformed one fails the job before a model or predictions are written. List inputs
    with quoted line breaks in `multiline` to avoid a failed first read. If `output` already contains a model for the
    same training files and settings, the job skips to scoring, or resumes training if that model is unfinished.
    """
    require_inputs(spark, inputs)
    fingerprint = _compute_fingerprint(spark, inputs, settings)

    def can_resume(path: str) -> bool:
        return (
            has_metadata(spark, path)
            and read_metadata(spark, path).get("trained_on") == fingerprint
        )

    model_path = f"{output}/model"
    is_trained = can_resume(model_path)
    tables = Tables(spark, f"{output}/tables")
    roster_inputs = None
    with temporary_tables(spark):
        load_inputs(
            {
                name: inputs[name]
                for name in (SCORING_INPUTS if is_trained else INPUT_FILES)
            },
            tables,
            multiline,
        )
        if is_trained:
            log.info("Resuming from the model saved at %s", model_path)
        else:
            data, checkpoint = _load_training_state(
                tables,
                output,
                settings,
                resume=can_resume(f"{output}/{UNFINISHED_MODEL_DIR}"),
            )
            _, roster_inputs = run_concurrently(
                spark,
                lambda: _train_and_save(
                    data, checkpoint, output, settings, fingerprint
                ),
                lambda: store_inputs(build_roster_inputs(tables, data.layout)),
            )
    with temporary_tables(spark):
        return overwrite_table(
            score(tables, model_path, f"{output}/predictions", roster_inputs),
            f"{output}/scores",
        )


def load_training_data(
    tables: Tables, seed: int = BoostingSettings.seed
) -> TrainingData:
    return prepare_training(
        tables.train_log,
        tables.train_labels,
        tables.referer_vectors,
        tables.geo_info,
        seed=seed,
    )


def train(
    tables: Tables,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    fingerprint: str | None = None,
    until: int | None = None,
    resume: bool = False,
) -> TrainingRun:
    """Export the labelled users' features, then train and save the model. A saved model implies both steps completed.

    A checkpoint is saved to `unfinished_model` every 50 rounds and when training pauses after round `until`. With
    `resume`, training continues from that checkpoint using its original settings.
    """
    return _train_and_save(
        *_load_training_state(tables, output, settings, resume),
        output,
        settings,
        fingerprint,
        until,
    )


def _load_training_state(
    tables: Tables, output: str, settings: BoostingSettings, resume: bool
) -> tuple[TrainingData, UserModel | None]:
    checkpoint = (
        load_model(tables.spark, f"{output}/{UNFINISHED_MODEL_DIR}") if resume else None
    )
    return (
        load_training_data(
            tables, (checkpoint.settings if checkpoint else settings).seed
        ),
        checkpoint,
    )


def _train_and_save(
    data: TrainingData,
    checkpoint: UserModel | None,
    output: str,
    settings: BoostingSettings,
    fingerprint: str | None,
    until: int | None = None,
) -> TrainingRun:
    spark = data.examples.sparkSession
    checkpoint_path = f"{output}/{UNFINISHED_MODEL_DIR}"
    write_features(data.examples, data.layout.feature_names, f"{output}/train_features")

    def save(model: UserModel) -> None:
        save_model(
            spark,
            replace(model, trained_on=fingerprint),
            f"{output}/model" if model.finished else checkpoint_path,
        )

    run = (
        continue_training(data, checkpoint, until, save)
        if checkpoint
        else train_model(data, settings, until, save)
    )
    save(run.model)
    return run


def build_roster_inputs(tables: Tables, layout: FeatureLayout) -> DataFrame:
    """Build the `model_inputs` for roster users with at least one request."""
    requests = filter_to_roster(tables.test_log, tables.test_users)
    return model_inputs(layout, requests, tables.referer_vectors, tables.geo_info)


def score(
    tables: Tables,
    model_path: str,
    predictions_path: str,
    roster_inputs: DataFrame | None = None,
) -> DataFrame:
    """Score the roster with a saved model and write the predictions. No training table is read.

    Pass `roster_inputs` to reuse a result of `build_roster_inputs` computed with that model's layout.
    """
    model = load_model(tables.spark, model_path)
    if roster_inputs is None:
        predictions = score_users(
            model,
            tables.test_log,
            tables.test_users,
            tables.referer_vectors,
            tables.geo_info,
        )
    else:
        predictions = score_roster(model, roster_inputs, tables.test_users)
    write_predictions(predictions, predictions_path)
    return predictions


def _compute_fingerprint(
    spark: SparkSession, inputs: Mapping[str, str], settings: BoostingSettings
) -> str:
    state = [
        asdict(settings),
        *(fingerprint_files(spark, inputs[name]) for name in TRAINING_INPUTS),
    ]
    return hashlib.sha256(json.dumps(state).encode()).hexdigest()
