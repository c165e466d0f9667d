"""Build per-user features from web request logs, train a binary classifier and score users with Spark."""

import sys

from pyspark import cloudpickle

from visitprint.features.events import enrich_events
from visitprint.features.layout import fit_layout
from visitprint.features.matrix import user_features
from visitprint.jobs import train_and_score
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.training import prepare_training, train_model
from visitprint.operators.workspace import temporary_tables
from visitprint.sources.tables import Tables

__version__ = "0.1.0"
__all__ = [
    "BoostingSettings",
    "Tables",
    "enrich_events",
    "fit_layout",
    "prepare_training",
    "temporary_tables",
    "train_and_score",
    "train_model",
    "user_features",
]

# Pickle the Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
