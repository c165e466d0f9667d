"""Test that page vector statistics do not depend on the fitted vocabulary."""

from threading import Event

from visitprint.features import topics
from visitprint.jobs import load_training_data
from visitprint.learning import training
from visitprint.sources.tables import Tables


def test_vector_stats_run_concurrently_with_layout_fitting(
    spark, awkward_folder, monkeypatch
):
    stats_started = Event()
    original_fit = training.fit_layout
    original_describe = topics.describe_values

    def delayed_fit_layout(*args):
        assert stats_started.wait(120)
        return original_fit(*args)

    monkeypatch.setattr(training, "fit_layout", delayed_fit_layout)
    monkeypatch.setattr(
        topics,
        "describe_values",
        lambda *args: stats_started.set() or original_describe(*args),
    )
    assert not load_training_data(Tables(spark, awkward_folder)).valid.isEmpty()
