"""Out-of-time validation: train on earlier weeks, then score each later week independently."""

import logging
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.errors import TrainingError
from visitprint.features.events import filter_timed_requests
from visitprint.functions.times import week_start
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.labels import user_labels
from visitprint.learning.metrics import evaluate
from visitprint.learning.scoring import model_inputs, score_inputs, store_inputs
from visitprint.learning.training import describe, prepare_training, train_model
from visitprint.operators.frames import run_concurrently
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize

log = logging.getLogger(__name__)

ISO_DATE_LENGTH = len("2024-01-01")


def backtest(
    requests: DataFrame,
    labels: DataFrame,
    vectors: DataFrame,
    geo: DataFrame,
    cutoff: date | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return one score per labelled user and active UTC week from `cutoff` on, using only that week's requests.

    The cutoff is a Monday and defaults to the start of the median request's week. The vocabularies and trees are
    fitted only on earlier requests, and requests without a timestamp are excluded. `role` is the user's split in that
    training run, or 'new' if they were not part of it.
    """
    timed_requests = filter_timed_requests(requests)
    week = week_start(F.col("request_time"))
    cutoff = cutoff or find_median_week(timed_requests)
    log.info("Training on the requests before %s", cutoff)
    train_requests = timed_requests.filter(week < cutoff).select(requests.columns)
    data = prepare_training(train_requests, labels, vectors, geo, seed=settings.seed)
    targets = materialize(user_labels(labels).drop("label_order"))

    def build_holdout_inputs() -> DataFrame:
        # Use a composite (week, user) key as `user_id` to build the features for all weeks in one pass.
        holdout = lookup_join(
            timed_requests.filter(week >= cutoff),
            targets,
            "user_id",
            "left_semi",
            traffic=requests,
        )
        user_weeks = holdout.withColumn(
            "user_id", F.concat(week.cast("string"), "user_id")
        ).select(requests.columns)
        return store_inputs(model_inputs(data.layout, user_weeks, vectors, geo))

    run, inputs = run_concurrently(
        requests.sparkSession, lambda: train_model(data, settings), build_holdout_inputs
    )
    scores = score_inputs(run.model, inputs).selectExpr(
        f"substr(user_id, {ISO_DATE_LENGTH + 1}) AS user_id",
        f"date(left(user_id, {ISO_DATE_LENGTH})) AS week_start",
        *("requests_count", "probability"),
    )
    users = targets.join(data.examples.select("user_id", "split"), "user_id", "left")
    columns = (
        "user_id",
        "week_start",
        "target",
        "coalesce(split, 'new') AS role",
        "requests_count",
        "probability",
    )
    return materialize(scores.join(users, "user_id").selectExpr(*columns))


def find_median_week(requests: DataFrame) -> date:
    """Return the Monday of the week containing the lower median of `request_time`.

    Collecting weekly counts to the driver is safe because the supported timestamp range spans about 30,500 weeks.
    """
    counts = dict(
        sorted(requests.groupBy(week_start(F.col("request_time"))).count().collect())
    )
    if not counts:
        raise TrainingError("No request has a time")
    total = sum(counts.values())
    return next(
        week
        for week, running_total in zip(counts, accumulate(counts.values()))
        if 2 * running_total >= total
    )


def evaluate_by_week(scores: DataFrame) -> DataFrame:
    """Compute and log the `evaluate` metrics per week and role."""
    report = materialize(evaluate(scores, ["week_start", "role"]))
    for row in sorted(report.collect()):
        log.info(
            "Week of %s, %d %s users: %s",
            row.week_start,
            row.users,
            row.role,
            describe(row),
        )
    return report
