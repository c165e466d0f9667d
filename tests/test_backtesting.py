"""Backtesting must be equivalent to training on the early weeks and scoring each later week."""

from datetime import date
from tests.samples import DAY, MONDAY_EPOCH, request, make_requests_df
from visitprint.features.events import filter_timed_requests
from visitprint.learning.backtesting import backtest, find_median_week, evaluate_by_week
from visitprint.learning.training import train_model


def test_cutoff_is_week_of_lower_median_timestamp(spark):
    timed_requests = [
        request(None, MONDAY_EPOCH + days * DAY) for days in (0, 13.9, 14, 90)
    ]
    log_df = make_requests_df(spark, [*timed_requests, request("u", None)])
    assert find_median_week(filter_timed_requests(log_df)) == date(2024, 1, 8)
