"""Incremental model scoring over a stream of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from visitprint.learning.model import UserModel
from visitprint.learning.scoring import PredictionStore
from visitprint.streaming.base import Feed, StreamJob


class ScoreStream(StreamJob):
    """Rescores the roster users in each micro-batch using their full request history."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        model: UserModel,
        roster: DataFrame,
        vectors: DataFrame,
        geo: DataFrame,
    ):
        super().__init__(feed, folder)
        self.store = PredictionStore(folder, model, roster, vectors, geo)

    def writer(self) -> DataStreamWriter:
        return self.feed.stream().writeStream.foreachBatch(self.store.add_requests)

    def result(self) -> DataFrame:
        """Return one row per roster user with `requests_count`, `probability` and `target`."""
        return self.store.scores.read()
