"""Lookalike search: find the labelled users whose page interests are most similar to each roster user's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.topics import mean_vectors
from visitprint.learning.labels import filter_labelled
from visitprint.operators.neighbours import find_nearest_neighbours
from visitprint.operators.ordering import top_n_per_group
from visitprint.sources.schemas import select_components

DEFAULT_NUM_LOOKALIKES = 10
DEFAULT_MAX_DISTANCE = 0.7


def find_lookalikes(
    log: DataFrame,
    reference_log: DataFrame,
    labels: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_NUM_LOOKALIKES,
    max_distance: float = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Find each user's `k` nearest labelled users in `reference_log`: `rank`, `neighbour_id`, `target`, `distance`.

    Users are compared by mean page vector, excluding self-matches and users with a null component. Distances are
    exact, but the search is approximate: it rarely misses a neighbour at the default `max_distance`, and never at 1.
    """

    def build_profiles(requests: DataFrame) -> DataFrame:
        vector = F.array(*select_components(vectors)).alias("vector")
        return mean_vectors(requests, vectors).dropna().select("user_id", vector)

    candidates = filter_labelled(build_profiles(reference_log), labels).select(
        F.struct("user_id", "target").alias("id"), "vector"
    )
    neighbours = find_nearest_neighbours(
        build_profiles(log).withColumnRenamed("user_id", "id"),
        candidates,
        k + 1,
        max_distance,
    )
    lookalikes = top_n_per_group(
        neighbours.filter("query != point.user_id"), ["query"], ["distance", "point"], k
    )
    return lookalikes.selectExpr(
        "query AS user_id",
        "rank",
        "point.user_id AS neighbour_id",
        "point.target",
        "distance",
    )
