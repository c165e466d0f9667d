"""Interest segmentation: cluster users by their mean page vector."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.features.topics import mean_vectors
from visitprint.operators.sampling import SEED, repartition_deterministically
from visitprint.operators.workspace import checkpoint
from visitprint.sources.schemas import select_components


def segment_users(
    log_df: DataFrame, vectors: DataFrame, n_segments: int = 8, seed: int = SEED
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Cluster users with k-means, excluding those whose mean vector has a missing component.

    Returns each user's `profile`, `segment` and Euclidean `distance` to its centroid, along with the centroids.
    A centroid is the mean profile of the users in the segment after the final assignment.
    """
    components = select_components(vectors)
    profiles_df = checkpoint(
        mean_vectors(log_df, vectors)
        .dropna()
        .select("user_id", F.array(*components).alias("profile"))
    )
    if (n_users := profiles_df.count()) < 2:
        clustered_df = profiles_df.withColumn("segment", F.lit(0))
    else:
        features_df = repartition_deterministically(
            profiles_df, "user_id", n_users
        ).withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            predictionCol="segment", k=n_segments, seed=seed, maxIter=30, tol=1e-3
        )
        clustered_df = kmeans.fit(features_df).transform(features_df).drop("features")
    mean_profile = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(components)))
    )
    centroids = dict(
        sorted(clustered_df.groupBy("segment").agg(mean_profile).collect())
    )
    centroid_array = F.from_json(
        F.lit(json.dumps([centroids.get(n) for n in range(n_segments)])),
        "array<array<double>>",
    )
    squared_diffs = F.zip_with(
        "profile",
        F.get(centroid_array, "segment"),
        lambda x, mean: (x - mean) * (x - mean),
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered_df.withColumn("distance", distance), centroids
