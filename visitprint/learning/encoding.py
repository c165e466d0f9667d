"""Target encoding: a single feature that summarizes all domains, not just the ten with dedicated columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitprint.features.events import count_domain_visits
from visitprint.learning.labels import user_labels
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize


def target_encode_domains(
    log: DataFrame, labels: DataFrame, folds: int = 5, smoothing: float = 20.0
) -> DataFrame:
    """Return each user's `fold` and `domain_rate`, the request-weighted mean positive rate of their domains.

    Rates are computed out of fold, counting each labelled visitor once, so a user's label never leaks into their own
    encoding. `smoothing` is a pseudo-count, split evenly between the classes, that shrinks rare domains towards 0.5.
    """
    fold = F.expr(f"int(bigint(conv(left(md5(user_id), 8), 16, 10)) % {folds})")
    targets = user_labels(labels).select("user_id", "target")
    visits = materialize(
        lookup_join(count_domain_visits(log), targets, "user_id", traffic=log)
        .withColumn("fold", fold)
        .withColumn("cell", F.concat_ws(":", "fold", "domain"))
    )
    fold_counts = visits.groupBy("domain", "cell").agg(
        F.count("target").alias("labelled"),
        F.count_if(F.col("target") == 1).alias("positives"),
    )
    oof_labelled, oof_positives = (
        F.sum(name).over(Window.partitionBy("domain")) - F.col(name)
        for name in ("labelled", "positives")
    )
    rates = fold_counts.select(
        "cell",
        ((oof_positives + smoothing / 2) / (oof_labelled + smoothing)).alias("rate"),
    )
    return (
        lookup_join(visits, rates, "cell")
        .groupBy("user_id", "fold")
        .agg(F.expr("sum(rate * requests) / sum(requests) AS domain_rate"))
    )
