"""Queries that evaluate the topic-share baseline, a score that needs no training, against the labels.

They provide the baseline metrics that a trained model has to beat.
"""

from pyspark.sql import DataFrame, SparkSession

from visitprint.features.topics import mean_vectors
from visitprint.learning import metrics
from visitprint.learning.baselines import topic_share_baseline
from visitprint.learning.labels import filter_labelled
from visitprint.plans.sql_fragments import LABELS_CTE, TOPIC_SCORE_EXPR
from visitprint.sources.tables import Tables

SCORED_USERS_CTES = f"""{LABELS_CTE},
scored AS (
    SELECT user_id, target, count(*) AS requests, {TOPIC_SCORE_EXPR} AS probability, (probability > 0.5)::INT AS prediction,
        -ln(if(target = 1, probability, 1 - probability)) AS loss
    FROM train_log JOIN user_labels USING (user_id) GROUP BY user_id, target
)"""

# Mann-Whitney rank-sum formula for AUC. Expects a `mid_rank` column in which ties get their average rank.
RANK_SUM_AUC_EXPR = """(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
    / nullif(sum(target) * sum(1 - target), 0)"""


def compute_classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts and accuracy at a threshold of 0.5."""
    return metrics.accuracy(_score_labelled_users(spark, folder))


ACCURACY_SQL = f"""WITH {SCORED_USERS_CTES}
SELECT count(*) AS users, count(*) FILTER (prediction = 1 AND target = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND target = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND target = 0) AS true_negatives,
    count(*) FILTER (prediction = 0 AND target = 1) AS false_negatives, avg((prediction = target)::INT) AS accuracy
FROM scored"""


def compute_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(_score_labelled_users(spark, folder))


ROC_AUC_SQL = f"""WITH {SCORED_USERS_CTES}
SELECT count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives, {RANK_SUM_AUC_EXPR} AS auc
FROM (
    SELECT target, (rank() OVER ordered + count(*) OVER ordered) / 2 AS mid_rank
    FROM scored WINDOW ordered AS (ORDER BY probability)
)"""


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean cross-entropy of the scores and of a constant predictor."""
    return metrics.log_loss(_score_labelled_users(spark, folder))


LOG_LOSS_SQL = f"""WITH {SCORED_USERS_CTES}
SELECT count(*) AS users, avg(loss) AS log_loss, avg(-ln(if(target = 1, rate, 1 - rate))) AS baseline_loss
FROM (SELECT *, avg(target) OVER () AS rate FROM scored)"""


def sweep_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve and the accuracy at every possible threshold."""
    return metrics.threshold_sweep(_score_labelled_users(spark, folder))


THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_USERS_CTES},
steps AS (
    SELECT DISTINCT dense_rank() OVER ordered AS step, probability AS threshold,
        sum(target) OVER () AS positives, sum(1 - target) OVER () AS negatives,
        (positives - sum(target) OVER ordered)::BIGINT AS true_positives,
        (negatives - sum(1 - target) OVER ordered)::BIGINT AS false_positives
    FROM scored WINDOW ordered AS (ORDER BY probability)
)
SELECT step, threshold, true_positives, false_positives, true_positives / nullif(positives, 0) AS tpr,
    false_positives / nullif(negatives, 0) AS fpr,
    (true_positives + negatives - false_positives) / (positives + negatives) AS accuracy
FROM steps"""


def build_calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed positive rates across ten probability bins."""
    return metrics.calibration_table(_score_labelled_users(spark, folder))


CALIBRATION_SQL = f"""WITH {SCORED_USERS_CTES}
SELECT (10 * round(probability * (requests + 2))::BIGINT // (requests + 2))::INT AS band, count(*) AS users,
    sum(target)::BIGINT AS positives, avg(probability) AS mean_probability, avg(target) AS positive_rate
FROM scored GROUP BY ALL"""


def compute_metrics_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, log loss and ROC AUC for users bucketed by request count."""
    return metrics.metrics_by_activity(_score_labelled_users(spark, folder))


METRICS_BY_ACTIVITY_SQL = f"""WITH {SCORED_USERS_CTES},
grouped AS (SELECT *, (2 ** floor(log2(requests)))::BIGINT AS min_requests FROM scored)
SELECT min_requests, count(*) AS users, avg((prediction = target)::INT) AS accuracy, avg(loss) AS log_loss,
    {RANK_SUM_AUC_EXPR} AS auc
FROM (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS mid_rank
    FROM grouped WINDOW ordered AS (PARTITION BY min_requests ORDER BY probability)
) GROUP BY min_requests"""


def compute_approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC with a fixed-size histogram, using each user's mean component0 as a high-cardinality score."""
    tables = Tables(spark, folder)
    scores = mean_vectors(
        tables.train_log, tables.referer_vectors.select("referer", "component0")
    ).fillna(0)
    return metrics.approx_roc_auc(
        filter_labelled(scores, tables.train_labels), "component0"
    )


def _score_labelled_users(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return filter_labelled(
        topic_share_baseline(tables.train_log, tables.referer_vectors),
        tables.train_labels,
    )
