"""Queries that select training users and fit, compare and inspect models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.jobs import UNFINISHED_MODEL_DIR, load_training_data
from visitprint.learning import (
    backtesting,
    experiments,
    labels,
    metrics,
    page_vectors,
    propagation,
    segments,
    training,
)
from visitprint.learning.baselines import fit_logistic
from visitprint.learning.encoding import target_encode_domains
from visitprint.learning.explanations import permutation_importance
from visitprint.learning.model import load_model, predict, save_model
from visitprint.learning.node_table import node_table
from visitprint.operators import sampling
from visitprint.operators.workspace import materialize, resolve_output_folder
from visitprint.plans.features import fit_training_layout, training_matrix
from visitprint.plans.sql_fragments import DOMAIN_EXPR, LABELS_CTE
from visitprint.sources.folders import overwrite_table, write_metadata
from visitprint.sources.tables import Tables

INITIAL_BOOSTING_ROUNDS = 20


def get_labelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return one label for each user who has requests and is eligible for training."""
    tables = Tables(spark, folder)
    return labels.labelled_users(tables.train_log, tables.train_labels)


LABELLED_USERS_SQL = f"""WITH {LABELS_CTE}
SELECT user_id, target, label_order, count(*) AS requests
FROM user_labels JOIN train_log USING (user_id) GROUP BY ALL"""


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled users 80/20, preserving class proportions in both splits."""
    return sampling.stratified_split(
        get_labelled_users(spark, folder).select("user_id", "target")
    )


def train_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train, validate and save the classifier, and return its prediction for every labelled user."""
    run = _train(spark, folder)
    save_model(spark, run.model, resolve_output_folder(spark, output, "model"))
    return predict(run.model.forest, run.data.examples)


def continue_training(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Resume training from the checkpoint at `model` and save the final model.

    If no checkpoint is given, a 20-round model is trained and saved first. Returns each labelled user's
    positive-class probability from both models, along with the selected and last fitted boosting rounds.
    """
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, output, "models")
    data = (
        load_training_data(tables, load_model(spark, model).settings.seed)
        if model
        else load_training_data(tables)
    )
    if not model:
        model = f"{path}/{UNFINISHED_MODEL_DIR}"
        save_model(
            spark,
            training.train_model(data, until=INITIAL_BOOSTING_ROUNDS).model,
            model,
        )
    checkpoint = load_model(spark, model)
    run = training.continue_training(data, checkpoint)
    save_model(spark, run.model, f"{path}/model")
    return data.examples.select(
        *("user_id", "target", "split"),
        checkpoint.forest.probability(F.col("features")).alias("saved_probability"),
        run.model.forest.probability(F.col("features")).alias("probability"),
        F.lit(run.model.forest.rounds).alias("kept_round"),
        F.lit(run.grown.rounds).alias("last_round"),
    )


def backtest_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the weeks before the median request's week, score the rest, and save metrics by week and role."""
    tables = Tables(spark, folder)
    scores = backtesting.backtest(
        tables.train_log, tables.train_labels, tables.referer_vectors, tables.geo_info
    )
    overwrite_table(
        backtesting.evaluate_by_week(scores),
        resolve_output_folder(spark, output, "backtest report"),
    )
    return scores


def export_model_trees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the classifier and export it as a table of tree `nodes`, along with the feature `layout`."""
    run = _train(spark, folder)
    path = resolve_output_folder(spark, output, "tree export")
    run.model.layout.save(spark, f"{path}/layout")
    return overwrite_table(node_table(run.model, run.data.train), f"{path}/nodes")


def compute_evaluation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and validation log loss and ROC AUC after each boosting round, until early stopping."""
    return _train(spark, folder).curve()


def evaluate_model_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the trained model on validation users bucketed by request count, to show where it is reliable."""
    run = _train(spark, folder)
    request_count = F.col("features")[
        run.data.layout.feature_names.index("requests_count")
    ].cast("long")
    return metrics.metrics_by_activity(
        predict(run.model.forest, run.data.valid.withColumn("requests", request_count))
    )


def compute_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in validation ROC AUC."""
    run = _train(spark, folder)
    return permutation_importance(run.model, run.data.valid)


def cross_validate_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return an out-of-fold prediction for every labelled user, and save per-fold metrics."""
    predictions, report = experiments.cross_validate(
        load_training_data(Tables(spark, folder))
    )
    write_metadata(spark, report, resolve_output_folder(spark, output, "fold report"))
    return predictions


def tune_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare learning rates and tree sizes on one split, and save the best model."""
    model, candidates = experiments.tune(load_training_data(Tables(spark, folder)))
    save_model(spark, model, resolve_output_folder(spark, output, "model"))
    return candidates


def run_feature_block_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain without each feature block in turn, to identify which blocks are worth computing."""
    return experiments.ablate_blocks(load_training_data(Tables(spark, folder)))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation metrics with 1/8, 1/4, 1/2 and all training users, to show whether more labels would help."""
    return experiments.learning_curve(load_training_data(Tables(spark, folder)))


def compute_domain_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean out-of-fold target encoding of visited domains for each user across both logs."""
    tables = Tables(spark, folder)
    return target_encode_domains(
        tables.train_log.unionByName(tables.test_log), tables.train_labels
    )


DOMAIN_ENCODING_SQL = f"""WITH {LABELS_CTE},
requests AS (
    SELECT user_id, {DOMAIN_EXPR} AS domain, (('0x' || md5(user_id)[:8])::BIGINT % 5)::INT AS fold
    FROM (FROM train_log UNION ALL FROM test_log) WHERE user_id IS NOT NULL
), rates AS (
    SELECT domain, seen_from AS fold, (sum(target) + 10) / (count(*) + 20) AS rate
    FROM (SELECT DISTINCT *, unnest(range(5)) AS seen_from FROM requests JOIN user_labels USING (user_id)) AS visitors
    WHERE seen_from != visitors.fold GROUP BY 1, 2
)
SELECT user_id, requests.fold, avg(coalesce(rate, 0.5)) AS domain_rate
FROM requests LEFT JOIN rates USING (domain, fold) GROUP BY ALL"""


def train_logistic_baseline(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a regularised logistic regression, and use it to score every user in the training log."""
    tables = Tables(spark, folder)
    layout = fit_training_layout(tables)
    users = materialize(
        labels.attach_target(training_matrix(tables, layout), tables.train_labels)
    )
    if (model := fit_logistic(users.filter("target IS NOT NULL"), layout)) is None:
        return users.selectExpr("user_id", "target", "double(NULL) AS probability")
    model.save(spark, resolve_output_folder(spark, output, "linear model"))
    return users.select("user_id", "target", model.probability().alias("probability"))


def propagate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate labels to the unlabelled users in both logs over the user-page graph."""
    tables = Tables(spark, folder)
    return propagation.propagate_labels(
        tables.train_log.unionByName(tables.test_log), tables.train_labels
    )


def _propagation_step_sql(step: int) -> str:
    return f"""
pages{step} AS MATERIALIZED (
    SELECT referer, avg(score) AS page FROM visits JOIN scores{step - 1} USING (user_id) GROUP BY referer
), scores{step} AS MATERIALIZED (
    SELECT user_id, coalesce(target, avg(page), 0.5) AS score, target
    FROM visits LEFT JOIN pages{step} USING (referer) GROUP BY user_id, target
)"""


PROPAGATED_LABELS_SQL = f"""WITH {LABELS_CTE},
visits AS MATERIALIZED (
    SELECT user_id, referer, target FROM (FROM train_log UNION ALL FROM test_log) LEFT JOIN user_labels USING (user_id)
    WHERE user_id IS NOT NULL
), scores0 AS (SELECT DISTINCT user_id, coalesce(target, 0.5)::DOUBLE AS score FROM visits),
{", ".join(map(_propagation_step_sql, range(1, 11)))}
SELECT user_id, target IS NOT NULL AS labelled, score FROM scores10"""


def segment_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight interest segments, and save the centroids."""
    tables = Tables(spark, folder)
    assignments, centroids = segments.segment_users(
        tables.train_log, tables.referer_vectors
    )
    write_metadata(
        spark, centroids, resolve_output_folder(spark, output, "segment centres")
    )
    return assignments


def learn_page_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Learn 10-dimensional page vectors from both logs, and save them as a replacement for `referer_vectors`."""
    tables = Tables(spark, folder)
    vectors = materialize(
        page_vectors.learn_page_vectors(tables.train_log.unionByName(tables.test_log))
    )
    overwrite_table(
        vectors.drop("users"), resolve_output_folder(spark, output, "page vectors")
    )
    return vectors


def _train(spark: SparkSession, folder: str) -> training.TrainingRun:
    return training.train_model(load_training_data(Tables(spark, folder)))
