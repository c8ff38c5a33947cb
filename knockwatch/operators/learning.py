"""Models of source behaviour, trained with Spark ML on one row per source."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.operators.ranking import top
from knockwatch.operators.reputation import build_status_count_aggs
from knockwatch.operators.thresholds import filter_conclusive_verdicts
from knockwatch.settings import STATUSES
from knockwatch.sources.scratch import stage_with_metrics

# Per-source counts used as clustering features.
BEHAVIOUR_FEATURES = (*STATUSES, "user_names")

_KMEANS_RESTARTS = 12


def compute_behaviour_counts(records: DataFrame) -> DataFrame:
    """Compute each source's `BEHAVIOUR_FEATURES` and failures on accounts it never logged in to."""
    user_counts = records.groupBy("source_ip", "user_name").agg(
        *build_status_count_aggs()
    )
    return user_counts.groupBy("source_ip").agg(
        *[F.sum(status).alias(status) for status in STATUSES],
        F.count("user_name").alias("user_names"),
        F.expr("sum(if(accepted = 0, failed + invalid_user, 0)) AS fruitless"),
    )


def compute_reputation_scores(
    records: DataFrame, verdicts: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Compute each source's `score`, the predicted probability that it is an attacker.

    A logistic regression is trained on verdicts reviewed before `holdout_start`. Sources reviewed
    from then on are marked `held_out`, and their `label` is used only for evaluation.
    """
    labels = filter_conclusive_verdicts(verdicts).select(
        "source_ip",
        (F.col("verdict") == "attacker").cast("double").alias("label"),
        (F.col("reviewed_at") >= F.lit(holdout_start)).alias("held_out"),
    )
    is_training_row = F.col("label").isNotNull() & ~F.col("held_out")
    sources, metrics = stage_with_metrics(
        compute_behaviour_counts(records)
        .join(labels, "source_ip", "left")
        .fillna(False, "held_out"),
        "behaviour",
        attacker_share=F.avg(F.when(is_training_row, F.col("label"))),
    )
    if metrics["attacker_share"] in (None, 0, 1):
        return sources.select(
            "source_ip", F.lit(0.5).alias("score"), "held_out", "label"
        )
    features = _reputation_features()
    training_data = sources.filter(is_training_row).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_data)
    # Score with a column expression to stay in codegen and avoid serializing the model to tasks.
    weights = model.coefficients.toArray().tolist()
    terms = (weight * feature for weight, feature in zip(weights, features))
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return sources.select("source_ip", score.alias("score"), "held_out", "label")


def evaluate_holdout(scores: DataFrame) -> dict[str, float | int | None]:
    """Return the holdout set's class counts and ROC AUC (None unless both classes are present)."""
    holdout = scores.filter("held_out")
    attacker_count, benign_count = holdout.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        "held_out_attackers": attacker_count,
        "held_out_benign": benign_count,
        "area_under_roc": (
            evaluator.evaluate(holdout) if attacker_count and benign_count else None
        ),
    }


def cluster_by_behaviour(
    records: DataFrame, num_clusters: int = 5, max_cost_ratio: float = 0.3
) -> DataFrame:
    """Return each source with its log-scaled `BEHAVIOUR_FEATURES` and k-means cluster `group_no`.

    Sources with identical counts are clustered as one weighted point, which shrinks the input by
    orders of magnitude. K-means restarts with a new seed until no cluster is empty and the
    within-cluster sum of squares is at most `max_cost_ratio` of the total sum of squares. If no
    run qualifies, the best one is used.
    """
    log_features = [F.log1p(name).alias(name) for name in BEHAVIOUR_FEATURES]
    sources, source_metrics = stage_with_metrics(
        compute_behaviour_counts(records).select("source_ip", *log_features),
        "behaviour",
        spread=F.expr(
            f"count(*) * ({' + '.join(f'var_pop({name})' for name in BEHAVIOUR_FEATURES)})"
        ),
    )
    weighted_points = sources.groupBy(*BEHAVIOUR_FEATURES).count()
    points, point_metrics = stage_with_metrics(
        weighted_points, "points", points=F.count("*")
    )
    if point_metrics["points"] <= num_clusters:
        ranked = sources.join(
            F.broadcast(top(points, BEHAVIOUR_FEATURES, num_clusters)),
            list(BEHAVIOUR_FEATURES),
        )
        return ranked.selectExpr(*sources.columns, "int(rank_no - 1) AS group_no")

    features = array_to_vector(F.array(*BEHAVIOUR_FEATURES))
    training_data = points.withColumn("features", features)
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="group_no", maxIter=100
    )
    candidates = []
    for seed in range(_KMEANS_RESTARTS):
        model = kmeans.setSeed(seed).fit(training_data)
        empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        candidates.append((empty_clusters, cost, seed, model))
        if not empty_clusters and cost <= max_cost_ratio * source_metrics["spread"]:
            break
    best_model = min(candidates)[-1]
    return best_model.transform(sources.withColumn("features", features)).drop(
        "features"
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and centroid of each cluster from `cluster_by_behaviour`."""
    means = [F.avg(name).alias(name) for name in BEHAVIOUR_FEATURES]
    return clustered.groupBy("group_no").agg(F.count("*").alias("sources"), *means)


def _reputation_features() -> list[Column]:
    """Build log-scaled counts and their ratios to the source's records; the IP is never used."""
    count_cols = (*BEHAVIOUR_FEATURES, "fruitless")
    known_status_total = F.greatest(F.expr(" + ".join(STATUSES)), F.lit(1))
    return [
        *map(F.log1p, count_cols),
        *[F.col(name) / known_status_total for name in count_cols],
    ]
