"""Alert threshold tuning against analyst verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import alias_columns, sum_or_zero

CANDIDATE_THRESHOLDS = (10, 25, 50, 100, 150)


def filter_conclusive_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the verdicts that label a source as attacker or benign."""
    return verdicts.filter("verdict IN ('attacker', 'benign')")


def sweep_thresholds(
    windows: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute alert volume and detection metrics per threshold in one pass over `windows`."""
    alert_counts = windows.groupBy("source_ip").agg(
        *[
            F.count_if(F.col("window_count") >= threshold).alias(f"at_{threshold}")
            for threshold in thresholds
        ]
    )
    is_attacker = F.col("verdict") == "attacker"
    is_benign = F.col("verdict") == "benign"
    outcomes = []
    for threshold in thresholds:
        is_flagged = F.coalesce(F.col(f"at_{threshold}") > 0, F.lit(False))
        metrics = alias_columns(
            threshold=F.lit(threshold).cast("bigint"),
            alerts=sum_or_zero(f"at_{threshold}"),
            sources=F.count_if(is_flagged),
            attackers_caught=F.count_if(is_flagged & is_attacker),
            benign_flagged=F.count_if(is_flagged & is_benign),
            attackers_missed=F.count_if(~is_flagged & is_attacker),
        )
        outcomes.append(F.struct(*metrics))
    labeled = alert_counts.join(
        filter_conclusive_verdicts(verdicts), "source_ip", "full"
    )
    return labeled.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_most_sensitive_threshold(
    windows: DataFrame, verdicts: DataFrame, false_alarm_percent: int = 1
) -> DataFrame:
    """Find the lowest threshold that flags at most `false_alarm_percent` of benign sources."""
    peaks = windows.groupBy("source_ip").agg(F.max("window_count").alias("peak"))
    histogram = (
        filter_conclusive_verdicts(verdicts)
        .join(peaks, "source_ip", "left")
        .groupBy(F.coalesce("peak", F.lit(0)).alias("peak"))
        .agg(
            F.expr("count_if(verdict = 'attacker') AS attackers"),
            F.expr("count_if(verdict = 'benign') AS benign"),
        )
    )
    # The unpartitioned window stays small: with n failures, the distinct peaks sum to at most n,
    # so there are at most sqrt(2n) of them.
    peak_desc_window = Window.orderBy(F.desc("peak"))
    full_window = peak_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    false_alarms = F.sum("benign").over(peak_desc_window)
    total_benign = F.sum("benign").over(full_window)
    is_within_limit = (F.col("peak") > 0) & (
        false_alarms * 100 <= total_benign * false_alarm_percent
    )
    is_flagged = F.col("flagged")
    return histogram.withColumn("flagged", is_within_limit).agg(
        (F.coalesce(F.max(F.when(~is_flagged, F.col("peak"))), F.lit(0)) + 1).alias(
            "threshold"
        ),
        sum_or_zero(F.when(is_flagged, F.col("attackers"))).alias("attackers_caught"),
        sum_or_zero(F.when(~is_flagged, F.col("attackers"))).alias("attackers_missed"),
        sum_or_zero(F.when(is_flagged, F.col("benign"))).alias("benign_flagged"),
        sum_or_zero(F.when(~is_flagged, F.col("benign"))).alias("benign_passed"),
    )
