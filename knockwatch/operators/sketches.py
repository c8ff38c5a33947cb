"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.times import DAY, format_date, period_start
from knockwatch.operators.deliveries import lag_ms

# 2^15 registers: 16 KiB per sketch and a standard error of 0.6%.
_REGISTER_BITS = 15
_SKETCH_COLUMNS = {"sources": "source_ip", "user_names": "user_name"}

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_LAG_QUANTILES = {"lag_ms_p50": 0.5, "lag_ms_p95": 0.95, "lag_ms_p99": 0.99}

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def build_daily_sketches(failures: DataFrame) -> DataFrame:
    """Count failures and build HyperLogLog sketches of source IPs and user names per UTC `day`."""

    def build_sketch(column: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _REGISTER_BITS)

    sketches = [
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        failures.groupBy(period_start(F.col("ms"), DAY).alias("day"))
        .agg(F.count("*").alias("failures"), *sketches)
        .withColumn("day", format_date(F.col("day")))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `build_daily_sketches`, per day and overall (period 'all')."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.withColumn("period", F.explode(F.array("day", F.lit("all"))))
        .groupBy("period")
        .agg(F.sum("failures").alias("failures"), *estimates)
    )


def estimate_lag_percentiles(failures: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of failure event lag per shard."""
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        failures.withColumn("lag", lag_ms())
        .groupBy("shard")
        .agg(
            F.count("*").alias("failures"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
            F.max("lag").alias("lag_ms_max"),
        )
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find every source with at least `min_share` of all failures.

    No source below `min_share - tolerance` is returned. A frequent-items sketch with m counters
    has an error of at most 3.5 / m of all failures. It is sized for half the tolerance, and the
    reporting cutoff is the midpoint of the tolerance range.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    top_k = min(num_counters, math.ceil(1 / (min_share - tolerance)))
    merged_sketch = (
        records.filter("status = 'failed'")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(source_ip, {num_counters}) AS sketch"),
            F.count("*").alias("failures"),
        )
        .groupBy(F.lit(0).alias("everything"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("failures").alias("failures"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "failures", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("failures") * (min_share - tolerance / 2))
        .selectExpr("item AS source_ip", "count AS estimated_failures")
    )
