"""Shard assignment as vector bin packing, balancing bytes, tokens and rows together.

Rows are grouped by identical text. Groups are assigned largest first, each to the shard whose
residual capacity has the highest dot product with the group's demand (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011). To parallelise this, groups are processed in tiers of
similar size. Each tier is hash-partitioned into buckets, and each bucket fills its share of the
capacity left by the larger tiers. Only per-shard loads are collected to the driver between tiers.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.corpus import text_bytes, text_or_empty
from knockwatch.llm.skew import lookup, with_position
from knockwatch.sources.scratch import stage, stage_with_metrics

DIMENSIONS = ("size", "n_tokens", "n_rows")

# Prioritise balanced bytes when the dimensions conflict, e.g. with many duplicates of a short text.
DEFAULT_WEIGHTS = (512.0, 1.0, 1.0)
# Fraction by which a shard may exceed its byte capacity to help balance the other dimensions.
_OVERFILL_TOLERANCE = 0.002

# Sizes within a tier differ by less than this factor, which keeps the number of tiers small.
_TIER_SPAN = 64
# Approximate groups per shard in each hash bucket, enough to balance out its largest groups.
_LANE_GROUPS_PER_SHARD = 256


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the `carry` columns of each row with its `size`, `n_tokens`, `shard` and `slot`.

    `size` is the text's byte length plus one; null text is treated as empty. `token_count` defaults
    to the word count, and `weights` sets the relative importance of the `DIMENSIONS`. `slot` is a
    zero-based row number within the shard, in reproducible pseudorandom order. Identical texts go
    to the same shard, unless their group exceeds a shard's capacity and has at least `num_shards`
    rows, in which case its rows are assigned individually.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(r"\S+"))
    sized_df = docs.select(
        F.struct(*carry).alias("row"),
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
        F.unhex(F.sha2(text_bytes(), 256)).alias("group"),
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.coalesce(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.lit(1).alias("n_rows"),
    )
    df, totals = stage_with_metrics(
        sized_df, "sizes", **{name: F.sum(name) for name in DIMENSIONS}
    )
    capacity = np.array([totals[name] or 1 for name in DIMENSIONS]) / num_shards

    df = _split_oversized_groups(df, capacity, num_shards)
    assignments_df = _place_groups(
        _compute_group_demands(df, capacity), capacity, num_shards, np.array(weights)
    )
    numbered_df = with_position(
        lookup(df, assignments_df, "group", "row_no"), "shard", ["doc_id", "group"]
    )
    row = F.col("row")
    for name in ("size", "n_tokens", "shard"):
        row = row.withField(name, F.col(name))
    return numbered_df.select(
        row.withField("slot", F.col("position")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to new `shard=N` partitions, with files in slot order."""
    partitioned_df = sharded_df.repartitionByRange("shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def place_by_dot_product(
    demands: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the bin index of each demand vector, given one row of `residual` capacity per bin.

    The first dimension is a constraint: a demand goes to a bin where it fits within the overfill
    tolerance or, if there is none, to a bin that it overfills least.
    """
    residual = residual.copy()
    weighted_demands = demands * weights
    free_space = residual[:, 0]
    bins = np.empty(len(demands), np.int32)
    tolerance = _OVERFILL_TOLERANCE * free_space.mean()
    for item in np.argsort(-(weighted_demands * demands).sum(axis=1), kind="stable"):
        fits = free_space >= min(demands[item, 0] - tolerance, free_space.max())
        bins[item] = best_bin = np.where(
            fits, residual @ weighted_demands[item], -np.inf
        ).argmax()
        residual[best_bin] -= demands[item]
    return bins


def _sum_dimensions() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _compute_group_demands(df: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Sum demand per group and add `share`, its largest demand-to-capacity ratio in any dimension."""
    ratios = (F.col(name) / limit for name, limit in zip(DIMENSIONS, capacity.tolist()))
    return (
        df.groupBy("group")
        .agg(*_sum_dimensions())
        .withColumn("share", F.greatest(*ratios))
    )


def _split_oversized_groups(
    df: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Split oversized groups with at least `num_shards` rows into single-row groups.

    Fewer than `num_shards` groups per dimension can exceed capacity, so they are safe to collect.
    """
    oversized_groups = (
        _compute_group_demands(df, capacity)
        .filter(f"share > 1 AND n_rows >= {num_shards}")
        .collect()
    )
    is_oversized = F.col("group").isin([row.group for row in oversized_groups])
    row_key = F.col("row_no").cast("string").cast("binary")
    return df.withColumn(
        "group", F.when(is_oversized, row_key).otherwise(F.col("group"))
    )


def _place_groups(
    groups_df: DataFrame, capacity: np.ndarray, num_shards: int, weights: np.ndarray
) -> DataFrame:
    """Assign each `group` to a `shard`, starting with the tier of the largest groups."""
    size_in_avg_rows = F.col("share") * float(capacity[-1])
    tier_col = F.greatest(F.floor(F.log(float(_TIER_SPAN), size_in_avg_rows)), F.lit(0))
    groups_df = stage(groups_df.withColumn("tier", tier_col), "groups")
    tier_stats = groups_df.groupBy("tier").agg(
        F.count("*"), F.sum("size")
    ).collect() or [(0, 1, 1)]

    residual = np.ones((num_shards, len(DIMENSIONS)))
    tier_assignments = []
    for tier, num_groups, tier_bytes in sorted(tier_stats, reverse=True):
        tier_df = groups_df.filter(F.col("tier") == tier)
        num_buckets = ceil(num_groups / (_LANE_GROUPS_PER_SHARD * num_shards))
        assigned_df = _place_tier(
            tier_df, num_buckets, capacity, residual / tier_bytes, weights
        )
        tier_assignments.append(stage(assigned_df, "tier"))
        for shard, *load in (
            tier_assignments[-1].groupBy("shard").agg(*_sum_dimensions()).collect()
        ):
            residual[shard] -= load / capacity
    return reduce(DataFrame.unionByName, tier_assignments).select("group", "shard")


def _place_tier(
    groups_df: DataFrame,
    num_buckets: int,
    capacity: np.ndarray,
    residual_per_byte: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Assign a tier's groups to shards, dividing residual capacity among hash buckets by bytes."""

    def place_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", *DIMENSIONS]).sort_by("group")
        demands = np.column_stack([bucket[name].to_numpy() for name in DIMENSIONS])
        shard_ids = place_by_dot_product(
            demands / capacity, residual_per_byte * demands[:, 0].sum(), weights
        )
        return bucket.append_column("shard", pa.array(shard_ids))

    schema = "group binary, size bigint, n_tokens bigint, n_rows bigint, shard int"
    by_bucket = groups_df.groupBy(F.pmod(F.xxhash64("group"), F.lit(num_buckets)))
    return by_bucket.applyInArrow(place_bucket, schema)
