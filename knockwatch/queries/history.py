"""Reputation queries over the full history of login records."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators import reputation
from knockwatch.operators.deliveries import extract_stream_failures
from knockwatch.plans import growing_view, offender_table, views
from knockwatch.queries.snapshot import LAST_DAY
from knockwatch.settings import MIN_FAILED
from knockwatch.sources.filesystem import FileSystem, join
from knockwatch.sources.scratch import create_scratch_folder, get_shared_folder
from knockwatch.sources.tables import load


def source_reputation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the typed history into the per-source view without materializing it.

    `first_seen` and `last_seen` compare `producer_ts` lexicographically, which matches
    chronological order for valid timestamps.
    """
    return reputation.batch_view(load(spark, data_dir, "auth_events"))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records, distinct sources and records per status in the history.

    Returns one row, in which the four status counts and `unknown_status` sum to `records`.
    """
    return reputation.compute_event_totals(load(spark, data_dir, "auth_events"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all observed statuses by record count to expose unexpected values.

    Statuses are not normalized, so 'FAILED' and 'failed ' get separate rows.
    """
    return reputation.rank_statuses(load(spark, data_dir, "auth_events"))


def top_failed_sources(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top sources by all-time failed login count.

    Ties are broken lexicographically by address to keep the result deterministic.
    """
    return reputation.get_top_failed_sources(
        load(spark, data_dir, "auth_events"), count
    )


def top_targeted_accounts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the account names with the most failed logins on each host.

    These are the accounts to lock or rename first. `sources` distinguishes a single persistent
    attacker from a widely targeted account name.
    """
    return reputation.get_top_targeted_accounts(
        load(spark, data_dir, "auth_events"), count
    )


def subnet_reputation(
    spark: SparkSession, data_dir: str, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Aggregate failures by /24 subnet to detect attacks spread across neighbouring addresses.

    A subnet is included when its IPv4 sources total at least `min_failed` failures. A subnet with
    no individual `offenders` would go undetected in the per-source view.
    """
    return reputation.find_offending_subnets(
        load(spark, data_dir, "auth_events"), min_failed
    )


def hourly_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses and distinct failing sources per hour, zero-filling empty hours.

    Records are bucketed by event time, and those without a valid timestamp are excluded. An
    all-zero hour usually indicates a feed outage.
    """
    return reputation.compute_hourly_trend(load(spark, data_dir, "auth_events"))


def publish_offender_table(
    spark: SparkSession, data_dir: str, min_failed: int = MIN_FAILED, limit: int = 1000
) -> DataFrame:
    """Register the view as an external table and query it for the top offenders.

    The table points at the view's files, so SQL users can query it without a copy. Each data
    directory has one persistent table in the shared folder, and reruns are idempotent.
    """
    data_uri = FileSystem(spark, data_dir).uri(data_dir)
    table_name = f"{offender_table.TABLE}_{sha256(data_uri.encode()).hexdigest()[:16]}"
    database_dir = join(get_shared_folder(spark), f"{offender_table.DATABASE}.db")
    location = join(database_dir, table_name)
    views.store_view(load(spark, data_dir, "auth_events"), location)
    table = offender_table.register_view(
        spark, location, table=table_name, database_location=database_dir
    )
    return offender_table.get_top_offenders(spark, table, min_failed, limit)


def incremental_view_merge(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Materialize the view without `day`, then merge that day incrementally.

    The merge matches a full rebuild at the cost of processing one day. `merge_action` indicates
    whether each source was inserted, updated or unchanged.
    """
    records = load(spark, data_dir, "auth_events")
    location = create_scratch_folder(spark, "growing_view")
    growing_view.start(records.filter(~growing_view.is_produced_on(day)), location)
    return growing_view.merge_day(records, location, day, earlier_days=0).table


def fresh_failure_totals(
    spark: SparkSession, data_dir: str, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Combine historical and streaming failure counts and flag new offenders.

    The batch view is hours stale by the time it is read. `newly_offender` flags the sources that
    have reached `min_failed` since it was built.
    """
    historical_counts = reputation.count_failures_by_source(
        load(spark, data_dir, "auth_events")
    )
    recent_failures = extract_stream_failures(load(spark, data_dir, "stream_batches"))
    return reputation.add_recent_failures(
        historical_counts, recent_failures, min_failed
    )
