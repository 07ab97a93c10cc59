"""Audits that measure the impact of cleaning, record recovery and deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from viewlytics.operators.cleaning import coerce_integer, derive_location, title_case
from viewlytics.operators.dedup import (
    count_duplicates,
    earliest_row,
    keep_latest,
    latest_row,
)
from viewlytics.operators.packed import recover_records
from viewlytics.operators.skew import aggregate_per_key
from viewlytics.operators.views import (
    AUDIENCE_VALUES,
    clean_views,
    fill_view_defaults,
    has_account,
    with_event_time,
)
from viewlytics.schema import UNKNOWN, VIEW_KEY


def _count_users_per_rule(province_users: DataFrame, rules: list[str]) -> DataFrame:
    """Count distinct ``user_id`` values per ``province``, pivoted to one column per ``rule``."""
    rule_flags = [bool_or(col("rule") == rule).alias(rule) for rule in rules]
    return (
        province_users.groupBy("province", "user_id")
        .agg(*rule_flags)
        .groupBy("province")
        .agg(*[count_if(rule).alias(f"users_{rule}") for rule in rules])
    )


def compare_dedup_strategies(events: DataFrame) -> DataFrame:
    """Count users per province when a load keeps all views, only the earliest, or only the latest.

    Deduplicating by user, device and title removes a user from any province that appears only in
    their dropped views. ``users_all``, ``users_earliest`` and ``users_latest`` show the impact.
    """
    deduplicated = (
        clean_views(events)
        .groupBy(*VIEW_KEY)
        .agg(
            earliest_row("event_time", AUDIENCE_VALUES)["province"].alias("earliest"),
            latest_row("event_time", AUDIENCE_VALUES)["province"].alias("latest"),
        )
        .unpivot("user_id", ["earliest", "latest"], "rule", "province")
    )
    baseline = title_case(
        fill_view_defaults(events).select("user_id", "province").distinct(),
        ["province"],
    )
    province_users = deduplicated.unionByName(baseline.withColumn("rule", lit("all")))
    return _count_users_per_rule(province_users, ["all", "earliest", "latest"])


def measure_recovery_impact(raw_records: DataFrame) -> DataFrame:
    """Count users per province in a malformed export, before and after recovering packed records.

    Before recovery, a packed record counts as user 0 in the null province (``users_plain``). After
    recovery, it counts under its actual user and province (``users_recovered``).
    """

    def select_province_users(df: DataFrame, rule: str) -> DataFrame:
        users = coerce_integer(df.select("user_id", "province"), ["user_id"])
        return title_case(users, ["province"]).withColumn("rule", lit(rule))

    province_users = select_province_users(raw_records, "plain").unionByName(
        select_province_users(recover_records(raw_records), "recovered")
    )
    return _count_users_per_rule(province_users, ["plain", "recovered"])


def find_key_collisions(events: DataFrame) -> DataFrame:
    """Find cleaned keys that several raw keys map to after null filling and clipping.

    Returns the cleaned key, its number of ``raw_keys`` and its ``row_count``. Deduplication keeps
    only one of those rows, so unrelated views are lost. Only keys with a missing or default
    component can collide, so all other rows are filtered out at the scan.
    """
    has_complete_key = (
        has_account() & (col("session_id") != UNKNOWN) & (col("event_type") != UNKNOWN)
    )
    incomplete_keys = events.filter(~coalesce(has_complete_key, lit(False))).select(
        *VIEW_KEY
    )
    return (
        fill_view_defaults(count_duplicates(incomplete_keys))
        .groupBy(*VIEW_KEY)
        .agg(count("*").alias("raw_keys"), F.sum("copies").alias("row_count"))
        .filter(col("raw_keys") > 1)
    )


def ambiguous_latest_views(events: DataFrame) -> DataFrame:
    """Find keys that need a tie-breaker because distinct rows share the latest timestamp.

    Returns the cleaned key, its latest ``event_time`` (null counts as the latest), the number of
    ``tied_rows`` including duplicates, and the number of distinct ``variants``. Exact duplicates
    alone are not ambiguous.

    Rows are aggregated per key and timestamp before the latest is selected, so no task has to hold
    all the tied rows of a key.
    """

    def find_latest_ties(df: DataFrame) -> DataFrame:
        per_timestamp = (
            count_duplicates(with_event_time(df))
            .groupBy(*VIEW_KEY, "event_time")
            .agg(F.sum("copies").alias("tied_rows"), count("*").alias("variants"))
        )
        return keep_latest(per_timestamp, VIEW_KEY, "event_time").filter(
            col("variants") > 1
        )

    return aggregate_per_key(
        fill_view_defaults(events, VIEW_KEY), VIEW_KEY, find_latest_ties
    )


def audit_location_spellings(events: DataFrame) -> DataFrame:
    """List each raw spelling with its cleaned location and that location's number of spellings.

    Title-casing is the only normalisation, so this also exposes variants that it does not merge,
    such as extra whitespace. ``location`` and ``spellings`` are null if province or city is null.
    """
    spelling_counts = (
        events.groupBy("province", "city")
        .agg(count("*").alias("row_count"))
        .withColumns({"raw_province": col("province"), "raw_city": col("city")})
    )
    variant_count = count("*").over(Window.partitionBy("location"))
    return derive_location(spelling_counts).select(
        "raw_province",
        "raw_city",
        "province",
        "city",
        "location",
        "row_count",
        when(col("location").isNotNull(), variant_count).alias("spellings"),
    )
