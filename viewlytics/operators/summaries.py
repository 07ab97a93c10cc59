"""Audience summaries of a fact table: distinct user counts and per-user aggregates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

# Maps each summary table to its grouping column.
SUMMARY_TABLES = {
    "users_by_province": "province",
    "users_by_content_type": "content_type",
}


def count_users_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the exact number of distinct users in each group as ``user_count``.

    Spark first deduplicates by group *and* user, so a large group is distributed across all tasks.
    """
    return df.groupBy(*columns).agg(count_distinct("user_id").alias("user_count"))


def users_by_province(df: DataFrame) -> DataFrame:
    """Count distinct users per province. Users are counted in every province they appear in."""
    return count_users_by(df, "province")


def users_by_content_type(df: DataFrame) -> DataFrame:
    """Count distinct users per content type (case-sensitive)."""
    return count_users_by(df, "content_type")


def audience_summaries(fact_df: DataFrame) -> dict[str, DataFrame]:
    """Return both summaries by table name. Each scans ``fact_df``, so pass a stored table."""
    return {
        table: count_users_by(fact_df, column)
        for table, column in SUMMARY_TABLES.items()
    }


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summary tables into one DataFrame of ``summary``, ``label`` and ``user_count``."""
    summary_dfs = [
        df.select(
            lit(SUMMARY_TABLES[table]).alias("summary"),
            col(SUMMARY_TABLES[table]).alias("label"),
            "user_count",
        )
        for table, df in summaries.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def aggregate_per_user_and_facet(
    df: DataFrame, facets: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by ``user_id`` and each of the ``facets`` columns separately, in a single pass.

    ``facet`` names each row's grouping column; the other facet columns are null. This is equivalent
    to grouping sets, but those would lose the existing partitioning of ``df`` by user.
    """
    facet_structs = [
        struct(
            lit(facet).alias("facet"),
            *[when(lit(name == facet), col(name)).alias(name) for name in facets],
        )
        for facet in facets
    ]
    return (
        df.select(*df.drop(*facets).columns, inline(array(*facet_structs)))
        .groupBy("user_id", "facet", *facets)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
