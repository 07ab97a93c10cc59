"""Catalogue queries: title and location normalization, and relationships between titles."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics import audits, co_viewing, spellings, title_flow
from viewlytics.models.imputation import impute_provinces
from viewlytics.operators.summaries import count_users_by
from viewlytics.operators.views import fill_view_defaults
from viewlytics.queries import sql
from viewlytics.sources import tables


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw province and city spelling with its normalized location."""
    return audits.audit_location_spellings(tables.view_events(spark, data_dir))


_SPELLING_COUNTS = """(
    SELECT province AS raw_province, city AS raw_city, province, city, count(*) AS row_count
    FROM view_events GROUP BY ALL
)"""
LOCATION_SPELLINGS_SQL = f"""
SELECT *, nullif(count(location) OVER (PARTITION BY location), 0) AS spellings
FROM {sql.with_location(_SPELLING_COUNTS)}
"""


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city spellings by edit distance and map each to the most frequent in its cluster."""
    return spellings.cluster_city_spellings(tables.view_events(spark, data_dir))


CITY_SPELLING_CLUSTERS_SQL = """
WITH RECURSIVE spelled AS (
    SELECT lower(trim(province, ' ')) AS region, lower(trim(city, ' ')) AS town, count(*) AS views
    FROM view_events WHERE region <> '' AND town <> '' GROUP BY ALL
), edits AS (
    SELECT region, a.town, b.town AS near
    FROM spelled a JOIN spelled b USING (region)
    WHERE abs(length(a.town) - length(b.town)) <= 1 AND list_bool_or(list_transform(
        range(length(a.town) + 1),
        lambda i: left(a.town, i) = left(b.town, i) AND (
            substr(a.town, i + 2) IN (substr(b.town, i + 1), substr(b.town, i + 2))
            OR substr(a.town, i + 1) = substr(b.town, i + 2)
        )
    ))
), reach (region, town, other) AS (
    SELECT region, town, town FROM spelled
    UNION
    SELECT reach.region, reach.town, near
    FROM reach JOIN edits ON edits.region = reach.region AND edits.town = reach.other
)
SELECT own.region AS province, own.town AS city, own.views AS row_count,
       first(other ORDER BY peer.views DESC, other) AS usual_city, count(*) AS cluster_size
FROM spelled own JOIN reach USING (region, town)
JOIN spelled peer ON peer.region = own.region AND peer.town = other
GROUP BY 1, 2, 3
"""


def missing_province_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing provinces from the city."""
    return impute_provinces(tables.view_events(spark, data_dir))


MISSING_PROVINCE_BACKFILL_SQL = f"""
SELECT city, count(*) - count(province) AS row_count, count(province) AS known_rows,
       max(province) FILTER (10 * in_province >= 9 * in_city) AS filled_province
FROM (
    SELECT city, province, count(province) OVER (PARTITION BY city) AS in_city,
           count(province) OVER (PARTITION BY city, province) AS in_province
    FROM {sql.with_location("view_events")} WHERE city IS NOT NULL
)
GROUP BY city HAVING row_count > 0
"""


def title_variant_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title variant with its canonical title and match method."""
    return spellings.match_title_variants(tables.view_events(spark, data_dir))


def users_by_unified_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per canonical title, across all its variants."""
    events = spellings.canonicalize_titles(tables.view_events(spark, data_dir))
    return count_users_by(fill_view_defaults(events), "event_type")


def co_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed titles for each title, ranked by shared viewers."""
    return co_viewing.co_viewed_titles(tables.view_events(spark, data_dir))


CO_VIEWED_TITLES_SQL = """
WITH watched AS (SELECT DISTINCT user_id, event_type FROM view_events WHERE user_id > 0)
SELECT *, row_number() OVER (
    PARTITION BY event_type ORDER BY shared_users DESC, other_title
)::INTEGER AS pair_rank
FROM (
    SELECT a.event_type, b.event_type AS other_title, count(*) AS shared_users
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.event_type <> b.event_type
    GROUP BY ALL HAVING shared_users >= 2
)
QUALIFY pair_rank <= 5
"""


def title_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by centrality in the graph of viewer transitions between titles."""
    return title_flow.rank_titles_by_flow(tables.view_events(spark, data_dir))
