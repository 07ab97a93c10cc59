"""Queries for detecting, unpacking and repairing packed records in the damaged rows."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics.audits import measure_recovery_impact
from viewlytics.operators import columns, packed
from viewlytics.operators.cleaning import cast_to_string
from viewlytics.queries import sql
from viewlytics.schema import VIEW_COLUMNS
from viewlytics.sources import tables

_TOKENISED = f"(SELECT *, {sql.TOKENS} AS tokens FROM damaged_rows)"


def _token_columns_sql(suffix: str) -> str:
    return ", ".join(
        f"CASE WHEN len(tokens) >= 9 THEN tokens[{i}] END AS {label}{suffix}"
        for i, label in enumerate(packed.TOKEN_LABELS, 1)
    )


def unpack_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row id with the nine tokens parsed from ``user_id``, or nulls if parsing fails."""
    unpacked = packed.unpack_records(tables.damaged_rows(spark, data_dir), "user_id")
    return unpacked.select("row_id", "record.*")


UNPACK_RECORDS_SQL = f"SELECT row_id, {_token_columns_sql('')} FROM {_TOKENISED}"


def expand_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row id and user id with the unpacked struct flattened into ``_new`` columns."""
    ids = tables.damaged_rows(spark, data_dir).select("row_id", "user_id")
    return packed.expand_record(packed.unpack_records(ids, "user_id"), "record")


EXPAND_RECORD_SQL = (
    f"SELECT row_id, user_id, {_token_columns_sql('_new')} FROM {_TOKENISED}"
)


def unpack_packed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fields unpacked from ``user_id`` to each damaged row's original columns."""
    damaged_rows = cast_to_string(tables.damaged_rows(spark, data_dir), "user_id")
    return packed.expand_record(
        packed.unpack_records(damaged_rows, "user_id"), "record"
    )


UNPACK_PACKED_RECORDS_SQL = f"""
SELECT * EXCLUDE (tokens) REPLACE (coalesce(user_id, 'nan') AS user_id), {_token_columns_sql("_new")}
FROM {_TOKENISED}
"""


def recover_packed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each damaged row's fields with the values from its packed record, if any."""
    return packed.recover_records(tables.damaged_rows(spark, data_dir))


RECOVER_RECORDS_SQL = f"SELECT * FROM {sql.RECOVERED_ROWS}"


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify user ids that cannot be unpacked as missing, plain ids or short records."""
    ids = tables.damaged_rows(spark, data_dir).select("row_id", "user_id")
    return packed.rejected_records(ids, "user_id")


REJECTED_RECORDS_SQL = f"""
SELECT row_id, user_id, coalesce(len(tokens), 0)::INTEGER AS token_count,
       CASE WHEN user_id IS NULL THEN 'missing'
            WHEN regexp_matches(user_id, '[",]') THEN 'short_record' ELSE 'plain_id' END AS reason
FROM {_TOKENISED} WHERE token_count < 9
"""


def repair_packed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse packed records as CSV lines, which also recovers records with empty fields."""
    return packed.repair_by_position(
        tables.damaged_rows(spark, data_dir), "user_id", ["row_id"]
    )


REPAIR_PACKED_BY_POSITION_SQL = f"""
SELECT *, {sql.render_per_column("(@ IS NULL)::INTEGER", joiner=" + ")} AS missing_fields
FROM (
    SELECT row_id, {sql.map_fields_by_position("fields")}
    FROM (SELECT row_id, {sql.parse_csv_fields("user_id")} AS fields FROM damaged_rows)
    WHERE len(fields) = 9
)
"""


def join_repaired_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the damaged rows to their positionally repaired columns on ``row_id``."""
    damaged_rows = tables.damaged_rows(spark, data_dir)
    repaired = packed.repair_by_position(damaged_rows, "user_id", ["row_id"])
    derived = columns.suffix_columns(repaired, "_new", VIEW_COLUMNS)
    return columns.join_derived_columns(damaged_rows, derived, ["row_id"])


ATTACH_COLUMNS_SQL = f"""
SELECT * FROM damaged_rows
LEFT JOIN (
    SELECT row_id, {sql.render_per_column("@ AS @_new")}, missing_fields FROM ({REPAIR_PACKED_BY_POSITION_SQL})
) USING (row_id)
"""


def recovery_effect_on_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user counts per province before and after recovering packed records."""
    return measure_recovery_impact(tables.damaged_rows(spark, data_dir))


_USER_PROVINCE_COLUMNS = (
    f"{sql.truncated('user_id')} AS member, {sql.title_case('province')} AS place"
)
RECOVERY_EFFECT_ON_AUDIENCE_SQL = f"""
SELECT place AS province,
       count(DISTINCT member) FILTER (NOT is_recovered) AS users_plain,
       count(DISTINCT member) FILTER (is_recovered) AS users_recovered
FROM (
    SELECT {_USER_PROVINCE_COLUMNS}, false AS is_recovered FROM damaged_rows
    UNION ALL SELECT {_USER_PROVINCE_COLUMNS}, true FROM {sql.RECOVERED_ROWS}
)
GROUP BY place
"""
