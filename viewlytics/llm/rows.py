"""Helpers for joining results back to corpus rows without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, xxhash64

from viewlytics.functions.text import named
from viewlytics.scratch import checkpoint_with_metrics, lookup_side


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact join key from the id and text hash, allowing null or duplicate ids."""
    return F.struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("text")
    )


def join_row_attributes(
    docs_df: DataFrame, join_key: Column, attributes_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``attributes_df``, adding the matching row as the struct ``output_column``.

    The first column of ``attributes_df`` is matched to ``join_key`` and must be unique. The table
    is broadcast if its measured size is small enough, to avoid shuffling the document text.
    """
    key_column = unique_column_name(docs_df, f"{output_column}_key")
    lookup_df = lookup_side(attributes_df).select(
        named(attributes_df.columns[0]).alias(key_column),
        F.struct("*").alias(output_column),
    )
    return (
        docs_df.withColumn(key_column, join_key)
        .join(lookup_df, key_column, "left")
        .drop(key_column)
    )


def deduplicate_by_group(
    docs_df: DataFrame, join_key: Column, members_df: DataFrame
) -> DataFrame:
    """Deduplicate each group, retaining one row whose id matches the group's ``keep_id``.

    ``members_df`` has ``row`` (the value of ``join_key``), ``group`` and ``keep_id`` for each
    grouped row of ``docs_df``, and is read twice. If several rows in a group share that id, the
    one that sorts first when cast to a string is retained.
    """
    has_keep_id = col("row.id").eqNullSafe(col("keep_id"))
    tied_groups_df = (
        members_df.filter(has_keep_id).groupBy("group").count().filter(col("count") > 1)
    )
    tied_groups_df, metrics = checkpoint_with_metrics(tied_groups_df, groups=count("*"))
    duplicates_df = members_df.filter(~has_keep_id).select("row")
    member_column = unique_column_name(docs_df, "_member")

    def anti_join(keys_df: DataFrame) -> DataFrame:
        return (
            join_row_attributes(docs_df, join_key, keys_df, member_column)
            .filter(col(member_column).isNull())
            .drop(member_column)
        )

    if not metrics["groups"]:
        return anti_join(duplicates_df.distinct())
    tied_rows_df = (
        members_df.filter(has_keep_id)
        .join(tied_groups_df, "group")
        .select("row", "group")
        .distinct()
    )
    row_struct = F.struct(*map(named, docs_df.columns))
    resolved_df = (
        join_row_attributes(docs_df, join_key, tied_rows_df, member_column)
        .filter(col(member_column).isNotNull())
        .select(col(member_column)["group"].alias("group"), row_struct.alias("row"))
        .groupBy("group")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return anti_join(duplicates_df.union(tied_rows_df.select("row")).distinct()).union(
        resolved_df.select("row.*")
    )
