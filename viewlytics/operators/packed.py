"""Parse packed records: entire CSV records that a faulty export wrote into the first field.

There are two parsing strategies. *Token-based* parsing tolerates stray quotes and extra fields,
but skips empty fields, which shifts later ones left. *Positional* parsing preserves empty fields,
but requires a well-formed line with the exact field count. Neither strategy triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from viewlytics.functions.csv_fields import split_values
from viewlytics.functions.text import named
from viewlytics.operators.columns import with_column_no_inline
from viewlytics.operators.quality import count_null_cells
from viewlytics.schema import VIEW_COLUMNS

# A token is a quoted string, or a sequence of characters other than commas and quotes.
_TOKEN = r'"[^"]*"|[^",]+'

# Field names of the unpacked tokens, in order. The seventh holds the play time despite its name.
TOKEN_LABELS = (
    "user_id",
    "start_watching",
    "session_id",
    "province",
    "city",
    "event_type",
    "content_name",
    "content_type",
    "device_type",
)


def _tokenize(text: Column) -> Column:
    return array_remove(regexp_extract_all(text, lit(_TOKEN), 0), '""')


def unpack_records(
    df: DataFrame,
    column: str,
    fields: Sequence[str] = TOKEN_LABELS,
    into: str = "record",
) -> DataFrame:
    """Parse the leading tokens of ``column`` into the struct column ``into``.

    The struct is null if there are fewer tokens than ``fields``. Quoted tokens keep their quotes.
    """
    tokens = named(into)
    record = struct(*[get(tokens, i).alias(name) for i, name in enumerate(fields)])
    tokenized_df = with_column_no_inline(df, into, _tokenize(named(column)))
    return tokenized_df.withColumn(
        into, when(array_size(tokens) >= len(fields), record)
    )


def expand_record(df: DataFrame, column: str, suffix: str = "_new") -> DataFrame:
    """Flatten a struct column into one column per field, appending ``suffix`` to each name."""
    fields = df.schema[column].dataType.names
    return df.withColumns({name + suffix: named(column)[name] for name in fields}).drop(
        column
    )


def recover_records(
    df: DataFrame, column: str = "user_id", fields: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Overwrite ``fields`` with each packed record's tokens and flag the row as ``recovered``."""
    record = col("_record")
    recovered_columns = {
        name: coalesce(btrim(record[name], lit('"')), named(name)) for name in fields
    }
    return (
        unpack_records(df, column, fields, into="_record")
        .withColumns({**recovered_columns, "recovered": record.isNotNull()})
        .drop("_record")
    )


def rejected_records(
    df: DataFrame, column: str, min_tokens: int = len(TOKEN_LABELS)
) -> DataFrame:
    """Return rows with too few tokens in ``column`` to unpack, with ``token_count`` and ``reason``.

    The reason distinguishes an unrecoverable ``short_record`` from a valid ``plain_id``.
    """
    text = named(column)
    reason = (
        when(text.isNull(), "missing")
        .when(text.contains(",") | text.contains('"'), "short_record")
        .otherwise("plain_id")
    )
    token_count = coalesce(array_size(_tokenize(text)), lit(0))
    counted_df = with_column_no_inline(df, "token_count", token_count)
    return counted_df.filter(col("token_count") < min_tokens).withColumn(
        "reason", reason
    )


def repair_by_position(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    fields: Sequence[str] = VIEW_COLUMNS,
) -> DataFrame:
    """Parse the packed records that are well-formed CSV lines, preserving empty fields.

    Returns ``keep_columns``, the parsed ``fields`` and a ``missing_fields`` count.
    """
    split_df = with_column_no_inline(df, "_fields", split_values(named(column)))
    field_columns = [get("_fields", i).alias(name) for i, name in enumerate(fields)]
    return (
        split_df.filter(array_size("_fields") == len(fields))
        .select(*keep_columns, *field_columns)
        .withColumn("missing_fields", count_null_cells(fields).cast("int"))
    )
