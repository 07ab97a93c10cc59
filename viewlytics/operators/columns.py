"""Operators for renaming, selecting and adding columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct

from viewlytics.functions.text import named


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any of ``columns`` that are missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"input lacks the required columns: {', '.join(missing)}")
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name, ignoring missing ones and keeping the rest."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def suffix_columns(
    df: DataFrame, suffix: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Append ``suffix`` to the names of ``columns`` (all columns by default)."""
    columns = df.columns if columns is None else columns
    return rename_columns(df, {name: name + suffix for name in columns})


def project_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select exactly ``columns``, in the given order. Pass a mapping to also rename them."""
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    require_columns(df, aliases)
    return df.select(*[named(old).alias(new) for old, new in aliases.items()])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, raise an error if any is missing."""
    return require_columns(df, columns).drop(*columns)


def join_derived_columns(
    df: DataFrame, derived: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``derived``, which must have at most one row per join key, onto ``df``."""
    conflicts = sorted(set(df.columns) & set(derived.columns) - set(on))
    if conflicts:
        raise ValueError(f"both sides have the columns: {', '.join(conflicts)}")
    return df.join(derived, list(on), "left")


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column without letting its expensive expression be inlined into downstream filters.

    Predicate pushdown copies a projected expression into every filter. The optimizer cannot inline
    through a generator, so a single-element ``explode`` ensures one evaluation per row.
    """
    return df.withColumn(name, explode(array(expr)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, but prevent codegen from fusing upstream and downstream steps.

    Spark compiles a chain of projections into one Java method, and the JVM runs a very long method
    several times slower than two short ones. The barrier prevents column pruning, so use it only
    between expensive steps of a job that needs every column.
    """
    return df.select(inline(array(struct("*"))))
