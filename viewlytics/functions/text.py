"""Column expressions for strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    initcap,
    lit,
    regexp_replace,
    replace,
    when,
)

_NEITHER_CASED_NOR_SPACE = r"\P{LC}(?<! )"
_WORD_BREAK = "| "


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def titled(text: Column | str) -> Column:
    """Title-case every run of cased letters, in any script: ``d'ab-3x`` becomes ``D'Ab-3X``.

    ``initcap`` only treats spaces as word boundaries, so a temporary marker (pipe and space) is
    inserted after all other separators. Existing pipes get one too, so removing the markers
    never removes original text.
    """
    marked_text = regexp_replace(text, _NEITHER_CASED_NOR_SPACE, f"$0{_WORD_BREAK}")
    return replace(initcap(marked_text), lit(_WORD_BREAK))


def format_location(province: Column | str, city: Column | str) -> Column:
    """Format a location as ``province, city``. Return null if either part is null."""
    return concat(province, lit(", "), city)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none is."""
    return concat_ws(", ", *[when(cond, name) for name, cond in conditions.items()])
