"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader supports only one escape character, silently repairs malformed quoting and
cannot distinguish records with too few fields from those with too many. Loads must detect each
case, so they parse lines with the patterns below. All quantifiers are possessive, which keeps
matching linear in the line length.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from viewlytics.schema import MISSING_MARKERS


class Dialect(Enum):
    """CSV quoting and escaping rules. Each value is the regex for a single field."""

    # Fields may be quoted, and embedded quotes are escaped by doubling.
    PLAIN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
    # Like PLAIN, but a backslash also escapes the next character, inside or outside quotes.
    ESCAPED = r'"(?:[^"\\]++|""|\\.)*+"|(?!")(?:[^,\\]++|\\.)*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def is_well_quoted(line: Column) -> Column:
    """Check whether every quoted field in a plain-dialect line ends with its closing quote."""
    return concat(line, lit(",")).rlike(rf"\A(?:(?:{Dialect.PLAIN.value}),)*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise valid plain-dialect line ends in an unclosed quoted field."""
    return line.rlike(rf'\A(?:(?:{Dialect.PLAIN.value}),)*+"(?:[^"]++|"")*+\z')


def nullify_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*markers), text)


def split_fields(line: Column, dialect: Dialect = Dialect.PLAIN) -> Column:
    """Split a line into unquoted, unescaped fields. Return null if the quoting is malformed."""

    def decode_fields(fields: Column) -> Column:
        # Matching stops at the first malformed field, so a length mismatch means invalid quoting.
        is_full_match = octet_length(concat_ws(",", fields)) == octet_length(line)
        return when(
            is_full_match, transform(fields, lambda field: _unquote(field, dialect))
        )

    needs_regex = line.contains('"')
    if dialect is Dialect.ESCAPED:
        needs_regex |= line.contains("\\")
    matches = regexp_extract_all(
        concat(line, lit(",")), lit(rf"(?s)\G({dialect.value}),")
    )
    # Bind the matches to a lambda variable via a one-element array so they are evaluated once.
    parsed_fields = transform(array(matches), decode_fields)[0]
    return when(needs_regex, parsed_fields).otherwise(split(line, ","))


def split_values(
    line: Column,
    dialect: Dialect = Dialect.PLAIN,
    markers: Sequence[str] = MISSING_MARKERS,
) -> Column:
    """Split a line with :func:`split_fields` and replace missing-value markers with null."""
    return transform(
        split_fields(line, dialect), lambda text: nullify_missing(text, markers)
    )


def _unquote(field: Column, dialect: Dialect) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"')
    if dialect is Dialect.PLAIN:
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
    return (
        when(is_quoted, regexp_replace(content, r'(?s)[\\"](.)', "$1"))
        .when(field.contains("\\"), regexp_replace(field, r"(?s)\\(.)", "$1"))
        .otherwise(field)
    )
