"""Exact duplicates by progressive refinement, in built-in functions only.

Rows are grouped by length, the survivors by a hash of their beginning, and only the texts that
still have company are hashed in full. The groupings shuffle only ids and hashes, and each combines
before its shuffle, so a huge group of copies costs no more than others. Texts move only to meet
survivors that are too many to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from viewlytics.functions.text import named
from viewlytics.llm.rows import (
    deduplicate_by_group,
    row_key,
    unique_column_name,
    join_row_attributes,
)
from viewlytics.scratch import checkpoint, lookup_side, materialize

PREFIX_CHARACTERS = 64
# Any run of white space but a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"


def normalize_whitespace(text_column: str) -> Column:
    """The text with each run of ASCII white space as one space. Null is empty."""
    text = coalesce(named(text_column).cast("string"), lit(""))
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows whose whole :func:`normalized_text` is equal form a group; null and empty texts are one
    group. ``keep_id`` is its smallest id, and null only if it has no other. ``kept`` says that the
    row has that id. A repeated row counts each time, and all its repeats get the same marks.
    """
    members = (
        _find_duplicate_groups(docs, id_column, text_column).drop("group").distinct()
    )
    name = unique_column_name(docs, "_copies")
    found, own_id = col(name), named(id_column)
    keep_id = coalesce(found["keep_id"], own_id)
    marks = {
        "keep_id": keep_id,
        "group_size": coalesce(found["group_size"], lit(1)),
        "kept": own_id.eqNullSafe(keep_id),
    }
    marked = join_row_attributes(docs, row_key(id_column, text_column), members, name)
    return marked.withColumns(marks).drop(name)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row of each group of :func:`mark_exact_copies`, also where its id repeats."""
    members = _find_duplicate_groups(docs, id_column, text_column)
    return deduplicate_by_group(
        docs, row_key(id_column, text_column), checkpoint(members)
    )


def _find_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """``row``, ``group``, ``keep_id`` and ``group_size`` for the rows that have a copy."""
    rows = docs.select(
        row_key(id_column, text_column).alias("row"), named(text_column).alias("text")
    )
    outlines = materialize(
        rows.select("row", normalize_whitespace("text").alias("text")).select(
            "row",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, PREFIX_CHARACTERS)).alias("prefix"),
        )
    )
    same_length = _keep_duplicate_keys(outlines, "length")
    same_beginning = _keep_duplicate_keys(same_length, "length", "prefix")
    digests = checkpoint(_hash_candidates(rows, same_beginning.select("row")))
    groups = (
        digests.groupBy("group")
        .agg(F.min("row.id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    members = digests.join(lookup_side(groups), "group")
    return members.select("row", "group", "keep_id", "group_size")


def _keep_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    shared = rows.groupBy(*keys).count().filter(col("count") > 1).drop("count")
    return rows.join(lookup_side(shared), list(keys), "left_semi")


def _hash_candidates(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``row`` and, as ``group``, the SHA-256 of the whole text, for each of the ``survivors``."""
    digest = unhex(sha2(normalize_whitespace("text"), 256)).alias("group")
    return rows.join(lookup_side(survivors), "row", "left_semi").select("row", digest)
