"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when

from tests.helpers import assert_same_result
from tests.llm.helpers import corpus, records, run_sql
from viewlytics.llm import exact_copies, queries

LONG_TEXT = "word " * 400_000
# (doc_id, text, expected keep_id, expected group_size)
CASES = [
    (1, "a  b", 1, 4),
    (2, "a\t\n\x0b\x0c\rb", 1, 4),
    (3, "a b", 1, 4),
    (4, "a b ", 4, 1),
    (5, "A b", 5, 1),
    (6, "a b", 6, 1),
    (7, None, 7, 2),
    (8, "", 7, 2),
    (9, LONG_TEXT + "x", 9, 2),
    (10, LONG_TEXT + "y", 10, 1),
    (11, LONG_TEXT + " x", 9, 2),
    (12, "repeated", 12, 2),
    (12, "repeated", 12, 2),
    (None, "a b", 1, 4),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def docs(request, spark):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
    ids, texts, _, _ = zip(*reversed(CASES))
    return corpus(spark, texts, ids)


def test_marks_every_row_with_its_duplicate_group(docs):
    actual = records(exact_copies.mark_exact_duplicates(docs))
    assert [
        (r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in actual
    ] == [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in CASES
    ]


def test_keeps_one_row_per_duplicate_group(spark, docs):
    docs = docs.union(
        corpus(spark, ["other text, same id", "no id", "no  id"], [2, None, None])
    )
    deduped_df = exact_copies.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in records(deduped_df)] == [
        1,
        2,
        4,
        5,
        6,
        7,
        9,
        10,
        12,
        None,
    ]


def test_computes_digests_only_for_duplicate_candidates_in_large_corpus(
    spark, no_broadcasts, monkeypatch
):
    def guarded_sha2(text, bits, sha2=F.sha2):
        return sha2(
            when(text == "twin", text).otherwise(raise_error("hashed in vain")), bits
        )

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    deduped_df = exact_copies.drop_exact_duplicates(
        corpus(spark, ["twin", "twin", "solo", "a longer one"])
    )
    assert [row["doc_id"] for row in records(deduped_df)] == [0, 2, 3]


def test_empty_input_returns_empty_result(spark):
    assert exact_copies.mark_exact_duplicates(corpus(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_dedup(spark, sample_dir).toArrow()
    assert_same_result(actual, run_sql(sample_dir, queries.EXACT_DEDUP_SQL))
