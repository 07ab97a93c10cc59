"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_result
from tests.llm.helpers import column, corpus, random_words, records, run_sql
from viewlytics.llm import decontamination, queries
from viewlytics.llm.words import LETTERS_AND_DIGITS, Words


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, width):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


def result_of(row):
    hit_positions = [
        pos for span in row["hit_spans"] for pos in range(span["start"], span["end"])
    ]
    return row["n_words"], hit_positions, sorted(row["item_ids"])


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string").coalesce(1)


SMALL_VOCAB_TEXTS = st.lists(
    st.sampled_from(["a", "B", "b", "é", "a-1", "."]), max_size=14
).map(" ".join)


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_TEXTS, max_size=5),
    st.lists(SMALL_VOCAB_TEXTS, min_size=1),
    st.integers(1, 7),
)
def test_search_matches_brute_force(items, texts, width):
    texts, item_ids = texts * 12, [str(i) for i in range(len(items))]
    arrays = [pa.array(values, pa.string()) for values in (item_ids, items)]
    actual = (
        decontamination.BenchmarkIndex(*arrays, width).scan(pa.array(texts)).to_pylist()
    )
    assert list(map(result_of, actual)) == [
        brute_force_contamination(t, zip(item_ids, items), width) for t in texts
    ]


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    item = pa.array([" ".join(random_words(500, 0))])
    (table,) = decontamination.BenchmarkIndex(pa.array(["1"]), item, 13).tables
    probes, original_slots = [], table._slots
    monkeypatch.setattr(
        table, "_slots", lambda w, ends: probes.extend(ends) or original_slots(w, ends)
    )
    table.search(
        Words(pa.array([" ".join(random_words(20_000, 1))]), LETTERS_AND_DIGITS), b""
    )
    assert len(probes) < 20_000 / 9


def test_handles_edge_cases_and_five_percent_threshold(spark):
    passage = random_words(13, 0)
    items = [("10", " ".join(passage)), ("9", ", ".join(passage)), ("9", "Short one!")]
    items = benchmark(spark, [*items, (None, "nameless"), ("1", None), ("2", "?!")])
    texts = [
        *[None, "", " ".join(passage[:12]), "a SHORT one", "a SHORT one", "nameless"],
        *[" ".join(random_words(count, 1) + passage) for count in (247, 248, 300_000)],
    ]
    docs = corpus(spark, texts, [0, 1, 2, 3, 3, 4, 5, 6, None])
    actual = records(decontamination.find_contamination(docs, items))
    assert [
        (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in actual
    ] == [
        *[(0, 0, [], False)] * 2,
        (12, 0, [], False),
        *[(3, 2, ["9"], True)] * 2,
        (1, 1, [""], True),
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (300_013, 13, ["10", "9"], False),
    ]
    clean_df = decontamination.drop_contaminated(docs, items)
    assert (clean_df.columns, column(clean_df, "doc_id")) == (
        docs.columns,
        [0, 1, 2, 6, None],
    )


@pytest.mark.parametrize(("texts", "items"), [([], [("1", "a")]), (["a"], [])])
def test_empty_corpus_or_benchmark_leaves_documents_unchanged(spark, texts, items):
    clean_df = decontamination.drop_contaminated(
        corpus(spark, texts), benchmark(spark, items)
    )
    assert column(clean_df, "text") == texts


def test_benchmark_over_broadcast_limit_is_searched_in_chunks(spark, no_broadcasts):
    rng = random.Random(0)
    words = random_words(400, 0)
    items = [
        (str(n), " ".join(words[10 * n : 10 * n + rng.randint(5, 35)]))
        for n in range(40)
    ]
    texts = [" ".join(words[start : start + 90]) for start in (0, 0, 50, 300)] + [
        "clean",
        None,
    ]
    actual = decontamination.find_contamination(
        corpus(spark, texts), benchmark(spark, items)
    )
    assert list(map(result_of, records(actual))) == [
        brute_force_contamination(t, items, 13) for t in texts
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    actual = queries.benchmark_decontamination(spark, sample_dir).toArrow()
    assert_same_result(
        actual, run_sql(sample_dir, queries.BENCHMARK_DECONTAMINATION_SQL)
    )
    assert any(actual["contaminated"].to_pylist())
