"""Tests for language identification. The small corpora use synthetic languages."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.helpers import column, corpus, records
from viewlytics.llm import language, queries

ALPHABETS = {"aa": "abcde", "bb": "fghij", "cc": "αβγδε"}


def random_text(alphabet, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def train_filters(spark, examples, **options):
    training_df = spark.createDataFrame(examples, "lang string, text string").coalesce(
        2
    )
    return language.train_language_filters(training_df, **options)


@pytest.fixture(scope="module")
def filters(spark):
    examples = [
        (lang, random_text(alphabet, 4000)) for lang, alphabet in ALPHABETS.items()
    ]
    mislabelled = ("aa", random_text(ALPHABETS["bb"], 100))
    return train_filters(
        spark, [*examples, mislabelled, (None, "xyz xyz"), ("dd", None), ("dd", "1 2")]
    )


def test_identify_language_handles_edge_cases(spark, filters):
    mixed_text = (
        random_text("abcde", 100_000, 1) + " " + random_text("fghij", 300_000, 2)
    )
    texts = [
        None,
        "",
        "12 + 3 …",
        "a",
        *[random_text("αβγδε", 9, 3).upper()] * 2,
        mixed_text,
    ]
    docs = corpus(spark, texts, [0, 1, 2, 3, 4, 4, None]).withColumn(
        "score", lit("old")
    )
    actual = records(language.identify_language(docs, filters))
    # "a" has no n-grams, so all languages tie; "cc" is chosen as it has the most training bytes.
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "cc",
        "bb",
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        [0, 0, 0, 0, 1, 1, 0.75], abs=0.01
    )
    assert language.identify_language(docs.limit(0), filters).count() == 0


def test_filter_drops_unknown_languages_and_preserves_columns(spark, filters):
    texts = [
        random_text(alphabet, 30, 5) for alphabet in ("abcde", "fghij", "vwxyz", "0123")
    ]
    docs = corpus(spark, [*texts, None])
    filtered_df = language.filter_by_language(docs, filters)
    assert (filtered_df.columns, column(filtered_df, "doc_id")) == (
        docs.columns,
        [0, 1],
    )
    assert column(
        language.filter_by_language(docs, filters, languages=["bb"]), "doc_id"
    ) == [1]


def test_numbers_and_alphanumeric_codes_do_not_lower_score(filters):
    (prediction,) = filters.predict(
        pa.array(["7x9 abc dea bcd 5f3x9z7k1q0w8v 2024"])
    ).to_pylist()
    assert prediction == {"lang_pred": "aa", "score": 1}


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_filters = train_filters(spark, [(None, "some words")])
    docs = corpus(spark, ["words", "123", None])
    assert (
        column(language.identify_language(docs, empty_filters), "lang_pred")
        == ["und"] * 3
    )
    assert column(language.filter_by_language(docs, empty_filters), "doc_id") == [0]


def test_saturated_filter_false_positives_do_not_inflate_score(spark):
    small_alphabets = {
        f"l{n}": "".join(chr(0x430 + 2 * n + k) for k in range(2)) for n in range(10)
    }
    examples = [
        (lang, random_text(alphabet, 300)) for lang, alphabet in small_alphabets.items()
    ]
    model = train_filters(
        spark, [*examples, ("big", random_text("abcdefg", 5000))], slot_bits=12
    )
    assert model.false_positive_rates[0] > 0.5
    texts = [
        random_text(alphabet, 2000, 1)
        for alphabet in (*small_alphabets.values(), "mnopqrstuvwxyz")
    ]
    *known, unknown = model.predict(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in known] == list(small_alphabets)
    assert unknown["score"] < 0.1


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = records(
        queries.language_id(spark, sample_dir).join(labels_df, "doc_id")
    )
    is_correct = [
        row["lang"] == row["lang_pred"] for row in predictions if row["held_out"]
    ]
    assert 0.15 < len(is_correct) / len(predictions) < 0.25
    assert sum(is_correct) / len(is_correct) >= 0.98
