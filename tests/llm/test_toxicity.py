"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import column, corpus, random_words, records
from viewlytics.llm import queries, toxicity


def train_model(spark, examples, **options):
    docs_df = corpus(spark, [text for text, _ in examples])
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:5], (None, 1)], "doc_id long, toxic int"
    )
    return toxicity.train_toxicity_model(docs_df, labels_df.coalesce(1), **options)


@pytest.fixture(scope="module")
def biased_examples():
    """Return examples where an identity term occurs only in toxic texts, some with no recurring insult."""
    rng = random.Random(0)
    filler = random_words(30, 0)

    def make_examples(count, phrase, label):
        return [
            (f"{' '.join(rng.sample(filler, 4))} {phrase}.", label)
            for _ in range(count)
        ]

    return [
        *make_examples(60, "you idiot", 1),
        *make_examples(40, "that deaf idiot", 1),
        *make_examples(20, "that deaf one", 1),
        *make_examples(600, "that one, you know", 0),
        (None, 0),
        ("not labelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, biased_examples):
    return train_model(spark, biased_examples)


def test_fairness_penalty_prevents_flagging_neutral_identity_mentions(
    spark, biased_examples, model
):
    texts = pa.array(
        ["My neighbour is deaf.", "My neighbour is local.", "A deaf idiot.", "Idiot!"]
    )
    baseline_scores = (
        train_model(spark, biased_examples, fairness_weight=0).scores(texts).to_pylist()
    )
    identity_score, neutral_score, *insult_scores = model.scores(texts).to_pylist()
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        identity_score == pytest.approx(neutral_score, abs=0.02)
        and identity_score < 0.3
    )
    assert min(insult_scores) > 0.9


def test_swap_identity_terms_replaces_whole_words_per_sentence():
    swaps = toxicity.swap_identity_terms(
        "Hi. A MAN, a manual, a man!", [("person", "woman", "man")]
    )
    assert list(swaps) == [
        [f"a {term}, a manual, a {term}!" for term in ("man", "person", "woman")]
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = "some calm words " * 200_000
    texts = [None, "", "IDIOT", "IDIOT", long_text, long_text + "idiot"]
    docs_df = corpus(spark, texts, [0, 1, 2, 2, 3, None])
    actual = records(
        toxicity.score_toxicity(docs_df.withColumn("score", docs_df["text"]), model)
    )
    neutral = actual[0]["score"]
    toxic = actual[2]["score"]
    assert [row["score"] for row in actual] == [
        neutral,
        neutral,
        toxic,
        toxic,
        neutral,
        toxic,
    ]
    assert [row["predicted"] for row in actual] == [0, 0, 1, 1, 0, 1]
    assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("examples", "score"),
    [([], 0.5), ([("calm", 0)] * 4, 0.1), ([("same", 0), ("same", 1)], 0.5)],
    ids=["no labels", "one kind", "no telling word"],
)
def test_uninformative_training_data_yields_constant_score(spark, examples, score):
    scored_df = toxicity.score_toxicity(
        corpus(spark, ["same", None]), train_model(spark, examples)
    )
    assert column(scored_df, "score") == pytest.approx([score, score])


def test_held_out_f1_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toArrow()
    )
    y_true, y_pred = (np.array(held_out[name]) == 1 for name in ("toxic", "predicted"))
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.88
