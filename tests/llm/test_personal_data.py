"""Tests for personal data (PII) detection. All names, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import column, corpus, records
from viewlytics.llm import crf, personal_data, queries
from viewlytics.llm.arrays import run_bounds
from viewlytics.llm.personal_data_examples import (
    EXAMPLES_SCHEMA,
    generate_seed_examples,
)
from viewlytics.llm.personal_data_patterns import find_pattern_spans
from viewlytics.llm.word_shapes import Tokens


def extract_digits(text):
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits):
    products = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    return sum(map(int, "".join(products))) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train_tagger(generate_seed_examples(spark))


TEXT_FRAGMENTS = [
    *"a@._+- (é1",
    "b.c",
    "@x.y",
    "0256",
    "0255.",
    "1.2.",
    "4111 1111",
    "11111111",
    "+49",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


def test_long_inputs_do_not_cause_catastrophic_backtracking():
    assert (
        list(
            find_pattern_spans(
                "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6
            )
        )
        == []
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 5, 7, 12])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for token_indices in (np.arange(*endpoints) for endpoints in pairwise(bounds)):
        paths = [
            np.array([0, *path, 0])
            for path in product(range(3), repeat=len(token_indices))
        ]
        scores = [
            sum(emissions[token_indices, p[1:-1]]) + sum(transitions[p[:-1], p[1:]])
            for p in paths
        ]
        best_labels += list(paths[np.argmax(scores)][1:-1])
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[token_indices, path[1:-1]] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert (
        list(crf.LinearChainCRF(None, None, transitions).viterbi(emissions, bounds))
        == best_labels
    )
    endpoints = bounds[:-1], bounds[1:] - 1
    actual = crf._forward_backward(
        emissions, transitions, crf._indices_by_timestep(bounds), *endpoints
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_pruning_non_entity_tokens_preserves_viterbi_path(spark, tagger):
    tokens = Tokens(
        generate_seed_examples(spark, 300, seed=1).toArrow()["text"].combine_chunks()
    )
    emissions = tagger.model.emissions(tokens.features(np.arange(len(tokens))))
    assert tagger.model.surely_outside(emissions).mean() > 0.3
    assert (
        tagger.labels(tokens)
        == tagger.model.viterbi(emissions, run_bounds(tokens.rows))
    ).all()


def test_held_out_span_precision_and_recall_meet_thresholds(spark, tagger):
    def to_span_set(span_lists):
        return {
            (n, s["start"], s["end"])
            for n, spans in enumerate(span_lists)
            for s in spans
        }

    held_out = generate_seed_examples(spark, 1000, seed=2).toArrow()
    spans = tagger.spans(held_out["text"].combine_chunks()).to_pylist()
    true_spans = to_span_set(held_out["spans"].to_pylist())
    model_spans = to_span_set(
        [span for span in doc_spans if span["learned"]] for doc_spans in spans
    )
    assert len(true_spans & to_span_set(spans)) / len(true_spans) >= 0.9
    assert len(true_spans & model_spans) / len(model_spans) >= 0.93


def test_redaction_depends_on_context(spark, tagger):
    digest = "5d41402abc4b2a76b9719d911017c5925d41402a"
    cases = {
        "Please ask Dr. Alma Quill, or call (555) 010-4477.": (
            "Please ask Dr. [NAME], or call [PHONE_NUMBER]."
        ),
        f'use token = "{digest}" here': 'use token = "[SECRET]" here',
        "mail jo at example dot com or jo@example.com": "mail [SPELLED_EMAIL] or [EMAIL]",
        "from 10.0.0.1@example.com on": "from [EMAIL] on",
    }
    clean_texts = [
        None,
        "",
        f"We met at noon in New York on 2021-03-04, see commit {digest}.",
    ]
    redacted_df = personal_data.redact_personal_data(
        corpus(spark, [*cases, *clean_texts]), tagger
    )
    assert column(redacted_df, "text") == [*cases.values(), *clean_texts]


def test_handles_edge_case_rows(spark, tagger):
    long_text = "😀 plain words, " * 200_000
    texts = [None, "", "?!", "a@b.cd", "a@b.cd", long_text + "192.0.2.1"]
    docs_df = corpus(spark, texts, [0, 1, 2, 3, 3, None])
    result_df = personal_data.find_personal_data(
        docs_df.withColumn("spans", docs_df["text"]), tagger
    )
    assert [
        [tuple(span.values()) for span in spans] for spans in column(result_df, "spans")
    ] == [
        *[[]] * 3,
        *[[("email", 0, 6, False)]] * 2,
        [("ip", len(long_text), len(long_text) + 9, False)],
    ]
    assert personal_data.find_personal_data(docs_df.limit(0), tagger).count() == 0
    assert tagger.spans(pa.array(["", "?!"])).to_pylist() == [[], []]


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("words", [None, ("name", None, 3)])]]
)
def test_tagger_trained_without_labels_returns_only_pattern_matches(spark, examples):
    untrained_tagger = personal_data.train_tagger(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA)
    )
    (spans,) = untrained_tagger.spans(pa.array(["Dr. Alma Quill, a@b.cd"])).to_pylist()
    assert [span["kind"] for span in spans] == ["email"]


def test_report_includes_pattern_spans_with_few_false_positives(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    false_positives = 0
    for text, row in zip(
        texts, records(queries.personal_data(spark, sample_dir)), strict=True
    ):
        pattern_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        )
        assert row["base_sha256"] == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == pattern_spans.count(kind) for kind in REFERENCE_PATTERNS
        )
        assert row["spans"].startswith(pattern_spans)
        for secret in re.finditer(r'token = "(\w{40})"', text):
            assert "secret:{}:{}".format(*secret.span(1)) in row["spans"]
        false_positives += bool(row["spans"]) and not re.search("[0-9]", text)
    assert false_positives <= 0.002 * len(texts)
