"""A toxicity classifier regularised with counterfactual logit pairing.

The model is a logistic regression on binary word and word-stem features. Abusive texts often
mention identity groups, so a naive model learns to treat any such mention as toxic. To reduce this
bias, each labelled sentence with an identity term is paired with copies that substitute other
terms, and the squared difference between their logits is penalised (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, log, xxhash64

from viewlytics.functions.text import named
from viewlytics.llm.arrays import HashIndex, mix64, run_bounds
from viewlytics.llm.batches import (
    list_array,
    map_batches,
    map_texts,
    slice_texts,
    sanitize_text,
)
from viewlytics.llm.descent import minimize
from viewlytics.llm.words import LETTERS_AND_DIGITS, Words
from viewlytics.scratch import materialize, observe_metrics

# Groups of interchangeable identity terms. The first term in each group is neutral.
IDENTITY_TERMS = (
    (
        "local",
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "people",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "local",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "trans",
        "queer",
        "heterosexual",
    ),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    ("local", "american", "mexican", "chinese", "indian", "turkish", "european"),
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("local", "female", "male", "disabled", "deaf", "blind", "autistic", "elderly"),
)
STEM_BYTES = range(3, 13)
# Log-likelihood ratio at which a feature is equally likely to be a toxicity signal or noise.
EVIDENCE_THRESHOLD = 8.0
# Maximum prior variance of a feature's weight, approached as its evidence grows.
WEIGHT_VARIANCE = 100.0
TRAINING_STEPS = 250
# The low bits of a feature hash are cleared so that a row index can be packed into them.
_ROW_MASK = np.uint64(2**20 - 1)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model over hashed text features."""

    features: HashIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, feature_ids = _match_known_features(self.features, texts)
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(rows, self.weights[feature_ids], len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness_weight: float = 1.0,
    max_examples: int = 50_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as 1 (toxic) or 0 (non-toxic).

    Training uses at most ``max_examples`` labelled texts, sampled by id hash, and at most that many
    of the most frequent counterfactual pairs. Spark counts the features and selects the
    ``max_features`` most strongly associated with toxicity; the weights are then fitted on the
    resulting sparse vectors. ``fairness_weight`` scales the counterfactual penalty; 0 disables it.

    Rows with a null id or label are skipped. An id with conflicting labels is treated as toxic, and
    duplicate rows count once. If either class is missing, every text is scored with the smoothed
    toxic rate, which is 0.5 when there are no labels.
    """
    examples, totals = _sample_training_examples(
        docs, labels, id_column, text_column, label_column, max_examples
    )
    base_rate = (totals["toxic"] + 0.5) / (totals["texts"] + 1)
    bias = float(np.log(base_rate / (1 - base_rate)))
    if totals["toxic"] in (0, totals["texts"]):
        return ToxicityModel(HashIndex(np.empty(0, np.uint64)), np.empty(0), bias)

    selected = _select_features(examples, base_rate, max_features).toArrow()
    hashes = selected["feature"].to_numpy().view(np.uint64)
    features = HashIndex(hashes)
    evidence = selected["evidence"].to_numpy()[np.argsort(hashes)]
    prior_stds = np.sqrt(WEIGHT_VARIANCE * _sigmoid(evidence - EVIDENCE_THRESHOLD))

    def vectorize(texts: pa.Array) -> pa.ListArray:
        rows, feature_ids = _match_known_features(features, texts)
        return list_array(feature_ids.astype(np.int32), rows, len(texts))

    training_rows = (
        examples.groupBy(
            "toxic", map_texts(vectorize, "array<int>", "text").alias("features")
        )
        .count()
        .toArrow()
    )
    pairs = (
        _build_counterfactuals(examples, features, identity_terms)
        .groupBy("lost", "gained")
        .count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(max_examples)
        .toArrow()
    )
    return ToxicityModel(
        features, *_fit(training_rows, pairs, prior_stds, bias, fairness_weight)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    *,
    threshold: float = 0.3,
) -> DataFrame:
    """Add a per-document ``score`` in [0, 1] and ``predicted``, 1 when ``score >= threshold``.

    A null or empty text scores the same as a text with no known features. Each word counts once,
    regardless of its position or the text's length. Duplicate rows get the same score.
    """
    scored = docs.withColumn("score", map_texts(model.scores, "double", text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def swap_identity_terms(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[list[str]]:
    """For each identity term in a sentence, yield the sentence and its counterfactual variants."""
    for sentence in _SENTENCE_END.split(text.lower()):
        words = set(re.findall(r"\w+", sentence))
        for group in identity_terms:
            for term in sorted(words.intersection(group[1:])):
                parts = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield [
                    sentence,
                    *(other.join(parts) for other in group if other != term),
                ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for whole words, then for stems of each length."""
    words = Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    yield rows, words.hashes & ~_ROW_MASK
    offsets = words.offsets[:-1]
    lengths = words.lengths
    stems = np.zeros(len(words), np.uint64)
    for size in range(1, STEM_BYTES.stop):
        eligible = np.flatnonzero(lengths >= size)
        rows = rows[eligible]
        offsets = offsets[eligible]
        lengths = lengths[eligible]
        stems = mix64(~stems[eligible] + words.text[offsets + (size - 1)])
        if size in STEM_BYTES:
            yield rows, stems & ~_ROW_MASK


def _match_known_features(
    features: HashIndex, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of each distinct feature match, sorted by row."""
    matches = []
    for rows, hashes in _extract_features(texts):
        positions, feature_ids = features.find(hashes)
        matches.append(rows[positions] << 32 | feature_ids)
    pairs = np.unique(np.concatenate(matches))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    limit: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``text`` and ``toxic`` for up to ``limit`` ids, plus the total and toxic counts."""
    sampled_labels = (
        labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max(col("label") > 0).alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    texts = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text"))
    )
    examples, totals = observe_metrics(
        examples.toDF("id", "toxic", "text").select(
            sanitize_text("text").alias("text"), "toxic"
        ),
        texts=count("*"),
        toxic=count_if("toxic"),
    )
    return materialize(examples), totals.get


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], 2**21):
            texts, toxic = batch["text"][chunk], batch["toxic"][chunk].to_numpy(
                zero_copy_only=False
            )
            pairs = [
                hashes | rows.astype(np.uint64)
                for rows, hashes in _extract_features(texts)
            ]
            pairs = np.sort(np.concatenate(pairs))
            pairs = pairs[run_bounds(pairs)[:-1]]
            features = pairs & ~_ROW_MASK
            bounds = run_bounds(features)
            yield pa.record_batch(
                {
                    "feature": features[bounds[:-1]].view(np.int64),
                    "texts": np.diff(bounds),
                    "toxic": np.add.reduceat(
                        toxic[pairs & _ROW_MASK], bounds[:-1], dtype=np.int64
                    ),
                }
            )


def _select_features(examples: DataFrame, base_rate: float, limit: int) -> DataFrame:
    """Select the top features overrepresented in toxic texts, ranked by log-likelihood ratio."""
    text_count = F.sum("texts")
    toxic_count = F.sum("toxic")
    rate = (toxic_count + base_rate) / (text_count + 1)
    toxic_lift = rate / base_rate
    clean_lift = (1 - rate) / (1 - base_rate)
    evidence = toxic_count * log(toxic_lift) + (text_count - toxic_count) * log(
        clean_lift
    )
    odds_ratio = toxic_lift / clean_lift
    return (
        map_batches(examples, _count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(evidence.alias("evidence"), odds_ratio.alias("odds_ratio"))
        .filter((col("evidence") >= EVIDENCE_THRESHOLD / 3) & (col("odds_ratio") >= 3))
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )


def _build_counterfactuals(
    examples: DataFrame, features: HashIndex, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the feature ids ``lost`` and ``gained`` by each identity term swap in a sentence."""
    terms = "|".join(re.escape(term) for group in identity_terms for term in group[1:])
    term_pattern = rf"(?i)(?:^|\PL)(?:{terms})(?:$|\PL)"
    schema = pa.schema(dict.fromkeys(("lost", "gained"), pa.list_(pa.int32())))

    def diff_features(variants: list[str]) -> pa.RecordBatch:
        rows, feature_ids = _match_known_features(features, pa.array(variants))
        original, *swapped = (feature_ids[rows == row] for row in range(len(variants)))
        lost = [np.setdiff1d(original, variant).tolist() for variant in swapped]
        gained = [np.setdiff1d(variant, original).tolist() for variant in swapped]
        return pa.record_batch([lost, gained], schema=schema)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].filter(
                pc.match_substring_regex(batch["text"], term_pattern)
            ):
                yield from map(
                    diff_features, swap_identity_terms(text.as_py(), identity_terms)
                )

    return map_batches(examples, generate_pairs, "lost array<int>, gained array<int>")


class _SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format, built from per-row feature id lists."""

    def __init__(self, feature_lists: pa.ChunkedArray, width: int):
        self.rows = pc.list_parent_indices(feature_lists).to_numpy()
        self.columns = pc.list_flatten(feature_lists).to_numpy().astype(np.intp)
        self.shape = len(feature_lists), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _fit(
    training_rows: pa.Table,
    pairs: pa.Table,
    prior_stds: np.ndarray,
    bias: float,
    fairness_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias. Weights are non-negative so benign words cannot offset toxic ones."""
    feature_matrix = _SparseBinaryMatrix(training_rows["features"], len(prior_stds))
    lost, gained = (
        _SparseBinaryMatrix(pairs[name], len(prior_stds)) for name in ("lost", "gained")
    )
    labels = training_rows["toxic"].to_numpy()
    text_counts = training_rows["count"].to_numpy()
    pair_weights = 2 * fairness_weight * pairs["count"].to_numpy()

    # params holds each weight divided by its prior standard deviation, followed by the bias.
    def gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:-1] * prior_stds
        errors = text_counts * (
            _sigmoid(params[-1] + feature_matrix.times(weights)) - labels
        )
        logit_diffs = pair_weights * (lost.times(weights) - gained.times(weights))
        fairness_grad = lost.transposed_times(logit_diffs) - gained.transposed_times(
            logit_diffs
        )
        weight_grad = (
            feature_matrix.transposed_times(errors) + fairness_grad
        ) * prior_stds + params[:-1]
        return np.append(weight_grad, errors.sum())

    lower_bounds = np.append(np.zeros(len(prior_stds)), -np.inf)
    initial_params = np.append(np.zeros(len(prior_stds)), bias)
    params = minimize(
        gradient, initial_params, TRAINING_STEPS, first_step=0.1, floor=lower_bounds
    )
    return params[:-1] * prior_stds, float(params[-1])
