"""PII detection using a conditional random field (CRF) over word shape features.

Emails, IP addresses, card numbers and international phone numbers are matched by regex and
validated. The tagger adds entities that depend on word shape and context: names, street addresses,
secrets, local phone numbers, spelled-out emails, and any other type in its training data.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when, xxhash64

from viewlytics.functions.text import named
from viewlytics.llm.arrays import run_bounds
from viewlytics.llm.batches import map_texts, sanitize_text
from viewlytics.llm.crf import OUTSIDE_LABEL, LinearChainCRF, train_crf
from viewlytics.llm.personal_data_patterns import PREFILTER_PATTERN, find_pattern_spans
from viewlytics.llm.rows import unique_column_name
from viewlytics.llm.word_shapes import Tokens

_SPANS_TYPE = "array<struct<kind:string, start:long, end:long, learned:boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF tagger. Label ``n + 1`` maps to ``kinds[n]``."""

    kinds: tuple[str, ...]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's regex spans, followed by the CRF spans that do not overlap them."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            spans_by_row[row] = [
                (*span, False) for span in find_pattern_spans(texts[row].as_py())
            ]
        crf_spans_by_row = defaultdict(list)
        for row, label, start, end in self._tagged(Tokens(texts)):
            crf_spans_by_row[row].append((self.kinds[label - 1], start, end))

        for row, spans in crf_spans_by_row.items():
            text = texts[row].as_py()
            pattern_mask = np.zeros(len(text), bool)
            for _, start, end, _ in spans_by_row[row]:
                pattern_mask[start:end] = True
            for kind, start, end in sorted(spans):
                start -= text[start - 1 : start] == "(" and ")" in text[start:end]
                if not pattern_mask[start:end].any():
                    spans_by_row[row].append((kind, start, end, True))
        return pa.array(spans_by_row, pa.list_(_SPAN_ARROW_TYPE))

    def labels(self, tokens: Tokens) -> np.ndarray:
        """Return each text's most likely labels, running Viterbi only on ambiguous segments."""
        representative_indices, context_ids = tokens.contexts()
        emissions = self.model.emissions(tokens.features(representative_indices))
        ambiguous = np.flatnonzero(~self.model.surely_outside(emissions)[context_ids])
        segment_bounds = run_bounds(
            ambiguous - np.arange(len(ambiguous)) + tokens.rows[ambiguous]
        )
        labels = np.full(len(tokens), OUTSIDE_LABEL)
        labels[ambiguous] = self.model.viterbi(
            emissions[context_ids[ambiguous]], segment_bounds
        )
        return labels

    def _tagged(self, tokens: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, label, start, end) for each run of tokens with the same entity label."""
        labels = self.labels(tokens)
        bounds = run_bounds(tokens.rows * (len(self.kinds) + 1) + labels)
        is_entity = labels[bounds[:-1]] != OUTSIDE_LABEL
        first = bounds[:-1][is_entity]
        last = bounds[1:][is_entity] - 1
        columns = (
            tokens.rows[first],
            labels[first],
            tokens.starts[first],
            tokens.ends[last],
        )
        return zip(*(column.tolist() for column in columns))


def train_tagger(
    examples_df: DataFrame, *, max_examples: int = 5_000
) -> PersonalDataTagger:
    """Train a tagger on sentences with ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points. At most ``max_examples`` rows are sampled by text hash. Null spans
    and spans with a null field are ignored. Where spans overlap, the later one takes precedence.
    Training on a table with no spans produces a CRF that predicts no entities.
    """
    sanitized_df = examples_df.select(sanitize_text("text").alias("text"), "spans")
    table = (
        sanitized_df.orderBy(xxhash64("text"), "text", "spans")
        .limit(max_examples)
        .toArrow()
    )
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(table["spans"].to_pylist())
        for span in row_spans or []
        if span and None not in span.values()
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    tokens = Tokens(table["text"].combine_chunks())
    token_offsets = np.searchsorted(tokens.rows, np.arange(len(table) + 1))
    labels = np.full(len(tokens), OUTSIDE_LABEL)
    for row, kind, start, end in spans:
        row_slice = slice(token_offsets[row], token_offsets[row + 1])
        labels[row_slice][
            (tokens.starts[row_slice] < end) & (tokens.ends[row_slice] > start)
        ] = (kinds.index(kind) + 1)
    features = tokens.features(np.arange(len(tokens)))
    model = train_crf(features, labels, run_bounds(tokens.rows), len(kinds) + 1)
    return PersonalDataTagger(tuple(kinds), model)


def find_personal_data(
    docs_df: DataFrame, tagger: PersonalDataTagger, text_column: str = "text"
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``learned`` flag of every PII match.

    Offsets are in code points over the full text, with an exclusive end. Regex spans come first
    and are always retained. CRF spans follow, sorted by kind and start and flagged as ``learned``.
    Ties between label sequences favor the one with no entity. Null and empty texts have no spans,
    and duplicate rows get identical spans.
    """
    return docs_df.withColumn(
        "spans", map_texts(tagger.spans, _SPANS_TYPE, text_column)
    )


def redact_personal_data(
    docs_df: DataFrame, tagger: PersonalDataTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Texts without spans, including
    null and empty texts, are unchanged.
    """
    spans_column = unique_column_name(docs_df, "_spans")
    text = named(text_column)
    tagged_df = docs_df.withColumn(
        spans_column, map_texts(tagger.spans, _SPANS_TYPE, text_column)
    )
    has_spans = size(spans_column) > 0
    masked = map_texts(_mask_spans, "string", when(has_spans, text), col(spans_column))
    return tagged_df.withColumn(
        text_column, when(has_spans, masked).otherwise(text)
    ).drop(spans_column)


def _mask_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        results.append("".join(parts) + text[cursor:])
    return pa.array(results, pa.string())
