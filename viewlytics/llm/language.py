"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its byte 4-grams. The filters share hash functions and use one
bit per language in each slot, so a few lookups test all languages at once. The prediction is the
language that matches the most n-grams in a text, after correcting for expected false positives.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftright,
)

from viewlytics.functions.text import named
from viewlytics.llm.arrays import sliding_uints, lengths_to_offsets
from viewlytics.llm.batches import (
    map_batches,
    map_texts,
    struct_array,
    slice_texts,
    sanitize_text,
)
from viewlytics.llm.rows import with_struct_fields
from viewlytics.llm.words import LETTERS_AND_DIGITS, SPACE, Words
from viewlytics.scratch import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_LETTER_PATTERN = r"\p{L}"
# One odd multiplier per hash function. Each is below 2**31 so products fit in a Spark long.
_HASH_MULTIPLIERS = (0x61C88647, 0x27D4EB2F, 0x165667B1)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. Language ``n`` uses bit ``n % 8`` of the ``planes[n // 8]`` slots."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        best_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams, counts = _extract_ngrams(texts)
            sample_sizes = np.maximum(counts, 1)[:, None]
            fp_rates = self.false_positive_rates
            specificity = np.maximum(1 - fp_rates, 1e-9)
            corrected_rates = (
                self._hits(ngrams, counts) / sample_sizes - fp_rates
            ) / specificity
            # Subtract one standard error, since more saturated filters give noisier estimates.
            best_indices = (
                (corrected_rates - np.sqrt(fp_rates / specificity / sample_sizes))
                .clip(0)
                .argmax(axis=1)
            )
            scores = corrected_rates[np.arange(len(texts)), best_indices].clip(0, 1)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(has_letter, best_indices, len(self.languages))
        )
        return struct_array(lang_pred=predictions, score=scores * has_letter)

    def _hits(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Count the n-grams in each text that match each language's filter."""
        shift = 33 - self.planes.shape[1].bit_length()
        slots = [
            ((ngrams * multiplier) >> shift).astype(np.intp)
            for multiplier in _HASH_MULTIPLIERS
        ]
        nonempty_rows = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[nonempty_rows]
        hits = np.zeros((len(counts), len(self.languages)))
        for plane_index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            for bit in range(min(8, len(self.languages) - 8 * plane_index)):
                is_match = (masks >> bit) & 1
                hits[nonempty_rows, 8 * plane_index + bit] = np.add.reduceat(
                    is_match, starts, dtype=np.int32
                )
        return hits


def train_language_filters(
    training_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    slot_bits: int = 20,
    min_frequency: float = 2e-6,
    min_relative_frequency: float = 0.2,
) -> LanguageFilters:
    """Train the Bloom filters on all rows with a language label and non-empty text.

    An n-gram is added to a language's filter if its frequency in that language is at least
    ``min_frequency`` and at least ``min_relative_frequency`` times its highest frequency in any
    language. The second threshold excludes n-grams from foreign-language quotations. Spark counts
    the n-grams and builds the bitmasks; the result uses ``2 ** slot_bits`` bytes per eight
    languages, regardless of corpus size. With no usable rows, the result contains no languages.
    """
    examples_df = training_df.select(
        named(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    ).filter(col("language").isNotNull())
    counts_df = checkpoint(
        map_batches(
            examples_df, _count_ngrams, "language string, gram long, count long"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    totals = dict(totals_df.orderBy(desc("total"), "language").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")

    planes = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    if totals:
        language_index = (array_position(lit(list(totals)), col("language")) - 1).cast(
            "int"
        )
        frequency = col("count") / get(
            lit([float(n) for n in totals.values()]), language_index
        )
        frequent_ngrams_df = (
            counts_df.select(
                "gram", language_index.alias("number"), frequency.alias("frequency")
            )
            .filter(col("frequency") >= min_frequency)
            .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
            .filter(col("frequency") >= min_relative_frequency * col("highest"))
        )
        bitmasks = _build_bitmasks(frequent_ngrams_df, slot_bits).toArrow()
        planes[bitmasks["plane"].to_numpy(), bitmasks["slot"].to_numpy()] = bitmasks[
            "mask"
        ].to_numpy()
    fill_ratios = np.array(
        [(planes[n // 8] >> n % 8 & 1).mean() for n in range(len(totals))]
    )
    return LanguageFilters(tuple(totals), planes, fill_ratios ** len(_HASH_MULTIPLIERS))


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of n-grams matching that language.

    Null texts and texts with no letters are labeled ``und`` with score 0, as are all texts if the
    filters contain no languages. Ties go to the language with the most training text. Each
    prediction depends only on the row's full text, so duplicate rows get identical results.
    """
    return with_struct_fields(docs, _predict_language(filters, text_column))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    text_column: str = "text",
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows in ``languages`` (default: all trained ones) that score at least ``min_score``.

    Texts with no letters are always dropped. If the filters contain no languages and ``languages``
    is not set, all other rows are kept. The input schema is preserved.
    """
    if not filters.languages and languages is None:
        return docs.filter(sanitize_text(text_column).rlike(_LETTER_PATTERN))
    allowed_languages = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _predict_language(filters, text_column)
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _predict_language(filters: LanguageFilters, text_column: str) -> Column:
    return map_texts(filters.predict, "lang_pred string, score double", text_column)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte 4-grams of the lowercased, space-delimited words and the count per text.

    N-grams containing a digit are excluded, since numbers and codes are not language-specific.
    """
    words = Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    text_offsets = words.offsets[words.first_words]
    ends = text_offsets[1:][np.diff(text_offsets) > 0]
    digit_positions = np.flatnonzero(words.text - ord("0") < 10)
    # The n-gram at index i starts at byte i - 1.
    is_valid = np.ones(len(words.text), bool)
    is_valid[ends - 1] = is_valid[ends - 2] = is_valid[
        digit_positions[:, None] + np.arange(-2, 2)
    ] = False
    ngrams = sliding_uints(np.insert(words.text, 0, SPACE), 4)[: len(words.text)]
    counts = np.diff(
        text_offsets - np.searchsorted(np.flatnonzero(~is_valid), text_offsets)
    )
    return np.ascontiguousarray(ngrams)[is_valid], counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in slice_texts(texts, 2**21):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts[row_slice])[0], return_counts=True
                )
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {
                        "language": languages,
                        "gram": ngrams.astype(np.int64),
                        "count": counts,
                    }
                )


def _build_bitmasks(ngrams_df: DataFrame, slot_bits: int) -> DataFrame:
    """Hash each ``gram`` and aggregate language bits into a ``mask`` per ``plane`` and ``slot``."""
    hashes = [
        (col("gram") * multiplier).bitwiseAND(2**32 - 1)
        for multiplier in _HASH_MULTIPLIERS
    ]
    slots = array(*(shiftright(hash_value, 32 - slot_bits) for hash_value in hashes))
    return (
        ngrams_df.select("number", explode(slots).alias("slot"))
        .groupBy(shiftright("number", 3).alias("plane"), "slot")
        .agg(bit_or(expr("shiftleft(1, number % 8)")).alias("mask"))
    )
