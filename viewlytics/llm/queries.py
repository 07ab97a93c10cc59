"""Predefined corpus reports. Each takes a SparkSession and data directory and returns a DataFrame.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Reports expressible in SQL
have a DuckDB reference query named ``<QUERY>_SQL``, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from viewlytics.llm.decontamination import find_contamination
from viewlytics.llm.exact_copies import mark_exact_duplicates, normalize_whitespace
from viewlytics.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from viewlytics.llm.licenses import scan_licenses
from viewlytics.llm.page_templates import extract_main_text
from viewlytics.llm.passages import remove_repeated_passages
from viewlytics.llm.personal_data import find_personal_data, train_tagger
from viewlytics.llm.personal_data_examples import generate_seed_examples
from viewlytics.llm.personal_data_patterns import PATTERN_KINDS
from viewlytics.llm.piece_files import load_piece_model
from viewlytics.llm.pieces import round_trip
from viewlytics.llm.simhash import find_near_duplicates
from viewlytics.llm.toxicity import score_toxicity, train_toxicity_model
from viewlytics.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def list_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined values."""
    return sha2(concat_ws(",", values.cast("array<string>")), 256)


def learn_languages(docs_df: DataFrame) -> LanguageFilters:
    """Train language filters on four of five folds, holding out the other for testing."""
    return train_language_filters(docs_df.filter(~in_fold(0, 5)))


def tokenize_documents(docs_df: DataFrame) -> DataFrame:
    """Return each document's token ids, token count and checksums for downstream validation."""
    return round_trip(docs_df, load_piece_model(PIECE_MODEL)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        list_sha256(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with regex match counts by kind."""
    docs_df = read_table(spark, data_dir, "documents")
    tagged_df = find_personal_data(docs_df, train_tagger(generate_seed_examples(spark)))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return tagged_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        list_sha256(format_spans(pattern_spans)).alias("base_sha256"),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` flags documents excluded from training."""
    docs_df = read_table(spark, data_dir, "documents")
    return identify_language(docs_df, learn_languages(docs_df)).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, match locations and most restrictive category."""
    docs_df = read_table(spark, data_dir, "documents")
    return scan_licenses(docs_df).select("doc_id", "licenses", "strictest", "matches")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's n-gram overlap with benchmark items and flag contamination."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs_df, benchmark_df, window_words=13, min_hit_share=0.05
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        list_sha256(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest(list_transform(range(1, greatest(len(words) - 12, 1) + 1),
            lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM items WHERE len(words) > 0),
doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead,
        unnest((SELECT list(DISTINCT width) FROM windows)) AS width
    FROM doc_words),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.width)) AS hit
    FROM phrases JOIN windows ON array_to_string(ahead[1:phrases.width], ' ') = phrase),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits >= len(words), false) AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity; ``held_out`` flags labels excluded from training."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter(~in_fold(2, 4)))
    return score_toxicity(docs_df, model, threshold=0.3).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and map each to its group's canonical id."""
    docs_df = read_table(spark, data_dir, "documents")
    hashed_df = docs_df.withColumn(
        "text_sha256", sha2(normalize_whitespace("text"), 256)
    )
    return mark_exact_duplicates(hashed_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in an earlier document and report the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_repeated_words", "n_removed_words", "removed_spans", "text"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its transitive near-duplicate cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    clustered_df = find_near_duplicates(docs_df, shingle_words=4, max_distance=4)
    return clustered_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
