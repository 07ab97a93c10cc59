"""Pipeline that turns raw documents into a tokenized training corpus.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
but the last are filters that preserve the input columns, regardless of their names. Texts are
never truncated, null text is treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.llm.decontamination import drop_contaminated
from viewlytics.llm.exact_copies import drop_exact_duplicates
from viewlytics.llm.language import filter_by_language
from viewlytics.llm.queries import learn_languages, tokenize_documents
from viewlytics.llm.simhash import drop_near_duplicates
from viewlytics.scratch import discard_scratch, create_scratch_dir
from viewlytics.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below 0.5 for every trained language.

    This also drops null and empty texts. Rows with a null ``lang`` are scored but excluded from
    training. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, learn_languages(docs), min_score=0.5)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id per group.

    Identical rows are deduplicated too. Null and empty texts form one group. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per connected component of similar SimHash fingerprints.

    Identical rows are deduplicated too. Texts with no words share fingerprint 0. Null ids sort
    last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words.

    Null and empty texts count as clean and are kept. Duplicate rows are either all kept or all
    dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=13, min_hit_share=0.05)


def sentencepiece_round_trip(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize the documents, returning one row per input row.

    The output columns are ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.
    Null or empty text yields no token ids, and both digests equal that of the empty string.
    """
    return tokenize_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_round_trip", sentencepiece_round_trip),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the filtered, tokenized corpus.

    Each filter stage's output is written as Parquet to the session's shared checkpoint directory
    and read back, so executor loss recomputes at most part of one stage. Each checkpoint is
    deleted once the next one has been written.
    """
    *filter_stages, (_, tokenize) = STAGES
    scratch_dir = create_scratch_dir(spark, "corpus")
    previous_name = None
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(docs.schema).parquet(f"{scratch_dir}/{name}")
        if previous_name is not None:
            discard_scratch(spark, f"{scratch_dir}/{previous_name}")
        previous_name = name
    return tokenize(spark, docs, sf_dir)
