"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.helpers import CONFLICTING_COLUMNS, column, random_words, records
from viewlytics.llm.piece_files import load_piece_model
from viewlytics.llm.queries import PIECE_MODEL
from viewlytics.scratch import materialize

QUESTION = " ".join(random_words(20, 99))


def write_tables(data_dir, rows):
    ids, texts, languages = zip(*rows) if rows else ((), (), ())
    string_data = {"text": texts, "lang": languages} | dict.fromkeys(
        CONFLICTING_COLUMNS, ["mine"] * len(rows)
    )
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_data.items()
    }
    docs = pa.table({"doc_id": pa.array(ids, pa.int64()), **columns})
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    long_text, short_text, null_id_text = (
        " ".join(random_words(count, count)) for count in (200_000, 50, 60)
    )
    rows = [
        *[
            (1, long_text, "aa"),
            (2, short_text, None),
            (2, short_text, None),
            (None, null_id_text, "aa"),
        ],
        *[
            (3, None, "aa"),
            (4, "", None),
            (5, "1 2 3", None),
            (6, "zyx wvu tsr " * 9, None),
        ],
        (7, short_text.replace(" ", "\n"), "aa"),
        (8, long_text + " abba", "aa"),
        (9, f"{QUESTION} {' '.join(random_words(100, 7))}", "aa"),
    ]
    data_dir = write_tables(tmp_path, rows)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(column(docs, "doc_id"))
    assert ids_by_stage == [
        [1, 2, 2, 7, 8, 9, None],
        [1, 2, 8, 9, None],
        [1, 2, 9, None],
        [1, 2, None],
    ]

    token_ids = pa.array(
        column(corpus_pipeline.run(spark, data_dir), "ids"), pa.list_(pa.int32())
    )
    assert load_piece_model(PIECE_MODEL).decode(token_ids).to_pylist() == [
        long_text,
        short_text,
        null_id_text,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_input_returns_empty_result(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert records(result) == []
