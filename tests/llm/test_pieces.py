"""Test that encoding and decoding match the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import column, corpus, random_words, records
from viewlytics.llm import pieces, queries
from viewlytics.llm.piece_files import load_piece_model

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = load_piece_model(MODEL_FILE)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(max_size=30) | st.text(" ▁ab-=\nthe中😀", max_size=70), min_size=1)
)
def test_encode_matches_sentencepiece(texts):
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@pytest.mark.parametrize(
    "word", ["a" * 4001, " " * 3000 + "x", "".join(random_words(900, 0)), "-" * 513]
)
def test_long_word_fallback_preserves_merge_order(word):
    assert MODEL.encode(pa.array([f"an {word} b"])).to_pylist() == [
        REFERENCE_TOKENIZER.encode(f"an {word} b")
    ]


EDGE_CASE_TOKEN_IDS = [0, 1, 2, 28705, 259, 261, 35, 3 + 0xE4, 3 + 0xB8, 3 + 0xAD]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31999)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(id_lists):
    decoded = MODEL.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<s> is text",
        " ".join(random_words(500_000, 1)),
    ]
    docs_df = corpus(spark, texts, [0, 1, 2, 3, 3, 4, None])
    actual = records(
        pieces.round_trip(docs_df.withColumn("ids", docs_df["doc_id"]), MODEL)
    )
    assert [row["ids"] for row in actual] == REFERENCE_TOKENIZER.encode(
        [text or "" for text in texts]
    )
    assert [row["decoded"] for row in actual] == [text or "" for text in texts]
    assert pieces.round_trip(docs_df.limit(0), MODEL).count() == 0


def test_encode_and_decode_run_separately_and_invalid_ids_decode_to_null(spark):
    encoded_df = pieces.encode_texts(corpus(spark, [None, "Größe 😀"]), MODEL)
    assert column(pieces.decode_ids(encoded_df, MODEL), "decoded") == ["", "Größe 😀"]
    id_lists = [None, [272], [272, None], [-1], [32000]]
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    assert column(pieces.decode_ids(ids_df, MODEL), "decoded") == [
        "",
        "the",
        None,
        None,
        None,
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert pieces.round_trip(docs_df, MODEL).select("decoded").first()[0] == "a�b"


def test_rejects_non_bpe_model(tmp_path):
    # Append a synthetic protobuf field that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        MODEL_FILE.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        load_piece_model("other.model", str(tmp_path))


def test_report_digests_match_sentencepiece(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in zip(
            docs["doc_id"].to_pylist(),
            REFERENCE_TOKENIZER.encode(docs["text"].to_pylist()),
        )
    ]
    actual = records(queries.sentencepiece_round_trip(spark, sample_dir))
    assert [tuple(row.values()) for row in actual] == expected
