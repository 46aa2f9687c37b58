"""Tests comparing tokenization of deduplicated chunks with SentencePiece on full texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, udf

from tallyhouse.llm.corpus import PIECE_MODEL
from tallyhouse.llm.sentence_pieces import SentencePieceModel, decode, encode
from tallyhouse.llm.texts import concat_chunk_ids, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import make_df, collect_tuples


def stored(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(params=[3, 512], ids=["several_hops", "one_hop"])
def fan_out(request, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.chunk_table.MAX_FAN_OUT", request.param)


def test_ids_and_decoded_texts_match_sentencepiece(spark, model, fan_out):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 80_000), *(prose(n, n) for n in range(40))]
        )
    )
    rows += [rows[7]] * 30 + [(None, "no id"), (None, None)]
    encoded_df = encode(
        make_documents_df(spark, rows), model, with_decoded=True, block_bytes=20_000
    )
    actual = collect_tuples(encoded_df.withColumn("text", decode("ids", model)))
    ids = [
        model.processor.encode(text or "", add_bos=True, add_eos=True)
        for _, text in rows
    ]
    texts = model.processor.decode(ids)
    expected = zip((doc_id for doc_id, _ in rows), map(stored, ids), texts, texts)
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@settings(max_examples=200, deadline=None, database=None)
@given(st.text(st.sampled_from("ab  ▁\n\té") | st.characters(codec="utf-8")))
def test_chunked_encoding_matches_full_text_encoding(model, text):
    chunks = model.chunks(["first", text])
    ids, offsets = concat_chunk_ids(
        model.segment(chunks.distinct), chunks.codes, chunks.offsets
    )
    assert ids[offsets[1] :].tolist() == model.processor.encode(text)


def test_each_distinct_chunk_is_segmented_once(spark, fan_out):
    segmented_count = spark.sparkContext.accumulator(0)

    class CountingModel(SentencePieceModel):
        def segment(self, chunks):
            segmented_count.add(len(chunks))
            return super().segment(chunks)

    texts = [prose(n, 200) for n in range(50)]
    encode(
        make_documents_df(spark, enumerate(texts)),
        CountingModel(get_tokenizer_path(PIECE_MODEL)),
    ).collect()
    assert segmented_count.value == len(
        {word for text in texts for word in text.split()}
    )


def test_ids_are_stable_after_shuffle_output_loss_and_row_reordering(spark, model):
    texts = [prose(n, 100) for n in range(60)]
    random_key_udf = udf(lambda: os.urandom(4), "binary").asNondeterministic()
    encoded_df = encode(
        make_documents_df(spark, enumerate(texts)).repartition(4, random_key_udf()),
        model,
        False,
    )
    expected = list(enumerate(map(stored, model.processor.encode(texts))))
    assert sorted(encoded_df.collect()) == expected
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(encoded_df.collect()) == expected


def test_bos_and_eos_tokens_are_optional(spark, model):
    encoded_df = encode(
        make_documents_df(spark, [(1, None), (2, "one")]),
        model,
        add_begin_and_end=False,
    )
    assert sorted(collect_tuples(encoded_df)) == [
        (1, b""),
        (2, stored(model.processor.encode("one"))),
    ]


def test_replaces_invalid_utf8_bytes(spark, model):
    # The text is intentionally invalid UTF-8.
    df = spark.range(1).select(col("id").alias("doc_id"), lit(b"a\xff").cast("string"))
    encoded_df = encode(df.toDF("doc_id", "text"), model)
    assert collect_tuples(encoded_df.select(decode("ids", model))) == [("a�",)]


def test_null_empty_and_control_ids_decode_to_empty_string(spark, model):
    df = make_df(spark, [(None,), (b"",), (stored([1, 2]),)], "ids binary")
    assert collect_tuples(df.select(decode("ids", model))) == [("",)] * 3


def test_empty_input_returns_no_rows(spark, model):
    assert encode(make_documents_df(spark, []), model).collect() == []


def test_rejects_model_with_piece_crossing_word_boundary(tmp_path, model):
    piece = "a▁b".encode()
    serialized_piece = bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    path = tmp_path / "crossing.model"
    path.write_bytes(model.processor.serialized_model_proto() + serialized_piece)
    with pytest.raises(ValueError, match="crosses"):
        SentencePieceModel(str(path))
