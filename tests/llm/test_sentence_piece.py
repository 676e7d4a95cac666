import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from loadbay.llm.sentence_piece import decode, encode, read_model, round_trip
from tests.helpers import assert_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def model(model_path):
    return read_model(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@settings(max_examples=300)
@given(texts=st.lists(st.text() | st.text(" ▁\n\rathe=-*é日"), min_size=1))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300)
@given(
    lists=st.lists(
        st.lists(
            st.integers(0, 31999) | st.sampled_from([0, 1, 35, 229, 153, 132, 28705])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


@pytest.mark.parametrize("length", [500, 511, 512, 513, 40_000])
def test_encodes_words_of_any_length(model, library, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in (" ", "a", "ha", "=-", "etaoinshr", "日本語𝔘")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_round_trips_edge_case_and_long_texts_in_spark(documents, model, library):
    texts = [*plain.EDGE_CASE_TEXTS, plain.generate_prose(1, 200_000), "one"]
    encoded_texts = [library.encode(text or "") for text in texts]
    expected = [
        (doc_id, library.decode(ids) if ids else "", ids)
        for doc_id, ids in enumerate(encoded_texts)
    ]
    assert_rows(round_trip(documents(texts), model), expected)
    assert_rows(
        decode(encode(documents(texts), model), model).select(
            "doc_id", "decoded", "ids"
        ),
        expected,
    )


def test_handles_invalid_ids_column_collisions_and_empty_input(
    frame, documents, model, library
):
    df = frame(
        "ids array<long>, decoded int",
        (None, 1),
        ([None, -1, 2**40, 264], 2),
        ([], None),
        ([], None),
    )
    assert_rows(
        decode(df, model).select("decoded"),
        [("",), (library.decode([0, 0, 0, 264]),), ("",), ("",)],
    )
    assert_rows(
        encode(frame("ids string, text string", ("mine", "a")), model), [("a", [264])]
    )
    assert round_trip(documents([]), model).collect() == []


def test_invalid_utf8_becomes_replacement_characters(spark, model):
    # The input deliberately contains an invalid UTF-8 byte.
    assert (
        round_trip(spark.sql("SELECT string(X'61FF62') AS text"), model).first().text
        == "a\ufffdb"
    )


def test_rejects_non_bpe_model(model_path, tmp_path):
    with open(model_path, "rb") as file:
        model_proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="isn't BPE"):
        read_model(str(tmp_path / "other.model"))
