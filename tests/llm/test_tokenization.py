import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from haulsheet.llm import queries
from haulsheet.llm.tokenization import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_model,
)
from haulsheet.llm.transducer import Transducer
from tests.llm.support import EDGE_CASE_ROWS, collect_by_doc_id, documents
from tests.support import data_dir, get_executed_plan, read_rows

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
)
MODEL = load_model()
ENCODE = MODEL.encoder()

TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=4),
    st.integers(259, 31_999).map(
        lambda token_id: REFERENCE_TOKENIZER.id_to_piece(token_id).replace("▁", " ")
    ),
    st.builds(
        lambda char, count: char * count,
        st.sampled_from(" -=*.a▁\n\r"),
        st.integers(1, 40),
    ),
)


def field(field_number: int, payload: bytes) -> bytes:
    assert len(payload) < 128
    return bytes([8 * field_number + 2, len(payload)]) + payload


def build_unigram_model(normalizer_proto: bytes = b"", extra_kind: int = 3) -> bytes:
    """Build a small serialized unigram model with arbitrary piece scores and no byte fallback."""
    rng = random.Random(1)
    pieces = [("<unk>", 2), ("<s>", extra_kind)]
    pieces += [
        (piece, 1) for piece in "▁ a b c f i 1 ▁a ▁ab ab bc abc ca fi cab b▁c".split()
    ]
    entries = (
        field(1, piece.encode())
        + struct.pack("<BfBB", 21, -rng.uniform(1, 6), 24, piece_type)
        for piece, piece_type in pieces
    )
    return b"".join(field(1, entry) for entry in entries) + normalizer_proto


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_FRAGMENTS, max_size=8).map("".join))
def test_shortest_path_encoding_matches_sentencepiece(text):
    assert [token_ids.tolist() for token_ids in ENCODE([text, text])] == [
        REFERENCE_TOKENIZER.encode(text)
    ] * 2


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.one_of(st.integers(0, 262), st.sampled_from([1, 35, 28705]))))
def test_decoding_matches_sentencepiece(token_ids):
    assert MODEL.decode(np.array(token_ids, int)) == REFERENCE_TOKENIZER.decode(
        token_ids
    )


def test_unigram_model_with_normalizer_matches_sentencepiece():
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_proto = build_unigram_model(normalizer.serialized_model_proto())
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    encode = Transducer(model_proto).encoder()
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices("aabbcc  \tﬁ①ａxé́​", k=rng.randrange(14)))
        assert encode([text])[0].tolist() == reference_tokenizer.encode(text), text


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        Transducer(build_unigram_model(extra_kind=4))


def test_sample_documents_match_sentencepiece_without_shuffle(spark):
    dataset_dir = data_dir("sf0.01")
    result_df = queries.sentencepiece_tokens(spark, dataset_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    token_ids = {
        row["doc_id"]: REFERENCE_TOKENIZER.encode(row["text"])
        for row in read_rows(dataset_dir, "documents")
    }
    assert sorted(result_df.collect()) == [
        (doc_id, token_ids[doc_id], len(token_ids[doc_id]), True)
        for doc_id in sorted(token_ids)
    ]


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS, clashing=True), MODEL
    )
    decoded_rows = decode_documents(encoded_df.filter("round_trip"), MODEL).collect()
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_lossy_encoding_invalid_token_ids_and_empty_input(spark):
    assert collect_by_doc_id(
        encode_documents(documents(spark, ["a▁b"]), MODEL), "round_trip"
    ) == {0: False}
    rows = [(0, None), (1, []), (2, [None, 10**6, -5])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(decode_documents(tokens_df, MODEL), "text") == {
        0: "",
        1: "",
        2: " ⁇ " * 3,
    }
    assert decode_documents(
        encode_documents(documents(spark, []), MODEL), MODEL
    ).isEmpty()
