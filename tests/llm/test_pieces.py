import os
import struct
from hashlib import sha256
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm import pieces, queries
from starmart.llm.agendas import MergeTable
from starmart.llm.pieces import DEFAULT_MODEL, PieceTokenizer, decode_ids, encode_texts
from tests.llm.corpora import edge_case_rows
from tests.support import assert_same_rows, get_query_plan

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r\r",
    "\t",
    "the",
    "aaaa",
    "<s>",
    "<0x41>",
    "é",
    "𠮷",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))
IDS = st.lists(st.one_of(st.integers(0, 270), st.integers(0, 31999), st.just(28705)))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4), st.booleans())
def test_encoding_matches_sentencepiece(tokenizer, library, texts, add_ends):
    expected = [
        library.encode(text, add_bos=add_ends, add_eos=add_ends) for text in texts
    ]
    assert tokenizer.encode(texts, add_ends).to_pylist() == expected


@settings(deadline=None, max_examples=400)
@given(st.lists(IDS, max_size=4))
def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer, library, sequences):
    decoded = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) if ids else "" for ids in sequences]


def test_handles_very_long_word_and_full_cache(tokenizer, library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 0)
    for text in ("international" * 10_000, "a b a", "a b"):
        assert tokenizer.encode([text], add_ends=False).to_pylist() == [
            library.encode(text)
        ]


def test_raises_on_mismatch_with_sentencepiece(tokenizer):
    with mock.patch.object(tokenizer, "merge", list), pytest.raises(
        ValueError, match="merge-type"
    ):
        tokenizer.encode(["unremembered" * 5])
    bad_merge_patch = mock.patch.object(MergeTable, "merge", return_value=[[5]])
    with bad_merge_patch, pytest.raises(ValueError, match="merge-type"):
        tokenizer.encode(["unremembered"])


def test_edge_case_rows_round_trip(odd_docs, tokenizer):
    encoded_df = encode_texts(odd_docs, tokenizer)
    assert "Exchange" not in get_query_plan(encoded_df)
    rows = decode_ids(encoded_df, tokenizer).collect()
    assert [row.text for row in rows] == [row[1] or "" for row in edge_case_rows()]
    assert all(row.lossless and row.n_tokens == len(row.ids) >= 2 for row in rows)


def test_handles_null_ids_and_empty_input(spark, no_docs, tokenizer):
    sequences_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [row.text for row in decode_ids(sequences_df, tokenizer).collect()] == [
        "",
        "",
    ]
    assert encode_texts(no_docs, tokenizer).collect() == []


def test_query_matches_sentencepiece(spark, medium_data, duck, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (n, *compute_digests(text))
        for n, text in duck("SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(queries.token_digests(spark, medium_data), expected)
