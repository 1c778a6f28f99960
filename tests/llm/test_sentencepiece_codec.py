"""Rebuilt tokenizers against the original library, and exact round trips."""

from __future__ import annotations

import io
import os
import struct

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from voltframe.llm.sentencepiece_codec import Codec, decode_tokens, encode_texts, read_model

ORIGINAL = sentencepiece.SentencePieceProcessor(model_proto=read_model())
OURS = Codec(read_model())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  ▁\nabcde")), max_size=80))
def test_parity_with_the_original(text):
    ids = OURS.encode([text])[0].tolist()
    assert ids == ORIGINAL.encode(text)
    if "▁" not in text:
        assert OURS.decode([ids]) == [text]


def test_documents_match_and_round_trip(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    tokens = encode_texts(docs, read_model())
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in tokens.collect():
        assert row["token_ids"] == ORIGINAL.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(row["token_ids"])
    assert {r["doc_id"]: r["text"] for r in decode_tokens(tokens, read_model()).collect()} == texts


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a  b", "x"), (3, "word " * 40_000, "x"), (3, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = encode_texts(docs, read_model())
    found = [(r["doc_id"], r["n_tokens"]) for r in got.collect()]
    assert (1, None) in found and (2, 0) in found and len(found) == 5
    assert sorted(map(str, (r["text"] for r in decode_tokens(got, read_model()).collect()))) == sorted(str(r[1]) for r in rows)
    assert encode_texts(docs.limit(0), read_model()).count() == 0


def test_unigram_model_is_rebuilt():
    """A small unigram file written here by the original library's own format, to cover the other model kind."""

    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    def part(number, data):
        return varint(number << 3 | 2) + varint(len(data)) + data

    def piece(text, score, kind=1):
        return part(1, part(1, text.encode()) + varint(2 << 3 | 5) + struct.pack("<f", score) + varint(3 << 3) + varint(kind))

    pieces = [piece("<unk>", 0, 2), piece("<s>", 0, 3), piece("</s>", 0, 3)]
    pieces += [piece(f"<0x{i:02X}>", 0, 6) for i in range(256)]
    words = ["▁", "▁he", "▁hel", "lo", "l", "o", "h", "e", "▁w", "or", "ld", "▁world", "w", "r", "d", "a", "b", "s", "n", *"<>/0x41uk"]
    pieces += [piece(w, -1.0 - 0.37 * i) for i, w in enumerate(words)]
    trainer = part(2, varint(3 << 3) + varint(1) + varint(35 << 3) + varint(1))
    normalizer = part(3, part(1, b"identity") + varint(3 << 3) + varint(1) + varint(4 << 3) + varint(0))
    data = io.BytesIO(b"".join(pieces) + trainer + normalizer).getvalue()
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in ("hello world", "held  señor", "", "x"):
        assert Codec(data).encode([text])[0].tolist() == original.encode(text)
