"""Packing: every token once, full sequences, an even mixture, and the tokenizer's own ids."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from voltframe.llm import packing

SCHEMA = "doc_id long, source string, text string, row int, ids string"
ODD = ["", None, " ", "It's 2029! <|endoftext|> ok", "a<|EndOfText|>. b", "Ünïcode ΟΔΟΣ İstanbul x", "a\x1cb …“.” don't", "word " * 30_000, "“. a“. 5. a5.. ... x'. x'?! ,b. é. ß?", "e\u0301. \u0301. x\u0301,"]


def original_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def packed(spark, rows) -> pd.DataFrame:
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return packing.pack_tokens(packing.token_table(docs, packing.read_tokenizer())).toPandas()


def test_pieces_give_back_each_document_and_fill_sequences(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 3}", ODD[i] if i < len(ODD) else f"Text number {i}, of many. " * (i % 50)) for i in range(400)]
    pieces = packed(spark, rows)
    for doc_id, part in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([packing.id_array(i, n) for i, n in zip(part["ids"], part["length"])])
        assert ids.tolist() == original_ids(rows[doc_id][2])
        assert part["start"].tolist() == (part["length"].cumsum() - part["length"]).tolist()
        assert (part["doc_tokens"] == len(ids)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    place = ordered["sequence_id"] * packing.LENGTH + ordered["offset"]
    assert place.tolist() == (ordered["length"].cumsum() - ordered["length"]).tolist()


def test_every_sequence_holds_the_mixture(spark):
    # One source has half of all words, another few; long and short documents alternate.
    rows = [(i, "big" if i % 2 else f"s{i % 8}", "word " * (900 if i % 5 else 10)) for i in range(1_200)]
    pieces = packed(spark, rows)
    tokens = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum").fillna(0)
    share = tokens.sum() / tokens.to_numpy().sum()
    # A source is never further from its target than the grains of all sources.
    assert (abs(tokens[:-1] - share * packing.LENGTH) <= packing.GRAIN * len(share)).all(axis=None)


def test_stretches_follow_each_other_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 10_000)
    monkeypatch.setattr(packing, "CHUNK", 1_000)
    pieces = packed(spark, [(i, f"s{i}" if i > 500 else "s", "word " * (i % 300)) for i in range(1_000)])
    tokens = pieces.groupby("sequence_id")["length"].sum()
    assert (tokens.sort_index()[:-1] == packing.LENGTH).all()
    assert len(tokens) == -(-tokens.sum() // packing.LENGTH)
    # Sources with a single document are spread over the sequences.
    small = pieces[pieces["source"] != "s"]["sequence_id"]
    assert small.nunique() > len(tokens) / 2


def test_repeated_rows_missing_ids_and_no_rows(spark):
    pieces = packed(spark, [(1, "a", "same"), (1, "a", "same"), (None, None, None)])
    assert sorted(pieces["length"]) == [1, 2, 2]
    assert pieces["doc_id"].isna().sum() == 1
    assert packed(spark, []).empty


def test_sequences_are_padded_unless_a_power_of_two(spark):
    def sequences(words: int) -> pd.DataFrame:
        docs = spark.createDataFrame([(1, "a", "word " * words, 1, "x")], SCHEMA)
        tokens = packing.pack_tokens(packing.token_table(docs, packing.read_tokenizer()))
        return packing.padded_sequences(tokens).toPandas().sort_values("sequence_id")

    assert [len(t) for t in sequences(3_000)["token_ids"]] == [2_048, 2_048]
    assert [len(t) for t in sequences(2_048 + 1_023)["token_ids"]] == [2_048, 1_024]


def test_tokenizers_that_keep_case_encode_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = packing.WordEncoder(packing.read_tokenizer(path))
    text = "Two  Words\nhere"
    assert np.frombuffer(encoder.encode([text.encode()])[0], encoder.kind).tolist() == Tokenizer.from_file(path).encode(text).ids
