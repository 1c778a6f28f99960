"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is read field by field, and its parts are rebuilt for the faster
library: the normaliser, the white-space marker, the scores (as unigram scores or as
ranked merges) and the byte fallback. Batches are encoded by several threads. A parity
check against the original library guards every model that is used.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from voltframe.llm.frames import pieces
from voltframe.session import read_table

MARKER = "▁"
#: Piece types in model files.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
MODEL_NAME = "piece_bpe_32k.model"
#: Texts that a rebuilt model must encode as the original does before it is used.
PARITY_TEXTS = (
    "",
    " ",
    "Hello world",
    "  two  spaces   and\ttabs\n\nlines ",
    "naïve Übergröße señal œuvre",
    "日本語 и русский 😀👩‍👩‍👧",
    "<s> </s> <unk> <0x41>",
    "1234567890 $%&/() __init__(self) -> None:",
    f"a{MARKER}b {MARKER}",
)


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        length = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at : at + length]
        at += length


@dataclass
class PieceModel:
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                spec = dict(fields(value))
                model.charsmap = spec.get(2, b"")
                model.add_prefix, model.trim_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        return model


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same encoder and decoder on the tokenizers library."""
    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        # Text must not match control pieces, so they get a name with a character that texts lack, nor byte
        # pieces, which need their name for the fallback and so only get a very low score.
        names = {BYTE: lambda p, s: (p, -1000.0), NORMAL: lambda p, s: (p, s), USER_DEFINED: lambda p, s: (p, s)}
        hidden = lambda p, s: (f"\x00{p}", s)
        core = models.Unigram([names.get(k, hidden)(p, s) for p, s, k in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        usable = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        ranked = [
            (-score, ids[piece], piece[:cut], piece[cut:])
            for piece, score in usable.items()
            for cut in range(1, len(piece))
            if piece[:cut] in usable and piece[cut:] in usable
        ]
        core = models.BPE(
            ids,
            [(left, right) for *_, left, right in sorted(ranked)],
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps.append(normalizers.Replace(" ", MARKER))
    if model.add_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    inner = any(a != MARKER and b == MARKER for p, _, kind in model.pieces if kind == NORMAL for a, b in zip(p, p[1:]))
    if not inner:
        # No piece runs on into the next word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"(?<!{MARKER}){MARKER}"), "merged_with_next")
    own = [AddedToken(p, normalized=True) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tail = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *tail]
    )
    return tokenizer


class Codec:
    """Encoder and decoder of one model, which remembers the words it has met.

    If no piece runs on into the next word, a text's ids are those of its words in a
    row. Each distinct word then goes through the tokenizer once, in large batches.
    """

    #: Words remembered by one Python worker; beyond that it starts afresh.
    MOST_WORDS = 150_000
    WORDS_A_BATCH = 512
    #: Words encoded at once, as the library's results take far more memory than the ids.
    NEW_WORDS = 16_384

    def __init__(self, data: bytes) -> None:
        self.model = PieceModel.parse(data)
        self.tokenizer = build_tokenizer(self.model)
        # The same without a normaliser, for words that are normalised already.
        self.plain = Tokenizer.from_str(self.tokenizer.to_str())
        self.plain.normalizer = normalizers.Sequence([])
        self.by_word = self.tokenizer.pre_tokenizer is not None and self.tokenizer.get_vocab_size() == len(self.model.pieces)
        self.opens = np.array([p.startswith(MARKER) for p, _, _ in self.model.pieces])
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.words: dict[str, bytes] = {}
        original = sentencepiece.SentencePieceProcessor(model_proto=data)
        ours = self.encode(list(PARITY_TEXTS))
        for text, a, b in zip(PARITY_TEXTS, ours, original.encode(list(PARITY_TEXTS))):
            if a.tolist() != b:
                raise ValueError(f"the rebuilt model encodes {text!r} differently")

    def normalized(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.trim_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        text = text.replace(" ", MARKER)
        return MARKER + text if text and self.model.add_prefix else text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if not self.by_word:
            return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        parts = [WORD_PARTS.findall(self.normalized(text)) for text in texts]
        if new := {w for words in parts for w in words if w not in self.words}:
            if len(self.words) + len(new) > self.MOST_WORDS:
                self.words.clear()
                new = {w for words in parts for w in words}
            words = list(new)
            for start in range(0, len(words), self.NEW_WORDS):
                self._learn(words[start : start + self.NEW_WORDS])
        known = self.words
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in parts]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w[0] == MARKER and len(w) > 1 and w[1] != MARKER]
        # Texts made of plain words: the pieces that open with a marker show where each word starts.
        texts = ["".join(plain[i : i + self.WORDS_A_BATCH]) for i in range(0, len(plain), self.WORDS_A_BATCH)]
        odd = [w for w in words if w[0] != MARKER or len(w) == 1 or w[1] == MARKER]
        found = self.plain.encode_batch_fast(texts + odd, add_special_tokens=False)
        if texts:
            ids = np.concatenate([np.array(e.ids, np.int32) for e in found[: len(texts)]])
            starts = np.flatnonzero(self.opens[ids])
            data, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
            self.words.update(zip(plain, (data[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        self.words.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(odd, found[len(texts) :]))

    def decode(self, ids: list) -> list[str]:
        """Texts of lists of token ids, as ``encode`` gives them."""
        return self.tokenizer.decode_batch([list(map(int, i)) for i in ids])


#: Words of a normalised text, each with the markers before it.
WORD_PARTS = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")


@lru_cache(2)
def codec(data: bytes) -> Codec:
    """One codec for each model and Python worker."""
    return Codec(data)


def read_model(model_file: str | None = None) -> bytes:
    """Content of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``docs``.

    An empty text has no tokens; a null text has null in both columns.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for batch in pieces(batches):
            known = batch["text"].notna().to_numpy()
            ids = np.full(len(batch), None, dtype=object)
            for i, found in zip(np.flatnonzero(known), own.encode(batch["text"][known].tolist())):
                ids[i] = found
            count = pd.array([None if i is None else len(i) for i in ids], dtype="Int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": count, "token_ids": ids})

    return docs.select("doc_id", "text").mapInPandas(run, f"{id_field(docs)}, n_tokens long, token_ids array<int>")


def decode_tokens(tokens: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, token_ids``; null ids give a null text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for batch in pieces(batches):
            known = batch["token_ids"].notna().to_numpy()
            texts = np.full(len(batch), None, dtype=object)
            texts[known] = own.decode(batch["token_ids"][known].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return tokens.select("doc_id", "token_ids").mapInPandas(run, f"{id_field(tokens)}, text string")


def id_field(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def token_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Token ids of every document under the 32,000-piece model."""
    return encode_texts(read_table(spark, data_root, "documents"), read_model())
