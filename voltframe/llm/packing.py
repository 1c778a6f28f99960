"""Pack documents into training sequences of one length, each with the same mixture of sources.

Every source is a queue of tokens. Windows of the sequence length are filled by deficit
round-robin: in each window a source earns credit in proportion to its share of the tokens,
sources take turns to spend it in whole grains, and what one could not spend, or took
beyond its credit to fill the window, carries over to the next window.

So that windows can be filled in parallel, each queue is cut into chunks, which are dealt
evenly over stretches of windows; a source too small for every stretch is thereby owed
its tokens in a later one. Stretches follow each other without a gap: only the last
sequence is padded. To mix sources in other proportions than their sizes, repeat or leave
out documents first.
"""

from __future__ import annotations

import json
import math
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltframe.llm.frames import stored
from voltframe.llm.ordering import hash_bucket, total_before
from voltframe.session import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
LENGTH = 2_048
#: Closes every document.
END_ID = 1
#: Fewest tokens that a source takes at once, so that documents are not cut into crumbs.
GRAIN = 64
#: Signs that tokenizers part from a letter or digit before them; an apostrophe may belong to the word.
SIGNS = string.punctuation.replace("'", "").encode()
#: Tokens of a source that go to the same stretch.
CHUNK = 4_096
#: Tokens of one stretch, which one task fills; with empty texts only, these are as many documents.
STRETCH = 1 << 20


def ends_in_letter(word: bytes) -> bool:
    """Whether a letter or digit comes last and stays one when the tokenizer normalises it."""
    last = word[-1:] if word[-1:].isascii() else word.decode("utf-8", "replace")[-1].encode()
    return stays_letter(last)


@lru_cache(10_000)
def stays_letter(char: bytes) -> bool:
    plain = unicodedata.normalize("NFC", char.decode()).lower()
    return len(plain) == 1 and plain.isalnum()


class WordEncoder:
    """Token ids of texts, with the ids of each word remembered.

    This holds for tokenizers that ignore case and white space and mark the end of each
    part of a word, since a text's ids are then those of its words in a row. Others
    encode whole texts.
    """

    #: Words remembered by one Python worker from batch to batch: the first ones met, as frequent words come early.
    MOST_WORDS = 300_000
    WORDS_A_TEXT = 256

    def __init__(self, data: str) -> None:
        self.tokenizer = Tokenizer.from_str(data)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        suffix = json.loads(data)["model"].get("end_of_word_suffix")
        alike = self._plain(["Two  Words\n"]) == self._plain(["two words"])
        self.by_word = bool(suffix) and alike
        if self.by_word:
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, given in UTF-8, as little-endian numbers of type ``kind``."""
        if not self.by_word:
            return self._plain([text.decode("utf-8", "replace") for text in texts])
        lowered = [text.lower() for text in texts]
        # Names of special tokens count only as they are written, so texts with one are encoded whole.
        whole = [i for i, text in enumerate(lowered) if any(name in text for name in self.special)]
        found = [text.split() for text in lowered]
        for i in whole:
            found[i] = []
        new: set[bytes] = set()
        for words in found:
            new.update(filterfalse(self.words.__contains__, words))
        self._learn(new)
        ids = self.words.__getitem__
        result = [b"".join(map(ids, words)) for words in found]
        while len(self.words) > self.MOST_WORDS:
            self.words.popitem()
        for i, data in zip(whole, self._plain([texts[i].decode("utf-8", "replace") for i in whole])):
            result[i] = data
        return result

    def _learn(self, words: set[bytes]) -> None:
        # A word and the signs after it are encoded apart in any case.
        signed = [(word, core) for word in words if (core := word.rstrip(SIGNS)) != word and ends_in_letter(core)]
        words = words.difference([word for word, _ in signed]).union([part for word, core in signed for part in (core, word[len(core) :])])
        names = {word.decode("utf-8", "replace"): word for word in words if word not in self.words}
        # A word of letters only has one end, so many can be told apart in one text.
        plain, odd = [n for n in names if n.isalpha()], [n for n in names if not n.isalpha()]
        groups = [plain[i : i + self.WORDS_A_TEXT] for i in range(0, len(plain), self.WORDS_A_TEXT)]
        for group, data in zip(groups, self._plain([" ".join(g) for g in groups])):
            cuts = (np.flatnonzero(self.ends[np.frombuffer(data, self.kind)]) + 1) * np.dtype(self.kind).itemsize
            if len(cuts) == len(group):
                self.words.update((names[n], data[a:b]) for n, a, b in zip(group, [0, *cuts[:-1].tolist()], cuts.tolist()))
            else:
                odd += group
        self.words.update(zip([names[n] for n in odd], self._plain(odd)))
        self.words.update((word, self.words[core] + self.words[word[len(core) :]]) for word, core in signed)


@lru_cache(1)
def encoder(data: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(data)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), encoding="utf-8") as f:
        return f.read()


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids`` of every row, the closing id included.

    ``ids`` holds little-endian numbers, of two bytes if the vocabulary allows. A null
    text counts as empty and has the closing id only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end = np.array([END_ID], own.kind).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                ids = [found + end for found in own.encode([t or b"" for t in batch["text"].to_pylist()])]
                count = pa.array([len(i) // len(end) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], count, pa.array(ids, pa.binary())],
                                                 ["doc_id", "source", "n_tokens", "ids"])

    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, n_tokens long, ids binary")


def fill_windows(sizes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that each source gives to each window, and the turn in which it does.

    ``sizes`` are the tokens queued by source and ``windows`` the room in each window;
    both have the same sum. Returns one row of tokens and of turns for each window.
    """
    share, left = sizes / sizes.sum(), sizes.copy()
    credit, first, seats = np.zeros(len(sizes)), 0, np.arange(len(sizes))
    given, turns = np.zeros((2, len(windows), len(sizes)), np.int64)
    for w, room in enumerate(windows):
        credit += share * room
        order = np.roll(seats, -first)
        wish = np.minimum(np.maximum(credit[order] // GRAIN, 0).astype(np.int64) * GRAIN, left[order])
        taken = np.zeros(len(sizes), np.int64)
        while True:
            taken += np.clip(room - taken.sum() - (np.cumsum(wish) - wish), 0, wish)
            if taken.sum() == room:
                break
            # A further turn, on credit, until the window is full.
            wish = np.minimum(GRAIN, left[order] - taken)
        given[w, order], turns[w, order] = taken, seats
        credit[order] -= taken
        left[order] -= taken
        first = int(order[np.flatnonzero(taken)[-1]]) + 1
    return given, turns


def deal_stretch(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Pieces ``row, start, length, position`` of one stretch; ``position`` counts the tokens of all sequences."""
    rows = rows.sort_values(["stratum", "at"])
    source = pd.factorize(rows["stratum"])[0]
    size = rows["size"].to_numpy()
    sizes = np.bincount(source, weights=size).astype(np.int64)
    total, before = int(size.sum()), int(rows["before"].iloc[0])
    # The first window may have been begun by the stretch before.
    edges = np.unique(np.clip(np.append(np.arange(-(before % length), total, length), total), 0, total))
    given, turns = fill_windows(sizes, np.diff(edges))
    order = np.argsort(turns, axis=1)
    laid = np.take_along_axis(given, order, axis=1)
    offset = np.empty_like(given)
    np.put_along_axis(offset, order, np.cumsum(laid, axis=1) - laid + edges[:-1, None], axis=1)
    # Queues lie one after the other; both runs of tokens and documents are cut out of that line.
    window, who = np.nonzero(given.T)[::-1]
    run_size = given[window, who]
    run_start, run_to = np.cumsum(run_size) - run_size, offset[window, who]
    doc_start = np.cumsum(size) - size
    cuts = np.union1d(run_start, doc_start)
    run, doc = np.searchsorted(run_start, cuts, "right") - 1, np.searchsorted(doc_start, cuts, "right") - 1
    return pd.DataFrame(
        {
            "row": rows["row"].to_numpy()[doc],
            "start": rows["start"].to_numpy()[doc] + cuts - doc_start[doc],
            "length": np.diff(np.append(cuts, total)),
            "position": before + run_to[run] + cuts - run_start[run],
        }
    )


def pack_tokens(tokens: DataFrame, length: int = LENGTH, seed: int = 29) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``length`` tokens.

    ``tokens`` has the columns of ``token_table``. Returns ``doc_id, source, start, length,
    doc_tokens, sequence_id, offset, ids``, where ``start`` counts the document's tokens
    before the piece and ``ids`` holds the piece's ids as in ``tokens``. Every
    token lies in exactly one piece. Rows without a source form a source of their own;
    repeated rows and rows without an id are packed one by one; no rows give no pieces.
    """
    table = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "packed_tokens")
    total = table.agg(F.sum("n_tokens").alias("n")).first()["n"] or 0
    stretches = max(1, math.ceil(total / STRETCH))
    rows = table.select(
        "row", "n_tokens", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id", "n_tokens").alias("key"),
    )
    queued = total_before(rows.withColumn("bucket", hash_bucket("key")), ["stratum"], "bucket", ["key", "row"], F.col("n_tokens"), "at")
    # Each source starts at its own place in the round of stretches, so that small ones do not all meet in one.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / (1 << 20)
    chunks = rows.groupBy("stratum").agg(F.ceil(F.sum("n_tokens") / CHUNK).alias("chunks")).withColumn("phase", phase)
    last = F.col("at") + F.col("n_tokens")
    cut = queued.join(chunks, "stratum").withColumn("chunk", F.explode(F.expr(f"sequence(at div {CHUNK}, (at + n_tokens - 1) div {CHUNK})")))
    start = F.greatest(F.col("at"), F.col("chunk") * CHUNK)
    dealt = cut.select(
        F.least(F.lit(stretches - 1), F.floor((F.col("chunk") + F.col("phase")) * stretches / F.col("chunks"))).cast("long").alias("stretch"),
        "row", "stratum", start.alias("at"), (start - F.col("at")).alias("start"),
        (F.least(last, (F.col("chunk") + 1) * CHUNK) - start).alias("size"),
    )
    dealt = stored(dealt, "packed_stretches")
    sums = dealt.groupBy("stretch").agg(F.sum("size").alias("size")).withColumn("all", F.lit(0)).withColumn("bucket", F.expr("stretch div 4096"))
    offsets = total_before(sums, ["all"], "bucket", ["stretch"], F.col("size"), "before").select("stretch", "before")
    pieces = dealt.join(offsets, "stretch").groupBy("stretch").applyInPandas(
        lambda part: deal_stretch(part, length), "row long, start long, length long, position long"
    )
    by_row = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "position"))).alias("pieces"))
    width = F.expr("cast(octet_length(ids) / n_tokens as int)")
    found = table.join(by_row, "row").withColumn("width", width)
    piece = lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), p["position"].alias("position"),
        F.substring(F.col("ids"), (p["start"] * F.col("width") + 1).cast("int"), (p["length"] * F.col("width")).cast("int")).alias("ids"),
    )
    cut_out = found.select("doc_id", "source", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform("pieces", piece)))
    return cut_out.select(
        "doc_id", "source", "start", "length", "doc_tokens", F.expr(f"position div {length}").alias("sequence_id"),
        (F.col("position") % length).alias("offset"), "ids",
    )


def id_array(data: bytes, count: int) -> np.ndarray:
    """The ids of a piece as 32-bit numbers."""
    return np.frombuffer(data, f"<u{len(data) // max(count, 1) or 4}").astype("<u4")


def padded_sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """``sequence_id, n_tokens, token_ids``: the sequences to train on, each padded to ``length``.

    A last sequence whose tokens are a power of two keeps its length.
    """

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("offset")
        ids = np.concatenate([id_array(i, n) for i, n in zip(part["ids"], part["length"])])
        room = 0 if len(ids) & (len(ids) - 1) == 0 else length - len(ids)
        row = part["sequence_id"].iloc[0], len(ids), np.pad(ids, (0, room), constant_values=pad_id).astype(np.int32)
        return pd.DataFrame([row], columns=["sequence_id", "n_tokens", "token_ids"])

    rows = pieces.select("sequence_id", "offset", "length", "ids")
    return rows.groupBy("sequence_id").applyInPandas(join, "sequence_id long, n_tokens long, token_ids array<int>")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the checksum of their ids as little-endian 32-bit numbers, in place of the ids."""
    kept = [f for f in pieces.schema.fields if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            ids = memoryview(id_array(b"".join(batch["ids"].to_pylist()), int(lengths.sum())).view(np.uint8))
            ends = np.cumsum(lengths * 4).tolist()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), sums], [*(f.name for f in kept), "ids_crc32"])

    return pieces.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "ids_crc32 long"]))


def packing_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Pieces of every document in sequences of 2,048 tokens, with checksums of their ids."""
    docs = read_table(spark, data_root, "documents")
    return with_checksums(pack_tokens(token_table(docs, read_tokenizer())))
