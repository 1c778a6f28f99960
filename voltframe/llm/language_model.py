"""Language-model scores from a hierarchical Pitman-Yor model.

Each context, the preceding word by a hash that widens with the corpus, is a restaurant in which
the following words sit at tables. All contexts share one parent: every table sends a
customer there, so that a word is likely in a new context if it occurs in many. The
parent's own parent is uniform over the known words and one unknown word. Gibbs
sweeps draw the number of tables of every word in every context from its full
conditional distribution; probabilities are averaged over the last sweeps.

Occurrences are shuffled once, packed into arrays and dealt by word, so that a word's
tables in all contexts and its seats at the parent lie together. Between sweeps only
sums per context are exchanged, which have a fixed size. Very frequent words are dealt
by word and context; their few sums at the parent are exchanged as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import WORD, stored
from voltframe.llm.toxicity import held_out
from voltframe.session import read_table

#: Fewest and most restaurants; between them there is one for so many tokens of text.
FEWEST_CONTEXTS, MOST_CONTEXTS, CONTEXT_TOKENS = 1 << 12, 1 << 16, 1 << 4
SWEEPS, KEPT = 4, 2
#: Tokens that one bucket should hold.
BUCKET_TOKENS = 500_000
#: Documents packed at once, whose positions must fit 15 bits, and characters of all their texts but the first.
BATCH_ROWS, BATCH_CHARS = 4_096, 2_000_000
#: A word with this share of the tokens is dealt by context as well; there are at most as many as its inverse.
FREQUENT = 1 / 1_024
#: Strength of the parents' pull on contexts with few words.
STRENGTH = 1.0
#: Counts up to this one have their exact conditional distribution; larger ones go on from it in steps.
EXACT = 40
END, START = np.uint64(0xE4D), np.uint64(0x57A)
TRAIN = np.uint16(1 << 15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, with A to Z lower-cased, and of one end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.full(len(words) + 1, END)
    if words:
        out[:-1] = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    return out


def log_partitions(discount: float) -> np.ndarray:
    """Log weights of seating ``c`` customers at ``t`` tables, for ``c`` up to ``EXACT``."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0.0
    for c in range(1, EXACT):
        t = np.arange(1, c + 2)
        out[c + 1, t] = np.logaddexp(out[c, t - 1], out[c, t] + np.log(np.maximum(c - t * discount, 1e-300)))
    return out


def draw_tables(count: np.ndarray, pull: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Numbers of tables for ``count`` customers of one word each, if a new table weighs ``pull``."""
    tables = np.minimum(count, 1).astype(np.int64)
    weights, log_pull = log_partitions(discount), np.log(np.maximum(pull, 1e-300))
    start = np.minimum(count, EXACT)
    for c in range(2, EXACT + 1):
        rows = np.flatnonzero(start == c)
        if len(rows):
            t = np.arange(1, c + 1)
            log_p = weights[c, t] + np.outer(log_pull[rows], t)
            total = np.cumsum(np.exp(log_p - log_p.max(axis=1, keepdims=True)), axis=1)
            tables[rows] = 1 + (total < draw.random(len(rows))[:, None] * total[:, -1:]).sum(axis=1)
    rows, seated = np.flatnonzero(count > EXACT), EXACT
    while len(rows):
        step = np.minimum(count[rows] - seated, seated // 8)
        chance = pull[rows] / (seated - discount * tables[rows] + pull[rows])
        tables[rows] += draw.binomial(step, chance)
        seated += seated // 8
        rows = rows[count[rows] > seated]
    return tables


@dataclass
class Totals:
    """Sums over all words after one sweep; ``frequent`` has customers and tables at the parent."""

    tables: np.ndarray
    parent_tables: float
    frequent_customers: np.ndarray
    frequent_tables: np.ndarray


@dataclass
class Corpus:
    """Counts that stay the same through all sweeps."""

    tokens: int
    words: int
    customers: np.ndarray
    frequent_counts: np.ndarray
    discount: float
    parent_discount: float


@dataclass
class Bucket:
    """Words of one bucket and their pairs with contexts, sorted by word."""

    number: int
    pairs: np.ndarray
    frequent: np.ndarray
    context: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, row) -> Bucket:
        read = np.frombuffer
        pairs, count = (from_planes(x, np.uint32).astype(np.int64) for x in (row.pairs, row.counts))
        return cls(row.bucket, pairs, read(row.frequent, np.int16), read(row.context, np.uint16), count)

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.pairs) - self.pairs) if len(values) else values

    def parent(self, corpus: Corpus, totals: Totals, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of each word at the parent."""
        rest = (STRENGTH + corpus.parent_discount * totals.parent_tables) / (corpus.words + 1)
        return (customers - corpus.parent_discount * tables + rest) / (STRENGTH + totals.tables.sum())

    def seats(self, totals: Totals, customers: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same seats at the parent, with the exchanged sums for frequent words."""
        shared = self.frequent >= 0
        customers, tables = customers.astype(float), tables.astype(float)
        customers[shared] = totals.frequent_customers[self.frequent[shared]]
        tables[shared] = totals.frequent_tables[self.frequent[shared]]
        return customers, tables

    def sweeps(self, corpus: Corpus, history: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of each pair, and customers and tables of each word at the parent: at first, then after each sweep.

        Draws follow from the bucket and the sweep, so every pass sees the same ones.
        """
        tables = np.minimum(self.count, 1).astype(np.int64)
        customers = self.by_word(tables)
        parent_tables = np.minimum(customers, 1)
        yield tables, customers, parent_tables
        for sweep, totals in enumerate(history):
            draw = np.random.default_rng([self.number, sweep])
            chance = self.parent(corpus, totals, *self.seats(totals, customers, parent_tables))
            pull = (STRENGTH + corpus.discount * totals.tables[self.context]) * np.repeat(chance, self.pairs)
            tables = draw_tables(self.count, pull, corpus.discount, draw)
            customers = self.by_word(tables)
            parent_tables = draw_tables(customers, parent_pull(corpus, totals, len(customers)), corpus.parent_discount, draw)
            yield tables, customers, parent_tables


#: Scores are handed on as whole numbers of this fraction, which keeps 9 digits after the point, in 5 bytes.
UNITS, SMALL_BITS = 1 << 33, 40
#: What a bucket adds to a document: unknown tokens and the two scores, with their signs turned. Highest bytes stand apart.
SMALL = np.dtype([("doc", np.uint8), ("unknown", np.uint8), ("base", np.uint32), ("score", np.uint32),
                  ("doc_high", np.uint8), ("base_high", np.uint8), ("score_high", np.uint8)])
#: The same where a number is too large for that, as in long documents.
LARGE = np.dtype([("doc", np.uint16), ("unknown", np.uint32), ("base", np.float64), ("score", np.float64)])


#: What buckets hand on to put documents together.
PARTIAL = pa.schema([("batch", pa.int64()), ("ids", pa.binary()), ("small", pa.binary()), ("large", pa.binary())])


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones: the upper bytes of small numbers compress to almost nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind) -> np.ndarray:
    whole = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(whole.T).view(kind).ravel()


def split_arrays(data: bytes, length: int, *kinds) -> list[np.ndarray]:
    """Arrays of one length and different types that stand one after the other."""
    out, at = [], 0
    for kind in map(np.dtype, kinds):
        out.append(np.frombuffer(data, kind, length, at))
        at += kind.itemsize * length
    return out


def sums_by_batch(key: np.ndarray, batches: int, unknown: np.ndarray, base: np.ndarray, score: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Small and large sums of each batch; ``key`` has batch and document of each sum, in order."""
    doc = (key & 0xFFFF).astype(np.uint16)
    whole = [np.rint(-x * UNITS).astype(np.int64) for x in (base, score)]
    fits = (unknown < 1 << 8) & np.all([(x >= 0) & (x < 1 << SMALL_BITS) for x in whole], axis=0)
    small = doc & 0xFF, unknown, *(x & 0xFFFFFFFF for x in whole), doc >> 8, *(x >> 32 for x in whole)
    found = []
    for kind, rows, values in ((SMALL, fits, small), (LARGE, ~fits, (doc, unknown, base, score))):
        arrays = [v[rows].astype(kind[name]) for name, v in zip(kind.names, values)]
        cuts = np.searchsorted(key[rows] >> 16, np.arange(batches + 1))
        found.append([b"".join(a[i:j].tobytes() for a in arrays) for i, j in zip(cuts, cuts[1:])])
    return found[0], found[1]


def parent_pull(corpus: Corpus, totals: Totals, words: int) -> np.ndarray:
    return np.full(words, (STRENGTH + corpus.parent_discount * totals.parent_tables) / (corpus.words + 1))


def text_batches(whole: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The same rows in frames of bounded numbers of rows and characters."""
    chars = whole["text"].str.len().fillna(0).to_numpy().cumsum()
    start = 0
    while start < len(whole):
        end = int(np.searchsorted(chars, chars[start] + BATCH_CHARS, "right"))
        end = min(end, start + BATCH_ROWS)
        yield whole[start:end]
        start = end


def packed_tokens(docs: DataFrame, buckets: int, contexts: int, frequent: np.ndarray) -> DataFrame:
    """Occurrences of words by bucket and batch of documents, as arrays, and one row with each batch's ids."""

    shift = np.uint64(65 - contexts.bit_length())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in text_batches(whole):
                number += 1
                found = [word_hashes(t) for t in batch["text"]]
                sizes = [len(f) for f in found]
                word = np.concatenate(found)
                before = np.concatenate([START.reshape(1), word[:-1]])
                before[np.cumsum([0, *sizes[:-1]])] = START
                context = ((before * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.uint16)
                mark = np.arange(len(batch), dtype=np.uint16) | np.where(batch["held_out"], np.uint16(0), TRAIN)
                doc = np.repeat(mark, sizes)
                spread = np.where(np.isin(word, frequent), context.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03), np.uint64(0))
                bucket = ((word ^ spread) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((word, bucket))
                word, context, doc, bucket = word[order], context[order], doc[order], bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                out = []
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if i < j:
                        words, runs = np.unique(word[i:j], return_counts=True)
                        blobs = planes(words), planes(runs.astype(np.uint32)), context[i:j].tobytes(), doc[i:j].tobytes()
                        out.append((b, number, *blobs))
                ids = batch["doc_id"]
                known = ids.notna().to_numpy()
                out.append((-number - 1, number, ids.where(known, "0").astype(np.int64).to_numpy().tobytes(), known.tobytes(), mark.tobytes(), np.array(sizes).tobytes()))
                yield pd.DataFrame(out, columns=["bucket", "batch", "words", "runs", "context", "doc"])

    # Ids travel as text, since missing ones would turn the others into floating-point numbers.
    rows = docs.select(F.col("doc_id").cast("long").cast("string"), "text", "held_out")
    return rows.mapInPandas(pack, "bucket long, batch long, words binary, runs binary, context binary, doc binary")


def gathered(tokens: DataFrame, frequent: np.ndarray) -> DataFrame:
    """One row for each bucket: pairs of word and context with their counts, and where they occur."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        if bucket < 0:
            r = rows.iloc[0]
            return pd.DataFrame([(bucket, b"", b"", b"", b"", b"", r.words + r.runs + r.context + r.doc, b"", np.int64(r.batch).tobytes())], columns=COLUMNS)
        rows = rows.sort_values("batch")
        read = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name]]
        unpacked = lambda name, kind: [from_planes(x, kind) for x in rows[name]]
        sizes = [len(x) // 2 for x in rows["doc"]]
        word = np.concatenate([np.repeat(w, n) for w, n in zip(unpacked("words", np.uint64), unpacked("runs", np.uint32))])
        context, doc = np.concatenate(read("context", np.uint16)), np.concatenate(read("doc", np.uint16))
        order = np.lexsort((context, word))
        word, context, doc = word[order], context[order], doc[order]
        place = np.repeat(np.arange(len(rows), dtype=np.uint32), sizes)[order]
        new_word = np.concatenate([[True], word[1:] != word[:-1]])
        first = np.flatnonzero(new_word | np.concatenate([[True], context[1:] != context[:-1]]))
        count = np.add.reduceat((doc >= TRAIN).astype(np.uint32), first)
        pairs = np.diff(np.append(np.flatnonzero(new_word[first]), len(first))).astype(np.uint32)
        words = word[new_word]
        at = np.searchsorted(frequent, words) if len(frequent) else np.zeros(len(words), int)
        shared = frequent[np.minimum(at, len(frequent) - 1)] == words if len(frequent) else np.zeros(len(words), bool)
        occurs = np.diff(np.append(first, len(doc))).astype(np.uint32)
        marks = np.where(shared, at, -1).astype(np.int16)
        arrays = planes(pairs), marks.tobytes(), context[first].tobytes(), planes(count.astype(np.uint32)), planes(occurs), (doc & ~TRAIN).tobytes(), planes(place)
        return pd.DataFrame([(bucket, *arrays, rows["batch"].to_numpy().tobytes())], columns=COLUMNS)

    blobs = ", ".join(f"{c} binary" for c in COLUMNS[1:])
    return tokens.groupBy("bucket").applyInPandas(gather, f"bucket long, {blobs}")


COLUMNS = ["bucket", "pairs", "frequent", "context", "counts", "occurs", "doc", "place", "batches"]


def bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    """One row after the other, with its arrays left where Arrow has them."""
    for batch in batches:
        for i in range(batch.num_rows):
            values = {name: batch[name][i] for name in batch.schema.names}
            yield SimpleNamespace(**{n: v.as_py() if n == "bucket" else v.as_buffer() for n, v in values.items()})


def summed(state: DataFrame, values) -> np.ndarray:
    """Sum of the fixed-size arrays that ``values`` gives for each bucket, added up per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for row in bucket_rows(batches):
            found = values(Bucket.of(row))
            total = found if total is None else total + found
        if total is not None:
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"at": at, "value": total[at].astype(float)})

    rows = state.select(*COLUMNS[:5]).where("bucket >= 0").mapInArrow(run, "at long, value double")
    found = rows.groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(max((r["at"] for r in found), default=0) + 1)
    for r in found:
        out[r["at"]] = r["value"]
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``docs`` has ``doc_id, text, held_out``; the model learns from rows that are not held
    out. Tokens are the words and one end, so an empty or null text has one. ``n_known``
    counts tokens that the learning rows hold; without any such row every token is the
    one unknown word, with probability 1. ``base_score`` is the log10 probability
    under smoothed word counts, ``score`` that of the model. Repeated rows and rows
    without an id are scored, and learned from, one by one.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    tokens = size / 6
    buckets = max(12, math.ceil(tokens / BUCKET_TOKENS))
    contexts = 1 << int(np.clip(tokens / CONTEXT_TOKENS, FEWEST_CONTEXTS, MOST_CONTEXTS)).bit_length() - 1
    # Which words are dealt by context decides about the load of tasks only, so a sample will do.
    words = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).select(
        F.explode(F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(f"({WORD})"))).alias("word")
    )
    counts = words.groupBy("word").count()
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
    often = [r["word"] for r in counts.where(F.col("count") >= max(8, total * FREQUENT)).collect()]
    frequent = np.unique(np.append([word_hashes(w)[0] for w in often], END).astype(np.uint64))

    state = stored(gathered(packed_tokens(docs, buckets, contexts, frequent), frequent), "model_buckets")
    shared = len(frequent)

    def add_up(bucket: Bucket, tables: np.ndarray, customers: np.ndarray, parent_tables: np.ndarray) -> np.ndarray:
        own = bucket.frequent < 0
        return np.concatenate(
            [
                np.bincount(bucket.context, weights=tables, minlength=contexts),
                np.bincount(bucket.frequent[~own], weights=customers[~own], minlength=shared),
                [parent_tables[own].sum()],
            ]
        )

    def first_sums(bucket: Bucket) -> np.ndarray:
        start = next(bucket.sweeps(None, []))
        counts = bucket.by_word(bucket.count)
        own = bucket.frequent < 0
        extra = [(bucket.count == 1).sum(), (bucket.count == 2).sum(), (start[1][own] == 1).sum(), (start[1][own] == 2).sum()]
        customers = np.bincount(bucket.context, weights=bucket.count, minlength=contexts)
        often = np.bincount(bucket.frequent[~own], weights=counts[~own], minlength=shared)
        return np.concatenate([add_up(bucket, *start), customers, often, extra, [1]])

    sums = np.resize(summed(state, first_sums), 2 * contexts + 2 * shared + 6)
    tables, customers, parent_tables, rest = np.split(sums, [contexts, contexts + shared, contexts + shared + 1])
    context_customers, counts, (pair_1, pair_2, word_1, word_2, _) = np.split(rest, [contexts, contexts + shared])
    discount = lambda once, twice: float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.98))
    corpus = Corpus(
        int(context_customers.sum()),
        int(parent_tables[0] + (counts > 0).sum()),
        context_customers,
        counts,
        discount(pair_1, pair_2),
        discount(word_1, word_2),
    )
    history = [Totals(tables, float(corpus.words), customers, np.minimum(customers, 1))]
    for sweep in range(SWEEPS):

        def after_sweep(bucket: Bucket, past=tuple(history)) -> np.ndarray:
            *_, last = bucket.sweeps(corpus, list(past))
            return np.append(add_up(bucket, *last), 1)

        tables, customers, (parent_tables, _) = np.split(
            np.resize(summed(state, after_sweep), contexts + shared + 2), [contexts, contexts + shared]
        )
        pull = parent_pull(corpus, history[-1], shared)
        seats = draw_tables(customers.astype(np.int64), pull, corpus.parent_discount, np.random.default_rng([sweep]))
        history.append(Totals(tables, parent_tables + seats.sum(), customers, seats))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in bucket_rows(batches):
            numbers = np.frombuffer(row.batches, np.int64)
            if row.bucket < 0:
                yield pa.RecordBatch.from_pydict({"batch": numbers, "ids": [row.doc.to_pybytes()], "small": [b""], "large": [b""]}, PARTIAL)
                continue
            bucket = Bucket.of(row)
            chance = np.zeros(len(bucket.count))
            for sweep, (tables, *seats) in enumerate(bucket.sweeps(corpus, history[:-1])):
                if sweep > SWEEPS - KEPT:
                    totals = history[sweep]
                    parent = np.repeat(bucket.parent(corpus, totals, *bucket.seats(totals, *seats)), bucket.pairs)
                    rest = (STRENGTH + corpus.discount * totals.tables[bucket.context]) * parent
                    chance += (bucket.count - corpus.discount * tables + rest) / (STRENGTH + corpus.customers[bucket.context])
            counts = bucket.by_word(bucket.count)
            often = bucket.frequent >= 0
            counts[often] = corpus.frequent_counts[bucket.frequent[often]]
            base = np.log10((counts + 0.5) / (corpus.tokens + 0.5 * (corpus.words + 1)))
            occurs, place = from_planes(row.occurs, np.uint32), from_planes(row.place, np.uint32)
            key, at = np.unique(place.astype(np.int64) << 16 | np.frombuffer(row.doc, np.uint16), return_inverse=True)
            # One value at a time, as each is as long as the bucket has tokens.
            values = np.repeat(counts == 0, bucket.pairs), np.repeat(base, bucket.pairs), np.log10(chance / KEPT)
            sums = [np.bincount(at, weights=np.repeat(value, occurs)) for value in values]
            del at
            small, large = sums_by_batch(key, len(numbers), *sums)
            yield pa.RecordBatch.from_pydict({"batch": numbers, "ids": [b""] * len(numbers), "small": small, "large": large}, PARTIAL)

    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        ids = next(x for x in rows["ids"] if x)
        n = len(ids) // 19
        doc_id, known, mark, size = split_arrays(ids, n, np.int64, bool, np.uint16, np.int64)
        whole, sums = np.zeros((n, 3), np.int64), np.zeros((n, 3))
        for part in rows["small"]:
            arrays = split_arrays(part, len(part) // SMALL.itemsize, *[SMALL[name] for name in SMALL.names])
            doc, unknown, base, score, doc_high, base_high, score_high = (a.astype(np.int64) for a in arrays)
            whole[doc | doc_high << 8] += np.column_stack([unknown, base | base_high << 32, score | score_high << 32])
        # Sums of fractions depend on their order.
        for part in sorted(filter(None, rows["large"])):
            at, *values = split_arrays(part, len(part) // LARGE.itemsize, *[LARGE[name] for name in LARGE.names])
            for i, value in enumerate(values):
                sums[at, i] += value
        sums += whole / (1, -UNITS, -UNITS)
        out = pd.DataFrame({"doc_id": pd.array(doc_id, dtype="Int64"), "held_out": mark < TRAIN})
        out.loc[~known, "doc_id"] = pd.NA
        n_known = size - np.rint(sums[:, 0]).astype(int)
        return out.assign(n_tokens=size, n_known=n_known, train_tokens=corpus.tokens, base_score=sums[:, 1], score=sums[:, 2])

    partial = state.mapInArrow(score, "batch long, ids binary, small binary, large binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return partial.groupBy("batch").applyInPandas(assemble, schema)


def language_model_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Model and baseline scores of every document; a fifth of them is held out."""
    docs = read_table(spark, data_root, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id"), 5).alias("held_out")))
