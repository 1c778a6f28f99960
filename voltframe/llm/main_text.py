"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is a chain of blocks. Each block's features, its ancestors and the shape of its
text, vote for article or surroundings, and neighbouring blocks tend to agree. The
weights are learned on labelled pages, and the best labelling of a page is found by
the Viterbi recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm import page_blocks as blocks
from voltframe.llm.labelled_pages import LABEL, labelled_pages
from voltframe.session import read_table


@dataclass
class ChainField:
    """Weights of the features for article text, and of each step from label to label."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, features: list[list[str]]) -> list[bool]:
        """The most probable labels of a chain of blocks."""
        votes = [sum(self.weights.get(f, 0.0) for f in own) for own in features]
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, inside, back = 0.0, votes[0] if votes else 0.0, []
        for vote in votes[1:]:
            back.append((leave + inside > stay_out + out, stay_in + inside >= enter + out))
            out, inside = max(stay_out + out, leave + inside), vote + max(enter + out, stay_in + inside)
        labels = [inside > out] if votes else []
        for from_inside in reversed(back):
            labels.append(from_inside[labels[-1]])
        return labels[::-1]


class MarkedParser(blocks.BlockParser):
    """Blocks of a labelled page, with the label as an ancestor's name."""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marked = [("class", "labelled")] if any(k == LABEL for k, _ in attrs) else []
        super().handle_starttag(tag, attrs + marked)


def labelled_chain(html: str) -> tuple[list[list[str]], list[bool]]:
    """Features and labels of the blocks of a labelled page."""
    parser = MarkedParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    features = [[f for f in b.features() if f != "name labelled"] for b in parser.blocks]
    return features, ["labelled" in b.names for b in parser.blocks]


def train(chains: list[tuple[list[list[str]], list[bool]]], rounds: int = 300, ridge: float = 1e-4) -> ChainField:
    """Maximise the labels' conditional likelihood by gradient steps, for all chains at once."""
    chains = [c for c in chains if c[1]]
    names = {f: i for i, f in enumerate(sorted({f for own, _ in chains for b in own for f in b}))}
    length = max(len(y) for _, y in chains)
    data = np.zeros((len(chains), length, len(names)), np.float32)
    label, real = np.zeros((len(chains), length)), np.zeros((len(chains), length))
    for i, (own, y) in enumerate(chains):
        real[i, : len(y)], label[i, : len(y)] = 1, y
        for j, found in enumerate(own):
            data[i, j, [names[f] for f in found]] = 1
    both = real[:, 1:] * real[:, :-1]
    seen = np.array([[(both * (label[:, :-1] == a) * (label[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_s = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        votes = np.stack([np.zeros_like(real), data @ weights], axis=2) * real[:, :, None]
        ahead, behind = np.zeros_like(votes), np.zeros_like(votes)
        ahead[:, 0] = votes[:, 0]
        for t in range(1, length):
            move = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            ahead[:, t] = np.where(real[:, t, None] > 0, move + votes[:, t], ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            move = np.logaddexp.reduce(steps + (behind[:, t + 1] + votes[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None] > 0, move, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        inside = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
        pair = ahead[:, :-1, :, None] + steps + (votes[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, :, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * both[:, :, None, None]).sum(axis=(0, 1))
        up_w = np.einsum("nt,ntf->f", label - inside, data) / len(chains) - ridge * weights
        up_s = (seen - expected) / len(chains) - ridge * steps
        speed_w, speed_s = speed_w + up_w**2, speed_s + up_s**2
        weights, steps = weights + 0.5 * up_w / np.sqrt(speed_w), steps + 0.5 * up_s / np.sqrt(speed_s)
    return ChainField({f: float(weights[i]) for f, i in names.items()}, steps)


@lru_cache(1)
def trained_field() -> ChainField:
    """The field learned from the library's labelled pages."""
    return train([labelled_chain(page) for page in labelled_pages()])


def main_text(html: str | None, field: ChainField) -> str:
    """The article's blocks in page order, one line each."""
    found = blocks.page_blocks(html)
    return "\n".join(b.text for b, keep in zip(found, field.decode([b.features() for b in found])) if keep)


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """Add ``text`` to the pages: the main text of ``html``, empty if there is none.

    A null or empty page has an empty text. Other columns pass through; one named
    ``text`` is replaced.
    """
    field = field or trained_field()

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, field) for html in batch], dtype=object)

    return pages.withColumn("text", run("html"))


def main_text_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, data_root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
