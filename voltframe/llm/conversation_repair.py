"""Repair the structure of conversations with the cheapest edits.

A sound conversation opens with at most one system turn and then alternates between user
and assistant, who has the last word; or it is empty. Turns may be kept, deleted, given
another role, or preceded by an inserted empty turn. For each turn and each role that can
stand before it, a dynamic program over the turns, from the last to the first, finds the
least cost of mending the rest. Edits that lie on a cheapest way form a graph. Its nodes are
ranked by the first letter of their audits, then by the first 2, 4, 8 ... letters, while
pointers over as many edits double along. Conversations of equal rank share one audit, which
is read off the doubled pointers; among equally cheap audits it is the first in the alphabet.

Only one code for each turn is gathered by conversation, a byte long like the letter of its
edit. Texts are streamed past the audit in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import stored
from voltframe.llm.sequences import runs

KEEP_COST, DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 2, 2, 1
#: What came last: nothing, the system, the user or the assistant; and after which a conversation may end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (NOTHING, ASSISTANT)
#: Who may come next, by the initial of the role.
NEXT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Who comes next if the role can be chosen: never the system.
CHOSEN = np.array([USER, USER, ASSISTANT, USER])
#: A turn's code: its initial, and marks for turns that must go and for truncated ones.
INITIALS, MUST_GO, TRUNCATED = "sua", 4, 8
#: Turns of one conversation that are ranked together.
BLOCK = 1 << 14
FAR = 1 << 40
TURN_ORDER = ["turn", "role", "lead", "mark"]


def kept_states() -> np.ndarray:
    """State after a kept turn, by initial and state before; -1 where it may not follow."""
    table = np.full((4, 4), -1)
    for initial, steps in NEXT.items():
        for before, after in steps.items():
            table[INITIALS.index(initial), before] = after
    return table


KEPT = kept_states()


class Blocks:
    """Blocks of turns that are solved side by side.

    A node is a place between two turns of a block together with the state there.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, final: np.ndarray) -> None:
        """``final`` has the cost from each state on at the end of each block."""
        self.codes, self.sizes, self.final = codes, sizes, final
        #: Places before the first turn of each block; a block of n turns has n + 1 places.
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.turn = np.cumsum(sizes) - sizes
        self.cost = np.full((len(codes) + len(sizes), 4), FAR, np.int64)
        self.cost[self.first + sizes] = self._with_inserts(final)
        order = np.argsort(-sizes, kind="stable")
        for k in range(1, int(sizes.max(initial=0)) + 1):
            order = order[: np.searchsorted(-sizes[order], -k, "right")]
            place = self.first[order] + sizes[order] - k
            steps = self._steps(codes[self.turn[order] + sizes[order] - k], self.cost[place + 1])
            self.cost[place] = self._with_inserts(np.minimum.reduce(steps))

    @staticmethod
    def _with_inserts(cost: np.ndarray) -> np.ndarray:
        # Two inserts in a row are as many as can pay.
        for _ in range(2):
            cost = np.minimum(cost, cost[:, CHOSEN] + INSERT_COST)
        return cost

    @staticmethod
    def _steps(code: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
        """Costs from each state before a turn if it is deleted, kept or given a role."""
        extra = np.where(code & MUST_GO, FAR, np.where(code & TRUNCATED, TRUNCATED_COST, 0))[:, None]
        state = KEPT[code & 3]
        keep = np.where(state >= 0, np.take_along_axis(after, np.maximum(state, 0), 1) + KEEP_COST, FAR) + extra
        return [after + DELETE_COST, keep, after[:, CHOSEN] + ROLE_COST + extra]

    def audits(self, start: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The least of the cheapest audits of each block from the given state on, and the state at its end."""
        nodes = len(self.cost) * 4
        state = np.tile(np.arange(4), len(self.cost))
        place = np.repeat(np.arange(len(self.cost)), 4)
        last = np.zeros(len(self.cost), bool)
        last[self.first + self.sizes] = True
        inner = np.flatnonzero(~last)
        letter, pointer = np.zeros(nodes, np.int64), np.arange(nodes)
        cost = self.cost.ravel()
        delete, keep, role = (np.full((len(self.cost), 4), FAR) for _ in range(3))
        delete[inner], keep[inner], role[inner] = self._steps(self.codes, self.cost[inner + 1])
        code = np.zeros(len(self.cost), np.int64)
        code[inner] = self.codes
        insert = self.cost[:, CHOSEN] + INSERT_COST
        # Where the audit can end, or go on in the next block, nothing is inserted.
        insert[last] = np.where(self.cost[last] == self.final, FAR, insert[last])
        # The edits of one node have different letters, so the least optimal one leads; it is set last.
        edits = [
            ("R", role, (place + 1) * 4 + CHOSEN[state]),
            ("K", keep, (place + 1) * 4 + KEPT[code[place] & 3, state]),
            ("I", insert, place * 4 + CHOSEN[state]),
            ("D", delete, (place + 1) * 4 + state),
        ]
        for name, value, to in edits:
            best = (value.ravel() == cost) & (cost < FAR)
            letter[best], pointer[best] = ord(name), to[best]
        # Nodes without an edit end their audits; they have rank 0 and point to themselves.
        pointers, rank, length = [pointer], letter, (letter > 0).astype(np.int64)
        while (rank_next := rank[pointer]).any():
            rank = np.unique(rank * (rank_next.max() + 1) + rank_next, return_inverse=True)[1]
            length = length + length[pointer]
            pointer = pointer[pointer]
            pointers.append(pointer)
        at = self.first * 4 + start
        _, one, same = np.unique(rank[at], return_index=True, return_inverse=True)
        one = at[one]
        total = length[one]
        step = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
        node = np.repeat(one, total)
        for k, jump in enumerate(pointers):
            node = np.where(step >> k & 1, jump[node], node)
        text, ends = letter[node].astype(np.uint8).tobytes().decode(), np.cumsum(total).tolist()
        found = [text[a:b] for a, b in zip([0, *ends], ends)]
        return [found[i] for i in same], pointer[at] % 4


def final_costs(blocks: int) -> np.ndarray:
    cost = np.full((blocks, 4), FAR, np.int64)
    cost[:, MAY_END] = 0
    return cost


def cheapest_audits(codes: np.ndarray, sizes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Audit and cost of conversations given as one line of codes and their numbers of turns."""
    if sizes.max(initial=0) <= BLOCK:
        blocks = Blocks(codes, sizes, final_costs(len(sizes)))
        return blocks.audits(np.zeros(len(sizes), np.int64))[0], blocks.cost[blocks.first, NOTHING]
    audits, costs = [], []
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
        starts = range(end - size, end, BLOCK)
        block = lambda a, final: Blocks(codes[a : min(a + BLOCK, end)], np.array([min(a + BLOCK, end) - a]), final)
        # Costs at the ends of blocks, from the last to the first; then audits from the first to the last.
        finals = [final_costs(1)]
        for a in reversed(starts):
            finals.append(block(a, finals[-1]).cost[:1])
        state, parts = np.zeros(1, np.int64), []
        for a, final in zip(starts, reversed(finals[:-1])):
            (part,), state = block(a, final).audits(state)
            parts.append(part)
        audits.append("".join(parts))
        costs.append(int(finals[-1][0, NOTHING]))
    return audits, np.array(costs)


def with_turn_order(turns: DataFrame) -> DataFrame:
    """Turns with plain roles and texts, and the columns that ``TURN_ORDER`` names."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    return rows.withColumns({"lead": F.substring("text", 1, 64), "mark": F.md5(F.concat_ws(" ", F.length("role"), "role", "text"))})


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its first fault: blank, duplicate (said before in the conversation), truncated or none."""
    rows = with_turn_order(turns).withColumns({"blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "cut": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")})
    before = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy(*TURN_ORDER)) > 1
    fault = F.when(F.col("blank"), "blank").when(before, "duplicate").when(F.col("cut"), "truncated")
    return rows.drop("text").select("conv_id", "turn", "role", "lead", "mark", fault.alias("fault"))


def find_edits(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for every conversation with turns.

    ``turns`` has ``conv_id, turn, role, text``. The turns of a conversation are taken by
    ``turn``, missing ones first, then by role and text; a missing role or text counts as
    empty. Of repeated rows all but the first are duplicates. Rows without ``conv_id``
    belong to no conversation and are left out; no rows give an empty result.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not follow
    each other. ``audit`` has a letter for each edit: Keep, Rerole, Delete or Insert.
    """
    faults = turn_faults(turns)
    initial = F.array_position(F.array(*[F.lit(i) for i in INITIALS]), F.substring("role", 1, 1)) - 1
    code = F.when(initial >= 0, initial).otherwise(len(INITIALS)).cast("int")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).cast("int") * MUST_GO
    cut = F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int") * TRUNCATED
    rows = faults.withColumn("code", code + must_go + cut)
    counted = stored(rows, "repair_faults")
    counts = counted.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    in_order = counted.repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER).select("conv_id", F.col("code").cast("int"))

    def solved(ids: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        bounds = runs(ids)
        first = np.array([a for a, _ in bounds], np.int64)
        audits, cost = cheapest_audits(codes, np.array([b - a for a, b in bounds], np.int64))
        who = codes & 3
        legal = np.isin(who[:-1] * 4 + who[1:], [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")])
        wrong = np.append(~legal & (ids[1:] == ids[:-1]), False)
        return pd.DataFrame({"conv_id": ids[first], "illegal": np.add.reduceat(wrong.astype(np.int64), first), "cost": cost, "audit": audits})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last conversation of a batch may go on in the next one; its codes wait as bytes.
        waiting, codes = None, []
        for batch in batches:
            ids, found = batch["conv_id"].to_numpy(), batch["code"].to_numpy().astype(np.uint8)
            if not len(ids):
                continue
            if waiting is not None and ids[0] != waiting:
                size = sum(map(len, codes))
                yield solved(np.full(size, waiting), np.concatenate(codes).astype(np.int64))
                codes = []
            tail = int(np.searchsorted(ids, ids[-1]))
            if tail:
                head = sum(map(len, codes))
                yield solved(np.append(np.full(head, ids[0]), ids[:tail]), np.concatenate([*codes, found[:tail]]).astype(np.int64))
                codes = []
            waiting = ids[-1]
            codes.append(found[tail:])
        if waiting is not None:
            size = sum(map(len, codes))
            yield solved(np.full(size, waiting), np.concatenate(codes).astype(np.int64))

    audits = in_order.mapInPandas(run, "conv_id long, illegal long, cost long, audit string")
    return counts.join(audits, "conv_id")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the conversations after the edits of ``find_edits``.

    The turns of a conversation follow each other in one partition, numbered from 0.
    """
    nothing = {c: F.lit(None).cast("string") for c in ("role", "text", "lead", "mark")}
    audits = edits.select("conv_id", "audit").withColumns({"turn": F.lit(None).cast(turns.schema["turn"].dataType), **nothing})
    rows = with_turn_order(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(audits)
    # An audit stands before the turns of its conversation.
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *TURN_ORDER)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, audit, at, place, state = None, "", 0, 0, NOTHING
        out: list[tuple[int, int, str, str]] = []

        def add(role: str | None, text: str) -> None:
            nonlocal place, state
            state = KEPT[INITIALS.index(role[0]), state] if role else CHOSEN[state]
            out.append((conversation, place, role or {USER: "user", ASSISTANT: "assistant"}[state], text))
            place += 1

        def inserts() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add(None, "")
                at += 1

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.audit is not None:
                    inserts()
                    conversation, audit, at, place, state = row.conv_id, row.audit, 0, 0, NOTHING
                    continue
                inserts()
                if audit[at] != "D":
                    add(row.role if audit[at] == "K" else None, row.text)
                at += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])
            out.clear()
        inserts()
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])

    return in_order.select("conv_id", "audit", "role", "text").mapInPandas(run, "conv_id long, place long, role string, text string")


def line(role: str = "role", text: str = "text") -> Column:
    """A turn as one line, for checksums."""
    return F.concat(role, F.lit(":"), text)
