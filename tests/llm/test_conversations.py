"""Prefix tree and repair of conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np

from voltframe.llm import conversation_repair, conversation_trie
from voltframe.llm.sequences import checksums

SCHEMA = "conv_id long, turn int, role string, text string, node string, part int"


def turn_table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)


def ordered(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c is not None)):
        found[conv].append((role, text))
    return found


def random_turns(seed: int, conversations: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Hello.", "What is it?", "and then", "", " \t", None, f"Number {turn}!", "Ends. "])
            rows.append((conv, draw.choice([turn, turn, turn, None, 2]), role, text))
    return [*rows, rows[0], (None, 1, "user", "Nobody's.")]


def test_trie_equals_counting_all_beginnings(spark):
    rows = random_turns(1, 60)
    listed = [*range(60), 90, 91]
    turns = ordered(rows)
    whole = {c: tuple(turns.get(c, ())) for c in listed}
    members = defaultdict(list)
    for conv, seq in whole.items():
        for depth in range(len(seq) + 1):
            members[seq[:depth]].append(conv)
    expected = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        expected.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    ids = spark.createDataFrame([(c,) for c in [*listed, 90, None]], "conv_id long")
    assert {tuple(r) for r in conversation_trie.conversation_trie(turn_table(spark, rows), ids).collect()} == expected


def test_empty_tables(spark):
    none = turn_table(spark, [])
    assert conversation_trie.conversation_trie(none, none.select("conv_id")).count() == 0
    edits = conversation_repair.find_edits(none)
    assert edits.count() == 0
    assert conversation_repair.repaired_turns(none, edits).count() == 0


def legal(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def every_repair(turns, most_inserts: int = 3):
    """Cost and audit of all edits with a sound result, by trying every one."""
    seen, faults = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        faults.append((blank or (role, text) in seen, text.strip(" \t\n\v\f\r")[-1:] not in (".", "!", "?")))
        seen.add((role, text))
    options = []
    for (role, _), (must_go, cut) in zip(turns, faults):
        keep = [("K", role[:1] or "-", cut), ("R", "u", 2 + cut), ("R", "a", 2 + cut)]
        options.append([("D", "", 3), *([] if must_go else keep)])
    inserts = [("", "", 0), *[("I" * n, p, 2 * n) for n in range(1, most_inserts + 1) for p in map("".join, itertools.product("ua", repeat=n))]]
    for edits in itertools.product(*[o for turn in options for o in (inserts, turn)], inserts):
        if legal("".join(e[1] for e in edits)):
            yield sum(e[2] for e in edits), "".join(e[0] for e in edits)


def test_audit_is_the_first_of_the_cheapest(spark):
    rows = [r for r in random_turns(2, 60) if r[0] is not None]
    turns = {c: t for c, t in ordered(rows).items() if len(t) <= 3}
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in conversation_repair.find_edits(turn_table(spark, rows)).collect()}
    assert len(turns) > 20
    for conv, own in turns.items():
        assert found[conv] == min(every_repair(own, 2))


def test_repaired_turns_are_sound(spark):
    rows = random_turns(3, 80)
    turns = turn_table(spark, rows)
    edits = conversation_repair.find_edits(turns)
    repaired = defaultdict(list)
    for r in sorted(conversation_repair.repaired_turns(turns, edits).collect()):
        assert r["place"] == len(repaired[r["conv_id"]])
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    for r in edits.collect():
        own = repaired[r["conv_id"]]
        assert legal("".join(role[0] for role, _ in own))
        assert len(own) == len(r["audit"].replace("D", ""))
        kept = [t for t, e in zip(ordered(rows)[r["conv_id"]], r["audit"].replace("I", "")) if e != "D"]
        assert [t for _, t in own if t] == [t for _, t in kept]


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    draw = np.random.default_rng(4)
    sizes = np.array([1, 700, 3, 64, 65])
    codes = draw.choice([0, 1, 2, 3, 1, 2, 1 + 4, 2 + 8, 1 + 8], sizes.sum())
    whole = conversation_repair.cheapest_audits(codes, sizes)
    monkeypatch.setattr(conversation_repair, "BLOCK", 64)
    blocks = conversation_repair.cheapest_audits(codes, sizes)
    assert blocks[0] == whole[0]
    assert blocks[1].tolist() == whole[1].tolist()


def test_conversations_go_on_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        roles = ["user", "assistant"]
        rows = [(c, t, roles[t % 2], f"Turn {t}.") for c, n in enumerate([2, 30, 8, 14, 2]) for t in range(n)]
        turns = turn_table(spark, rows)
        edits = conversation_repair.find_edits(turns)
        assert {r["conv_id"]: r["audit"] for r in edits.collect()} == {c: "K" * n for c, n in enumerate([2, 30, 8, 14, 2])}
        repaired = conversation_repair.repaired_turns(turns, edits)
        sums = checksums(repaired.select("conv_id", conversation_repair.line().alias("piece")), "conv_id", "\n")
        expected = {c: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in own).encode()).hexdigest() for c, own in ordered(rows).items()}
        assert {r["conv_id"]: r["sha256"] for r in sums.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
