"""The prefix tree of conversations: how much of their turns they share.

Identical conversations are collapsed first, into one sequence with a weight and a list
of those that end with it. A sequence that continues in another one, found by an
anti-join, is no leaf. Then each sequence hands its weight to all of its prefixes. A
prefix is known by a fingerprint that is a sum over its turns, so no task needs all
turns of a long conversation, and texts are never shuffled after the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.frames import stored, word_count
from voltframe.llm.sequences import EMPTY_SHA256, carried_sums, checksums, sorted_parts

#: Name of the node without turns.
ROOT = ""
TURN_ORDER = ["turn", "role", "lead", "hash_a"]


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, part, depth, node, parent, words`` for the first ``depth`` turns of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("lead"),
        F.xxhash64(F.lit(1), role, text).alias("hash_a"), F.xxhash64(F.lit(2), text, role).alias("hash_b"), word_count(text).alias("words"),
    )
    placed = carried_sums(sorted_parts(rows, "conv_id", TURN_ORDER, "trie_turns"), "conv_id", TURN_ORDER, {"depth": F.lit(1)})
    # Two 64-bit hashes of the turn at its place, summed as four numbers of 32 bits.
    marks = {"a": F.xxhash64("depth", "hash_a"), "b": F.xxhash64("hash_b", "depth")}
    placed = placed.withColumns(
        {f"{name}{half}": F.shiftrightunsigned(mark, 32) if half else mark.bitwiseAND((1 << 32) - 1) for name, mark in marks.items() for half in (0, 1)}
    )
    parts = ["a0", "a1", "b0", "b1"]
    summed = carried_sums(placed, "conv_id", ["depth"], {f"sum_{p}": F.col(p) for p in parts})
    parent = F.md5(F.concat_ws(" ", F.col("depth") - 1, *[F.col(f"sum_{p}") - F.col(p) for p in parts]))
    return summed.select(
        "conv_id", "part", "depth", F.md5(F.concat_ws(" ", "depth", *[f"sum_{p}" for p in parts])).alias("node"),
        F.when(F.col("depth") == 1, F.lit(ROOT)).otherwise(parent).alias("parent"), "words",
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, the one without turns included.

    ``turns`` has ``conv_id, turn, role, text``. The turns of a conversation are taken by
    ``turn``, missing ones first, then by role and text; a missing role or text counts as
    empty, and repeated rows are turns of their own. ``conversations`` lists all ``conv_id``,
    so that those without turns count as well. Rows without ``conv_id`` belong to no
    conversation and are left out; without any conversation the result is empty.

    Returns ``conv_id`` (the smallest one that begins so), ``depth`` (turns), ``parent_conv_id``
    (that of the beginning one turn shorter), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of repeated turns, in the whole subtree) and ``ends_sha256``
    (checksum of the ids of conversations that end there).
    """
    paths = stored(prefixes(turns), "trie_prefixes")
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    ends = stored(every.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "trie_ends")

    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    along = paths.join(sequences.select("conv_id", "weight", F.col("node").alias("end")), "conv_id")
    continued = along.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    root = sequences.select("conv_id", F.lit(-1).alias("part"), F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                            F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("words"), "weight")
    weighted = stored(along.drop("end").unionByName(root).join(leaves, "conv_id", "left"), "trie_weighted")
    nodes = weighted.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("words").alias("words"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
    )
    nodes = stored(nodes, "trie_nodes")

    # The saving of a node lies on the path of its smallest conversation, which owns it. A path
    # hands each of its prefixes what it owns from there on, so all of a subtree adds up once.
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    savings = weighted.select("conv_id", "part", "depth", "node").join(owned, ["conv_id", "depth"], "left").fillna(0, ["saving"])
    running = carried_sums(savings, "conv_id", ["depth"], {"so_far": F.col("saving")})
    total = savings.groupBy("conv_id").agg(F.sum("saving").alias("total"))
    saved = running.join(total, "conv_id").groupBy("node").agg(F.sum(F.expr("total - so_far + saving")).alias("saved_tokens"))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    listed = ends.select("node", "conv_id", F.col("conv_id").cast("string").alias("piece"))
    sums = checksums(listed.repartition("node").sortWithinPartitions("node", "conv_id"), "node", ",")
    out = nodes.join(saved, "node").join(children, "node", "left").join(sums, "node", "left").join(parents, "parent", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
