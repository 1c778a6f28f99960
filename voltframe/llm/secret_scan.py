"""Secret scan: find credentials in texts through a trigram inverted index.

Each rule is a regular expression. From it follows a Boolean query over trigrams
that every match must contain. An inverted index posts documents under those
trigrams; intersecting the postings leaves a few candidates per rule, and only
they are searched with the expression itself. A rule without a mandatory trigram
searches every document. All work on rows is done by DataFrame functions.
"""

from __future__ import annotations

import re
from re import _constants as sre
from re import _parser as sre_parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import free_name
from voltframe.session import read_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret: the part in ``group`` must have ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The order of the rules orders spans that start at the same character.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # The same runs as [0-9a-f]+ of at least 32 characters, without a match for each short run.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
#: A private key: all up to its END line, whatever stands between. Without one, the headers of an encrypted key, the
#: long base64 lines and a last short one. Loops are possessive, so that long keys need no deep stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:[\s\\\"'>#|*,;]*+(?:\\[nr])*+(?:Proc-Type|DEK-Info):\x20*[^\s\\]++)*+"
    r"(?:[\s\\\"'>#|*,;]*+[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:[\s\\\"'>#|*,;]*+[A-Za-z0-9+/=]++(?=[^\S\n]*(?:[\r\n\"'\\]|$)))?)"
)
#: Published formats of further credentials.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: Strings that one part of an expression may expand to before the part is cut there.
MOST_STRINGS = 24
MASK = "[SECRET]"


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The Boolean trigram query of an expression, over lower-cased text.

    The query is a list of clauses that must all hold. A clause is a list of
    alternatives of which one must hold: a set of trigrams that all occur. An
    empty list says that nothing is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((a for a in found if not any(b < a for b in found)), key=sorted))

    def strings_of(node) -> set[str] | None:
        """All lower-cased strings that a part can match, if they are few."""
        op, arg = node
        if op is sre.LITERAL:
            return {chr(arg).lower()}
        if op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            return {chr(c).lower() for _, c in arg}
        if op is sre.SUBPATTERN:
            return joined(arg[-1])
        if op is sre.BRANCH:
            parts = [joined(branch) for branch in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is sre.MAX_REPEAT and arg[1] is not sre.MAXREPEAT and arg[1] <= 4:
            inner = joined(arg[2])
            if inner is not None:
                return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(inner, repeat=n)}
        return None

    def joined(nodes) -> set[str] | None:
        out = {""}
        for node in nodes:
            more = strings_of(node)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    now = {""}
    for node in sre_parser.parse(pattern):
        more = strings_of(node)
        if more is not None and len(now) * len(more) <= MOST_STRINGS:
            now = {a + b for a in now for b in more}
        else:
            close(now)
            now = more if more is not None else {""}
    close(now)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of the trigrams that some rule asks for.

    Rows without an id or text have no postings.
    """
    text = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.where("doc_id is not null").select(F.explode(present).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, candidate_kinds)``: rules whose trigram query the postings of a document satisfy."""
    has = lambda t: F.array_contains("trigrams", F.lit(t))
    every = lambda parts: reduce(Column.__and__, parts)
    some = lambda parts: reduce(Column.__or__, parts)
    kinds = [
        F.when(every([some([every([has(t) for t in sorted(alt)]) for alt in clause]) for clause in query]), F.lit(r.kind))
        for r in rules
        if (query := trigram_query(r.pattern))
    ]
    by_doc = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    return by_doc.select("doc_id", F.array_compact(F.array(*kinds)).alias("candidate_kinds")).where(
        F.size("candidate_kinds") > 0
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule: leftmost matches that do not overlap, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # The text between matches gives the position of each.
    gap = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(gap, F.lit(1), F.size(whole)).alias("gap"))
    kind = "struct<start:int,rule:int,end:int,kind:string>"
    walked = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["whole"])).alias("at"),
            F.when(
                F.length(m["value"]) >= rule.least,
                F.concat(
                    acc["found"],
                    F.array(
                        F.struct(
                            (acc["at"] + m["gap"]).alias("start"),
                            F.lit(order).alias("rule"),
                            (acc["at"] + m["gap"] + F.length(m["whole"])).alias("end"),
                            F.lit(rule.kind).alias("kind"),
                        ).cast(kind)
                    ),
                ),
            )
            .otherwise(acc["found"])
            .alias("found"),
        ),
        lambda acc: acc["found"],
    )
    return F.when(text.rlike(rule.pattern), walked).otherwise(F.array().cast(f"array<{kind}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add the column ``into``: every secret of each text, as ``array<struct<start, rule, end, kind>>``.

    Needs ``doc_id`` and ``text``; other columns pass through, and one named like
    ``into`` is replaced. A null or empty text has an empty array. A row without an
    id is searched with every rule. Rows that repeat an id share its candidates,
    and each is searched on its own text.
    """
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for alt in clause for t in alt})
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = free_name(docs, "candidate_kinds")
    if needed:
        found = candidates(trigram_index(docs, needed), rules).withColumnRenamed("candidate_kinds", kinds)
        docs = docs.join(found, "doc_id", "left").select(*docs.columns, kinds)
    else:
        docs = docs.withColumn(kinds, F.lit(None).cast("array<string>"))
    parts = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if trigram_query(rule.pattern):
            hit = F.col("doc_id").isNull() | F.coalesce(F.array_contains(kinds, F.lit(rule.kind)), F.lit(False))
            spans = F.when(hit, spans).otherwise(F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>"))
        parts.append(spans)
    return docs.withColumn(into, F.array_sort(F.concat(*parts))).drop(kinds)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by a mark; overlapping secrets share one.

    A null text stays null. ``n_chars``, where present, follows the new text.
    """
    spans = free_name(docs, "secrets")
    found = find_secrets(docs, rules, spans)
    masked = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(
                s["start"] >= acc["at"],
                F.concat(acc["out"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK)),
            )
            .otherwise(acc["out"])
            .alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))),
    )
    out = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn(
            "n_chars",
            F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")),
        )
    return out.select(*docs.columns)


def secret_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of their spans, and all spans."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["rule"] < len(BASE_RULES))
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
