"""Leaf blocks of web pages with the features that tell article text from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text.
SILENT = frozenset("script style noscript template svg iframe object textarea".split())
#: Those among them that take the rest of the page if their end tag is missing.
RAW = frozenset("script style textarea".split())
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A new one of these ends an open one: its end tag may be left out.
ENDS_ITSELF = frozenset("p li td th tr dt dd option".split())
SPLIT = re.compile(r"[^a-z]+")


@dataclass
class Block:
    """Text between two block boundaries, and what stands around it."""

    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int

    def features(self) -> list[str]:
        own = self.tags[-1] if self.tags else ""
        size, share = len(self.text), self.linked / len(self.text)
        return [
            "any",
            f"own {own}",
            f"size {min(size.bit_length(), 10)}",
            f"links {0 if not self.linked else 1 if share < 0.5 else 2}",
            f"sentence {self.text[-1] in '.!?…:;。'}",
            f"sign {'©' in self.text or '|' in self.text}",
            *[f"in {t}" for t in set(self.tags)],
            *[f"name {n}" for n in self.names],
        ]


@dataclass
class Element:
    tag: str
    names: frozenset[str]


class BlockParser(HTMLParser):
    """Collects the blocks of a page in their order; forgives missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.silent = ""
        self.at = 0
        self.last_ends: dict[str, int] = {}

    def parse_starttag(self, i: int) -> int:
        self.at = i
        return super().parse_starttag(i)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Marked sections mean nothing in HTML: browsers skip them up to the next ">".
        return self.parse_bogus_comment(i)

    def has_end(self, tag: str) -> bool:
        """Whether an end tag of this name is still to come."""
        if tag not in self.last_ends:
            self.last_ends[tag] = self.rawdata.lower().rfind(f"</{tag}")
        return self.at < self.last_ends[tag]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = frozenset().union(*[e.names for e in self.open])
            self.blocks.append(Block(text, tuple(e.tag for e in self.open), names, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag if tag in RAW or self.has_end(tag) else ""
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag not in INLINE:
            self.end_block()
            self.in_link = False
            if tag in ENDS_ITSELF or (tag not in VOID and self.open and self.open[-1].tag == "p"):
                self.close_open(tag if tag in ENDS_ITSELF and tag != "p" else "p", self.open[-1:] if tag == "p" else self.open[-3:])
            if tag not in VOID:
                words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
                self.open.append(Element(tag, frozenset(w for w in SPLIT.split(words.lower()) if w)))

    def close_open(self, tag: str, among: list[Element]) -> None:
        if any(e.tag == tag for e in among):
            while self.open.pop().tag != tag:
                pass

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            self.close_open(tag, self.open)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """All blocks with text of a page; none for a null or empty page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
