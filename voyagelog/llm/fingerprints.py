"""Document fingerprints: a hash tree over the sections and paragraphs of a text.

The leaves are runs of a few words. They end where the hash of a word says so, not
at fixed places, so an insertion changes the leaves around it and none behind it.
Leaves make up paragraphs (lines), paragraphs make up sections (up to an empty
line), and sections the text; each node's digest covers its children's. Equal roots
mean equal texts. Where roots differ, equal branches are skipped and what is left
locates the edit.

A fingerprint is the whole tree as a string: the root's digest, then the sections
behind ``/``, each with its paragraphs behind ``.``, each of these a digest and its leaves.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_BYTES, BRANCH_BYTES, LEAF_BYTES = 16, 8, 4
#: On average, one word in so many ends a leaf.
LEAF_WORDS = 6

_SECTION = re.compile(r"\n[^\S\n]*\n\s*")


def _digest(data: bytes, size: int) -> str:
    return blake2b(data, digest_size=size).hexdigest()


def _leaves(paragraph: str) -> str:
    """Digests of the leaves, one behind the other."""
    out, run = [], []
    for word in paragraph.encode("utf-8", "surrogatepass").split():
        run.append(word)
        if crc32(word) % LEAF_WORDS == 0:
            out.append(_digest(b" ".join(run), LEAF_BYTES))
            run.clear()
    if run:
        out.append(_digest(b" ".join(run), LEAF_BYTES))
    return "".join(out)


def tree_fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a null text is an empty one. The root also covers white space."""
    text = text or ""
    sections = []
    for section in _SECTION.split(text):
        paragraphs = []
        for paragraph in section.split("\n"):
            leaves = _leaves(paragraph)
            paragraphs.append(_digest(leaves.encode(), BRANCH_BYTES) + leaves)
        branch = _digest("".join(x[:2 * BRANCH_BYTES] for x in paragraphs).encode(), BRANCH_BYTES)
        sections.append(f"{branch}.{'.'.join(paragraphs)}")
    root = _digest("".join(x[:2 * BRANCH_BYTES] for x in sections).encode() + text.encode("utf-8", "surrogatepass"), ROOT_BYTES)
    return f"{root}/{'/'.join(sections)}"


def _children(node: str, separator: str) -> list[str]:
    return node.split(separator)[1:]


def _leaf_list(paragraph: str) -> list[str]:
    size = 2 * LEAF_BYTES
    return [paragraph[i:i + size] for i in range(2 * BRANCH_BYTES, len(paragraph), size)]


def _unmatched(a: list[str], b: list[str], name) -> tuple[list[str], list[str]]:
    """What is left of both lists without the nodes of equal name, each counted as often as it occurs."""
    left, right = Counter(map(name, a)), Counter(map(name, b))
    both = left & right
    out = []
    for nodes in (a, b):
        spare, rest = Counter(both), []
        for node in nodes:
            if spare[name(node)]:
                spare[name(node)] -= 1
            else:
                rest.append(node)
        out.append(rest)
    return out[0], out[1]


def differing_leaves(a: str, b: str) -> tuple[list[str], list[str]]:
    """Leaves of either fingerprint without a partner in the other, reached through differing branches only."""
    if a[:2 * ROOT_BYTES] == b[:2 * ROOT_BYTES]:
        return [], []
    branch = lambda node: node[:2 * BRANCH_BYTES]
    sections = _unmatched(_children(a, "/"), _children(b, "/"), branch)
    paragraphs = _unmatched(*([p for s in side for p in _children(s, ".")] for side in sections), branch)
    return _unmatched(*([x for p in side for x in _leaf_list(p)] for side in paragraphs), lambda leaf: leaf)


def count_leaves(fingerprint: str) -> int:
    return sum((len(p) // 2 - BRANCH_BYTES) // LEAF_BYTES for s in _children(fingerprint, "/") for p in _children(s, "."))


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 if the roots are equal."""
    if a[:2 * ROOT_BYTES] == b[:2 * ROOT_BYTES]:
        return 1.0
    total = count_leaves(a) + count_leaves(b)
    left, right = differing_leaves(a, b)
    return 1 - (len(left) + len(right)) / total if total else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprints of a text column."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([tree_fingerprint(x) for x in texts], dtype=object)

    return hashed(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns; null if either is."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(left, right, strict=True)],
                         dtype="float64")

    return compared(a, b)
