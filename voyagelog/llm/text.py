"""What the operations share: how words are told apart and where the tables lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters, as in Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for a null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def packed_columns(docs: DataFrame, output: str) -> list[Column]:
    """The columns of ``docs``, packed in a struct ``doc``, but for one named like ``output``, which the result replaces."""
    return [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != output.lower()]
