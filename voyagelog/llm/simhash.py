"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

A bit of a text's fingerprint is 1 if it is set in over half the hashes of the
text's word shingles. To find fingerprints at most three bits apart, each is cut
into two halves of 32 bits: three differing bits leave one half with at most one.
That half is indexed once as it is and once for each of its bits with that bit
struck out, so an equality join finds every such pair; the whole distance is then
verified. Texts with equal fingerprints are grouped before the join, and the
links of the rest join them into groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.llm.text import words
from voyagelog.operators.components import connected_components
from voyagelog.session import load_table, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
HALF = 32
#: Shingles hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens).lower()
    ends = np.cumsum([len(x) + 1 for x in tokens])
    size = min(shingle_words, len(tokens))
    starts = np.concatenate(([0], ends[:-1]))[: len(tokens) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[at:at + BLOCK], stops[at:at + BLOCK],
                                                                      strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return hashed(text)


def close_fingerprints(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``a, b``: pairs of different fingerprints at most ``MAX_DISTANCE`` bits apart.

    ``prints`` holds distinct fingerprints. A pair differing in one bit of a half
    meets where that bit is struck out, the one with the bit unset on the left; a
    pair with an equal half meets under the half as it is. So a pair is joined at
    most once for each half.
    """
    fp = F.col(column)
    bit = F.expr("explode(sequence(0, 65))")          # 0-63: that bit struck out; 64, 65: a whole half
    keyed = prints.select(fp.alias("fp"), bit.alias("bit"))
    is_set = F.expr("shiftright(fp, bit) & 1L") == 1
    high = F.expr("bit BETWEEN 32 AND 63 OR bit = 65")
    struck = F.expr("CASE WHEN bit < 64 THEN fp & ~shiftleft(1L, bit) ELSE fp END")
    half = F.when(high, F.shiftrightunsigned(struck, HALF)).otherwise(struck.bitwiseAND(F.lit((1 << HALF) - 1)))
    key = F.shiftleft(F.col("bit").cast("long"), HALF).bitwiseOR(half)
    whole = F.col("bit") >= 64
    left = keyed.where(whole | ~is_set).select(key.alias("key"), F.col("fp").alias("a"))
    right = keyed.where(whole | is_set).select(key.alias("key"), F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    ordered = (F.col("key") < F.lit(64 << HALF)) | (F.col("a") < F.col("b"))
    # Each fingerprint makes dozens of rows, which size estimates don't see. They are too many to send to every task.
    return left.hint("merge").join(right.withColumnRenamed("key", "key_b"), (F.col("key") == F.col("key_b")) & near & ordered).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id of all documents reachable over links of
    at most ``MAX_DISTANCE`` bits. Null and empty texts have fingerprint 0 and
    link like any other. A row without an id gets the component of its text,
    which is null if no row of it has an id. Repeated rows stay.
    """
    marked = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")),
                         "simhash")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(close_fingerprints(prints))
    groups = prints.join(linked, prints.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    names = groups.join(least, "group").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id, and among equal ids of the smallest row hash.

    Rows that are equal in every column count as one. Columns and their order don't change.
    """
    groups = simhash_groups(docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64("*").alias("row")).alias("place"), text_col), "place", text_col)
    firsts = groups.select("component_id").distinct().select("component_id.row")
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("*").alias("row"))
    return packed.join(firsts, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    found = simhash_groups(load_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
