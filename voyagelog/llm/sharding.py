"""Placing documents on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot of its order that is still
free, until none is left. So all shards hold almost equally many slots, and when
one is added or removed, few documents move. The table has a fixed size; it is
joined as a broadcast, and a document's slot is the hash of its key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.llm.text import packed_columns
from voyagelog.session import load_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot; ``size`` is a prime number larger than the number of shards."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) < size:
        raise ValueError("shards need different names, at least one, and fewer than the table has slots")
    digests = [hashlib.sha256(x.encode()).digest() for x in shards]
    at = [int.from_bytes(x[:8], "little") % size for x in digests]
    skip = [int.from_bytes(x[8:16], "little") % (size - 1) + 1 for x in digests]
    owner = [-1] * size
    for claimed in range(size):
        shard = claimed % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + skip[shard]) % size
        owner[at[shard]] = shard
    return owner


def place_documents(docs: DataFrame, keys: Sequence[str] = ("doc_id", "text"), shards: Sequence[str] = SHARDS,
                    size: int = TABLE_SIZE, output: str = "placement") -> DataFrame:
    """``docs`` with a struct column ``output``, which replaces one of that name of ``slot`` and ``shard``.

    The same values of ``keys`` always go to the same slot. The default takes the text
    along, so that many rows under one id, or without one, spread over all shards;
    exact repeats of a row stay together. All rows and other columns are kept.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    table = (docs.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
             .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))
    packed = docs.select(F.struct("*").alias("doc"), F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int").alias("at"))
    return (packed.join(F.broadcast(table), F.col("at") == F.col("slot"))
            .select(*packed_columns(docs, output), F.struct("slot", "shard").alias(output)))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Slot and shard of every document."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return place_documents(docs).select("doc_id", "placement.*")
