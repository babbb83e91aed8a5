"""Token-id files: a corpus as integers, in order, coded by ``voyagelog.llm.simple8b``.

A dataset is a folder of Parquet files that Spark writes and commits. Each row is a
run of whole documents: ``shard`` and ``first_id`` place it (shards follow in order,
``first_id`` counts ids from the start of the shard), ``doc_ids`` and ``doc_tokens``
list its documents, ``words`` holds the coded ids and ``blocks`` the first word of every
4,096 ids. A reader can take whole runs or a few ids of one document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.llm import simple8b
from voyagelog.llm.tokens import piece_cache, split_before_spaces, with_space_mark
from voyagelog.session import load_table, scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: A run ends with the document that brings it to so many ids.
RUN_IDS = 1 << 18


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, end each with ``END_ID`` and write them to the new folder ``path`` by rising id.

    Null ids come first. Repeated rows are written as often as they occur. A null
    text is an empty one. An empty table gives files without rows.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    names = ["shard", "first_id", "doc_ids", "doc_tokens", "blocks", "words"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(tokenizer_file, split_before_spaces, with_space_mark)
        keys, runs, first = [], [], 0

        def run(key: pa.DataType) -> pa.RecordBatch:
            nonlocal first
            ids = np.frombuffer(b"".join(runs), "<u4")
            words, blocks = simple8b.encode(ids)
            row = [TaskContext.get().partitionId(), first, list(keys), [len(x) // 4 for x in runs], blocks.tolist(),
                   words.astype("<u8").tobytes()]
            first += len(ids)
            keys.clear()
            runs.clear()
            types = [pa.int64(), pa.int64(), pa.list_(key), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        size = 0
        for batch in batches:
            key = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(doc)
                runs.append(cache.ids([text.as_py() or ""])[0] + END_ID.to_bytes(4, "little"))
                size += len(runs[-1]) // 4
                if size >= RUN_IDS:
                    yield run(key)
                    size = 0
        if runs:
            yield run(key)

    order = [F.col(id_col), F.xxhash64(text_col)]
    (docs.select(id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, f"shard long, first_id long, doc_ids array<{key_type}>, doc_tokens array<long>, "
                         "blocks array<long>, words binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, ids``: every document's ids (little-endian unsigned 32-bit) and how many stand before them."""
    runs = spark.read.parquet(path)
    key_type = runs.schema["doc_ids"].dataType.elementType.simpleString()
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = runs.groupBy("shard").agg(F.sum(tokens).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, words in zip(*(batch.column(i) for i in range(4)), strict=True):
                ids = simple8b.decode(np.frombuffer(words.as_py(), "<u8")).astype("<u4").tobytes()
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                columns = [keys.values, pa.array(starts + start.as_py()),
                           pa.array([ids[4 * i:4 * j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "ids"])

    # One row for each task that wrote: small enough to send, so that the coded ids aren't shuffled.
    return (runs.join(F.broadcast(shards), "shard").select((F.col("before") + F.col("first_id")).alias("start"), "doc_ids", "doc_tokens", "words")
            .mapInArrow(decode, f"`{id_col}` {key_type}, start long, ids binary"))


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids, read them back, and give each one's place, length and checksum.

    ``tokenizers`` is the folder with the tokenizer's file, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = scratch_path(spark, "token-files")
    write_token_files(load_table(spark, root, "documents"), path,
                      os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
