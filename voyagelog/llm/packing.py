"""Packing token ids of documents into sequences of a fixed length, in order.

Documents stand one behind the other, each with its end id. Where one sequence ends
and the next begins is chosen by dynamic programming over the places where a cut
is allowed: behind a document for free, behind a sentence at a penalty, and every
``STEP`` tokens inside a very long sentence at a higher one. The cost of a sequence is
its padding. As padding grows by one with each token that a start moves on, the
best start for each end is at the head of a monotone queue, and the work grows with
the number of places, not with its square.

Each task packs a range of ids as a stream, about ``BLOCK`` tokens at a time.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.llm.tokens import PieceCache, in_lower_case, piece_cache, split_at_spaces
from voyagelog.session import load_table

TOKENIZER = "word_bpe_49k.json"
LENGTH = 2048
END_ID = 1
SENTENCE_PENALTY = 4
INSIDE_PENALTY = 64
STEP = 256
BLOCK = 1 << 20
#: Sequences at the end of a block that are packed again with the next one.
AGAIN = 8

_SENTENCE_END = re.compile(r"(?<=[.!?])[ \n]+|\n+")
#: Last characters of the pieces behind which a sentence ends.
_STOPS = frozenset(".!?\n")


def padding(length: int, full: int = LENGTH) -> int:
    """A sequence whose length is a power of two needs none."""
    return 0 if length & (length - 1) == 0 else full - length


def choose_cuts(places: np.ndarray, penalties: np.ndarray, full: int = LENGTH) -> list[int]:
    """The cheapest increasing choice of ``places`` from the first to the last, at most ``full`` apart.

    ``places`` increase by at most ``full``; the first is where the first sequence begins.
    """
    at, penalty = places.tolist(), penalties.tolist()
    exact: dict[int, list[int]] = {}
    power = 1
    while power < full:
        before = np.searchsorted(places, places - power)
        for i in np.flatnonzero(places[before] == places - power).tolist():
            exact.setdefault(i, []).append(int(before[i]))
        power *= 2
    cost, came_from = [0] * len(at), [0] * len(at)
    queue = deque([0])                          # by rising cost[i] + at[i]
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - full:
            queue.popleft()
        best = queue[0]
        least = cost[best] + full - here + at[best]
        for i in exact.get(j, ()):
            if cost[i] < least:
                least, best = cost[i], i
        cost[j], came_from[j] = least + penalty[j], best
        height = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= height:
            queue.pop()
        queue.append(j)
    chosen, j = [at[-1]], len(at) - 1
    while j:
        j = came_from[j]
        chosen.append(at[j])
    return chosen[::-1]


def sentence_ids(cache: PieceCache, text: str) -> tuple[bytes, list[int]]:
    """Token ids of a text, and how many of them stand before the end of each sentence but the last."""
    if cache.special.search(text):
        sentences = cache.ids(_SENTENCE_END.split(text))
        return b"".join(sentences), [x // 4 for x in accumulate(map(len, sentences[:-1]))]
    pieces = text.replace("\n", " \n ").split(" ")
    found = cache.ids_by_piece(pieces)
    before = list(accumulate(map(len, found)))
    return b"".join(found), [x // 4 for piece, x in zip(pieces[:-1], before, strict=False) if piece[-1:] in _STOPS]


class _Stream:
    """The documents of a task that aren't packed yet."""

    def __init__(self) -> None:
        self.keys: list = []            # of documents
        self.lengths: list[int] = []    # of documents, in all
        self.done = 0                   # tokens of the first document already packed
        self.ids = bytearray()          # what is left to pack
        self.places: list[int] = [0]
        self.penalties: list[int] = [0]

    def add(self, key, ids: bytes, sentence_ends: list[int]) -> None:
        begin = at = len(self.ids) // 4
        self.ids += ids
        self.ids += END_ID.to_bytes(4, "little")
        for end in (*sentence_ends, len(ids) // 4 + 1):
            end += begin
            if end > at:
                if end > at + STEP:
                    inside = range(at + STEP, end, STEP)
                    self.places += inside
                    self.penalties += [INSIDE_PENALTY] * len(inside)
                self.places.append(end)
                self.penalties.append(SENTENCE_PENALTY)
                at = end
        self.penalties[-1] = 0
        self.keys.append(key)
        self.lengths.append(at - begin)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces as ``key, start, length, ids, document's length, sequence, offset``; sequences count from 0."""
        cuts = choose_cuts(np.array(self.places), np.array(self.penalties))
        if not last:
            cuts = cuts[:max(1, len(cuts) - AGAIN)]
        begins = np.concatenate(([0], np.cumsum(self.lengths))) - self.done
        data, doc = bytes(self.ids), 0
        for sequence, (at, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            begin = at
            while at < end:
                while begins[doc + 1] <= at:
                    doc += 1
                stop = min(end, int(begins[doc + 1]))
                yield (self.keys[doc], at - int(begins[doc]), stop - at, data[4 * at:4 * stop], self.lengths[doc],
                       sequence, at - begin)
                at = stop
        kept = cuts[-1]
        doc = int(np.searchsorted(begins, kept, "right")) - 1
        self.done = kept - int(begins[doc]) if doc < len(self.keys) else 0
        self.keys, self.lengths = self.keys[doc:], self.lengths[doc:]
        first = bisect_right(self.places, kept)
        self.places = [0, *(x - kept for x in self.places[first:])]
        self.penalties = [0, *self.penalties[first:]]
        del self.ids[:4 * kept]


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   order: Sequence[Column] = ()) -> DataFrame:
    """Pieces of documents in sequences of at most ``LENGTH`` tokens.

    ``id_col, start, length, ids, doc_tokens, sequence_id, offset``: ``length`` tokens
    of a document from its token ``start``, as little-endian unsigned 32-bit ``ids``,
    lie in a sequence from ``offset``. Every token, the end ids included, lies in one
    piece. Documents follow by ``order`` and then by id, null first; repeated rows are documents of
    their own, and a null text is an empty one, of which only the end id is packed.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(tokenizer_file, split_at_spaces, in_lower_case)
        stream, sequences, key = _Stream(), TaskContext.get().partitionId() << 40, None

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequences
            pieces = list(stream.pack(last))
            columns = [list(x) for x in zip(*pieces, strict=True)] or [[] for _ in names]
            columns[5] = [sequences + x for x in columns[5]]
            sequences = columns[5][-1] + 1 if pieces else sequences
            types = [key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            key = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                stream.add(doc, *sentence_ids(cache, text.as_py() or ""))
                if len(stream.ids) >= 4 * BLOCK:
                    yield packed(last=False)
        if stream.keys:
            yield packed(last=True)

    first = [f"_order_{i}" for i in range(len(order))]
    by = [*map(F.col, first), F.col(id_col), F.xxhash64(text_col)]
    return (docs.select(id_col, text_col, *(x.alias(c) for x, c in zip(order, first, strict=True)))
            .repartitionByRange(*by).sortWithinPartitions(*by).select(id_col, text_col)
            .mapInArrow(pack, f"`{id_col}` {key_type}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece.

    ``tokenizers`` is the folder with the tokenizer's file, by default the one that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack_documents(load_table(spark, root, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
