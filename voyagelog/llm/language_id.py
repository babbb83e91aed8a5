"""Language identification by prediction with partial matching (PPM).

For each language, counts of which byte follows which context give the length in
bits of the code that an adaptive compressor, frozen after training, would need
for a text. The language with the shortest code wins. Contexts are the last
zero to three bytes. A byte not seen after a context costs an escape, and is then
coded in the next shorter one, down to eight bits for a byte never seen.

Every language is learned, from all its labelled texts or a fair sample of about
``TRAINING_BYTES``. Whatever occurs in these is counted, so code lengths are exact. The model
holds an entry only for what occurs in a language, so further languages take nothing
from the others, and its size is bounded for each language by that of the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.session import load_table

ORDER = 3
#: Labelled text that is learned from for each language; of longer ones a sample by hash. More text hardly changes the counts' proportions.
TRAINING_BYTES = 1 << 23
#: Bytes counted or scored at a time.
BLOCK = 1 << 20
#: Stands before the first byte of a text.
START = b"\n" * ORDER
UNDETERMINED = "und"

_LATIN = re.compile("[A-Za-z]")


@dataclass
class LanguageModel:
    """Entries ``starts[i]`` to ``starts[i + 1]`` of ``langs`` and ``bits`` belong to ``keys[i]``, which stands for a context
    or for a context and the byte after it. A byte takes eight bits plus those of all its keys, see ``_keys``."""

    languages: list[str]
    keys: np.ndarray
    starts: np.ndarray
    langs: np.ndarray
    bits: np.ndarray


def _keys(gram: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the last ``depth`` bytes before the last byte of ``gram``, without and with that byte."""
    part = gram.astype(np.int64) & ((1 << 8 * (depth + 1)) - 1)
    return part >> 8 | (ORDER + 1 + depth) << 32, part | depth << 32


def _windows(data: np.ndarray) -> np.ndarray:
    """Each byte after the first ``ORDER`` with the bytes before it, as one number, oldest byte first."""
    wide = data.astype(np.uint32)
    out = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        out |= wide[ORDER - back:len(wide) - back] << np.uint32(8 * back)
    return out


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each sequence of ``ORDER + 1`` bytes occurs in the texts of a language."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                joined = START + START.join(x.encode("utf-8", "surrogatepass") for x in texts)
                data = np.frombuffer(joined, np.uint8)
                parts = found.setdefault(lang, [])
                for at in range(0, len(data) - ORDER, BLOCK):
                    parts.append(np.unique(_windows(data[at:at + BLOCK + ORDER]), return_counts=True))
                    if len(parts) >= 16:
                        parts[:] = [merge(parts)]
        for lang, parts in found.items():
            if parts:
                grams, n = merge(parts)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    return (labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def build_model(grams: pd.DataFrame) -> LanguageModel:
    """The frozen code lengths from ``lang, gram, n``.

    A context costs its escape. A byte seen after it takes that back and sets its own code length
    in place of the one in the next shorter context, where it was seen as well.
    """
    lang, languages = pd.factorize(grams["lang"], sort=True)
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64)
    if not len(languages):
        return LanguageModel([], np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))
    keys, langs, bits = [], [], []
    size = len(languages)
    for depth in range(ORDER + 1):
        seen, where = np.unique((gram & ((1 << 8 * (depth + 1)) - 1)) * size + lang, return_inverse=True)
        counts, part, of = np.bincount(where, n), seen // size, seen % size
        contexts, where = np.unique((part >> 8) * size + of, return_inverse=True)
        total, kinds = np.bincount(where, counts), np.bincount(where)
        own, escape = -np.log2(counts / (total + kinds)[where]), -np.log2(kinds / (total + kinds))
        shorter = before[1][np.searchsorted(before[0], (part & ((1 << 8 * depth) - 1)) * size + of)] if depth else 8.0
        keys += [contexts // size | (ORDER + 1 + depth) << 32, part | depth << 32]
        langs += [contexts % size, of]
        bits += [escape, own - shorter - escape[where]]
        before = seen, own
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    unique, starts = np.unique(key[order], return_index=True)
    return LanguageModel(list(languages), unique, np.append(starts, len(key)), np.concatenate(langs)[order].astype(np.int32),
                         np.concatenate(bits)[order].astype(np.float32))


def training_texts(labelled: DataFrame) -> DataFrame:
    """``text, lang`` of the labelled rows to learn from, the same ones on every run."""
    labelled = labelled.select("text", "lang").dropna()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)).cast("double")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"), F.min(place).alias("first"))
    drawn = (place * F.col("bytes") < F.lit(float(TRAINING_BYTES << 30))) | (place == F.col("first"))
    return labelled.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang")      # a row for each language, as in the model


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``text``, ``lang``); rows in which either is null don't count."""
    return build_model(count_grams(training_texts(labelled)).toPandas())


def code_lengths(model: LanguageModel, text: str) -> np.ndarray:
    """Bits that ``text`` takes under each language."""
    data = np.frombuffer(START + text.encode("utf-8", "surrogatepass"), np.uint8)
    total = np.full(len(model.languages), 8.0 * (len(data) - ORDER))
    for start in range(0, len(data) - ORDER, BLOCK):
        grams, times = np.unique(_windows(data[start:start + BLOCK + ORDER]), return_counts=True)
        for depth in range(ORDER + 1):
            for keys in _keys(grams, depth):
                at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
                known = model.keys[at] == keys
                first, n = model.starts[at[known]], times[known]
                entries = model.starts[at[known] + 1] - first
                item = np.arange(entries.sum()) + np.repeat(first - np.cumsum(entries) + entries, entries)
                total += np.bincount(model.langs[item], model.bits[item] * np.repeat(n, entries), len(total))
    return total


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score``, the share of the winner if each language is as likely as its code is short.

    A null text, one without a letter, or any text under a model that has learned
    nothing gives ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(text: str | None) -> tuple[str, float]:
        known = shared.value
        if not text or not known.languages or not (_LATIN.search(text) or any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        bits = code_lengths(known, text)
        best = int(bits.argmin())
        return known.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(x) for x in texts], columns=["lang_pred", "score"])

    return predicted(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = load_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
