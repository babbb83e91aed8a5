"""Quality rules: simple base rules, then how far a text's distributions lie from its language.

Two histograms describe a text: the classes of its characters (lower case, upper
case, digits, white space, sentence marks, other marks, letters outside ASCII) and
how often the most common words of a language occur in it. The references are
the same histograms summed over every document of a language. A text is kept
if, for at least one language, the Jensen-Shannon distance of both histograms
from the reference stays below a limit. Short texts give uneven histograms, so
each comparison has a minimum length below which it isn't made.

Every language with enough text of its own gets a reference, however small its
share of the corpus: ``COMMON_WORDS`` words and a few totals, small enough to
send to every task. A text labelled with any other language can't be measured
against its own kind, so it passes on the base rules alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.llm.text import words
from voyagelog.session import load_table

COMMON_WORDS = 40
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Fewer characters or words than these and the histogram isn't compared.
MIN_CHARS_CLASSES = 200
MIN_WORDS_COMMON = 50
#: Largest Jensen-Shannon distance (0 to 1, base 2) from the nearest language. Chance alone sets the common words
#: of a text of n words apart by about one over the root of n, so many times which is allowed on top.
MAX_CLASS_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.22
CHANCE = 1.3
#: A language with fewer labelled documents or words has no reference: a few odd texts would shape it.
MIN_REFERENCE_DOCUMENTS = 10
MIN_REFERENCE_WORDS = 2000
#: Distinct words a task counts before it hands its counts on.
FLUSH_WORDS = 300_000

SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other mark", "other letter")

BASE_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_TYPE = (", ".join(f"{c} long" for c in BASE_FIELDS)
                + ", base_failed boolean, kept boolean, class_distance double, word_distance double, nearest_lang string")


def _class_table() -> np.ndarray:
    """Class of each byte; continuation bytes of UTF-8 fall in a last class that isn't counted."""
    table = np.full(256, CLASSES.index("other mark"), np.uint8)
    for name, chars in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)),
                        ("space", (*range(9, 14), 32)), ("sentence mark", b".,;:!?'\"()-")):
        table[list(chars)] = CLASSES.index(name)
    table[128:192] = len(CLASSES)
    table[192:] = CLASSES.index("other letter")
    return table


CLASS_OF_BYTE = _class_table()


def class_counts(text: str) -> np.ndarray:
    """Characters of ``text`` by class."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.bincount(CLASS_OF_BYTE[data], minlength=len(CLASSES) + 1)[:-1]


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 to 1; an empty histogram lies at 1."""
    if not p.sum() or not q.sum():
        return 1.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(tokens: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more, the first one included."""
    windows = list(zip(*(tokens[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.encode("utf-8", "surrogatepass").split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, dict]:
    """Per language with enough text: character-class counts, its most common words and their counts, over all its documents.

    Rows without a text or language don't count. Each task adds up its own words,
    so what is shuffled is one row per distinct word and task.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def flush() -> pd.DataFrame:
            rows = [(lang, key, n) for lang, counts in found.items() for key, n in counts.items()]
            found.clear()
            return pd.DataFrame(rows, columns=["lang", "item", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts = found.setdefault(lang, Counter())
                counts.update(text.lower().split())
                counts[" documents"] += 1
                counts[" words"] += len(text.split())
                for name, n in zip(CLASSES, class_counts(text).tolist(), strict=True):
                    counts[f" {name}"] += n
            if sum(map(len, found.values())) > FLUSH_WORDS:
                yield flush()
        yield flush()

    # Totals start with a blank, which no word does.
    counts = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
              .mapInPandas(count, "lang string, item string, n long")
              .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    counts = counts.withColumn("total", F.col("item").startswith(" "))
    rank = F.row_number().over(Window.partitionBy("lang", "total").orderBy(F.desc("n"), "item"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).orderBy("lang", "rank").collect()
    totals: dict[str, dict[str, int]] = {}
    common: dict[str, list[tuple[str, int]]] = {}
    for row in top:
        if row.total:
            totals.setdefault(row.lang, {})[row.item[1:]] = row.n
        else:
            common.setdefault(row.lang, []).append((row.item, row.n))
    out = {}
    for lang, t in sorted(totals.items()):
        if t["documents"] >= MIN_REFERENCE_DOCUMENTS and t["words"] >= MIN_REFERENCE_WORDS:
            named = common[lang]
            out[lang] = {"classes": [t[c] for c in CLASSES], "words": [w for w, _ in named],
                         "counts": [n for _, n in named] + [t["words"] - sum(n for _, n in named)]}
    return out


def quality_profile(references: dict[str, dict], max_class_distance: float = MAX_CLASS_DISTANCE,
                    max_word_distance: float = MAX_WORD_DISTANCE):
    """A column function: text and its labelled language to a struct of measures and the verdict ``kept``.

    A null text is an empty one and fails the base rules. Only the base rules apply
    to a text labelled with a language that has no reference, and to all texts if
    none has. A text without a label is measured against every reference.
    """
    known = [(lang, np.array(r["classes"], float), r["words"], np.array(r["counts"], float))
             for lang, r in references.items()]

    def measure(text: str | None, lang: str | None) -> tuple:
        text = text or ""
        tokens = words(text)
        n = len(tokens)
        repeated = repeated_words(tokens)
        base = (n, len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
                repeated_lines(text), repeated)
        failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
        classes, seen = class_counts(text), Counter(text.lower().split())
        total, nearest = sum(seen.values()), (float("inf"), None, None, None)
        for name, class_reference, names, word_reference in known:
            by_class = distance(classes, class_reference) if len(text) >= MIN_CHARS_CLASSES else 0.0
            by_word = 0.0
            if total >= MIN_WORDS_COMMON:
                counts = [seen[w] for w in names]
                by_word = distance(np.array([*counts, total - sum(counts)], float), word_reference)
            worst = max(by_class / max_class_distance, by_word / (max_word_distance + CHANCE / max(1, n) ** 0.5))
            nearest = min(nearest, (worst, name, by_class, by_word))
        good = not known or nearest[0] <= 1 or (lang is not None and lang not in references)
        return *base, failed, good and not failed, nearest[2], nearest[3], nearest[1]

    names = [x.split()[0] for x in PROFILE_TYPE.split(", ")]

    @F.pandas_udf(PROFILE_TYPE)
    def profile(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(*x) for x in zip(texts, langs, strict=True)], columns=names)

    return profile


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  output: str = "quality") -> DataFrame:
    """``docs`` with a struct column of measures and the verdict in ``<output>.kept``.

    Every row stays, repeated ones too; all other columns pass through, whatever
    their names. An existing column named ``output`` is replaced.
    """
    profile = quality_profile(language_references(docs, text_col, lang_col))
    return docs.withColumn(output, profile(F.col(text_col), F.col(lang_col)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = load_table(spark, root, "documents").select("doc_id", "text", "lang")
    return quality_rules(docs).select("doc_id", "quality.*")
