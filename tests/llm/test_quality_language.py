"""Quality rules and language identification."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from made_up import prose
from pyspark.sql import functions as F

from voyagelog.llm import language_id as L
from voyagelog.llm import quality as Q


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(1)
    for _ in range(300):
        tokens = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(12))]
        windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert Q.repeated_words(tokens) == len(covered)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choices(["a", "word ", "\n", "\n\n", " ", "#", "*|", "é", "\U0001F600", "\t", "\xa0", "line\n", "<b>"], k=rng.randrange(60)))
             for _ in range(300)]
    got = Q.quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))).collect()
    for r in got:
        tokens, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", r.text), set(), 0
        for line in r.text.split("\n"):
            repeated += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
            seen.add(line)
        assert (r.quality.n_words, r.quality.word_chars) == (len(tokens), sum(map(len, tokens)))
        assert (r.quality.n_symbols, r.quality.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text)), repeated)


def test_distance_bounds():
    assert Q.distance(np.array([1, 0]), np.array([0, 1])) == 1
    assert Q.distance(np.array([1, 2]), np.array([2, 4])) == pytest.approx(0, abs=1e-9)
    assert Q.distance(np.zeros(2), np.array([1, 1])) == 1


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(2)
    clean = [(i, prose(rng, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(80)]
    # Made-up junk: shouting, symbols behind every word, a list without common words, one phrase over and over.
    junk = [(100, prose(rng).upper().replace(" ", "!! "), "en"), (101, prose(rng).replace(" ", "### "), None),
            (102, " | ".join(f"zzq{i}x" for i in range(90)), "en"), (103, "again and again " * 60, "en")]
    got = Q.quality_rules(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in got.where("quality.kept").collect()}
    assert kept == {r[0] for r in clean}


def test_rare_languages_keep_their_clean_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng), "en") for i in range(2000)] + [(3000 + i, prose(rng, "de"), "de") for i in range(19)]
    rows += [(4000 + i, prose(rng, "de").replace("e", "ø"), "xx") for i in range(3)]      # too few for a reference
    # Made-up junk: shouting in a language with a reference, one phrase over and over in one without.
    rows += [(5000, prose(rng, "de").upper().replace(" ", "!! "), "de"), (5001, "again and again " * 60, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(Q.language_references(docs)) == {"de", "en"}
    dropped = {r.doc_id for r in Q.quality_rules(docs).where("NOT quality.kept").collect()}
    assert dropped == {5000, 5001}


def test_quality_of_odd_rows(odd_docs, no_docs):
    got = Q.quality_rules(odd_docs)
    assert got.columns == [*odd_docs.columns, "quality"] and got.count() == odd_docs.count()
    empty = got.where("coalesce(trim(text), '') = ''").select("quality.*").collect()
    assert all(r.n_words == 0 and r.base_failed and not r.kept for r in empty)
    assert Q.quality_rules(no_docs).count() == 0


def test_code_lengths_are_those_of_a_plain_coder():
    data = [("en", "the then other"), ("de", "der dann und")]
    grams = []
    for lang, text in data:
        full = L.START + text.encode()
        for gram, n in Counter(full[i:i + 4] for i in range(len(full) - 3)).items():
            grams.append((lang, int.from_bytes(gram, "big"), n))
    model = L.build_model(pd.DataFrame(grams, columns=["lang", "gram", "n"]))

    def plain(lang: str, text: str) -> float:
        full, known = L.START + text.encode(), L.START + dict(data)[lang].encode()

        def bits(context: bytes, byte: int) -> float:
            seen = Counter(known[i] for i in range(3, len(known)) if known[:i].endswith(context))
            total, kinds = sum(seen.values()), len(seen)
            if seen[byte]:
                return -np.log2(seen[byte] / (total + kinds))
            escape = -np.log2(kinds / (total + kinds)) if total else 0.0
            return escape + (bits(context[1:], byte) if context else 8.0)

        return sum(bits(full[i - 3:i], full[i]) for i in range(3, len(full)))

    for text in ("the other", "und der", "xyz", "then"):
        assert L.code_lengths(model, text) == pytest.approx([plain(x, text) for x in model.languages], rel=1e-5)


def test_held_out_texts_get_their_language(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(prose(rng, lang, 30), lang) for lang in ("en", "de") for _ in range(60)]
    model = L.learn_languages(spark.createDataFrame(rows[::2], "text string, lang string"))
    held = spark.createDataFrame(rows[1::2], "text string, lang string")
    got = held.select("lang", L.predict_language(held.text, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 0.95 * len(got)
    odd = odd_docs.select("text", L.predict_language(odd_docs.text, model).alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.p.score <= 1 for r in odd)
    nothing = L.learn_languages(no_docs)
    assert {r.p.lang_pred for r in held.select(L.predict_language(held.text, nothing).alias("p")).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    rng = random.Random(6)
    rows = []
    for i in range(130):                                     # made-up languages with syllables of their own
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        rows += [(" ".join("".join(rng.choices(syllables, k=2)) for _ in range(60)), f"x{i}") for _ in range(2)]
    model = L.learn_languages(spark.createDataFrame(rows[::2], "text string, lang string"))
    assert len(model.languages) == 130
    assert all(model.languages[L.code_lengths(model, text).argmin()] == lang for text, lang in rows[1::2])


def test_long_languages_are_learned_from_a_sample(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(prose(rng, words=50), "en") for _ in range(800)] + [(prose(rng, "de", 50), "de") for _ in range(10)]
    rows += [("x " * 200_000, "xx"), (None, "en"), ("no label", None)]
    monkeypatch.setattr(L, "TRAINING_BYTES", 50_000)
    table = spark.createDataFrame(rows, "text string, lang string")
    got = L.training_texts(table).groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()
    sizes = {r.lang: r.n for r in got}
    assert set(sizes) == {"en", "de", "xx"} and 35_000 < sizes["en"] < 65_000
    assert sizes["de"] == sum(len(t) for t, lang in rows if lang == "de")
    assert L.training_texts(table).count() == L.training_texts(table.repartition(5)).count()


def test_held_out_documents_teach_nothing(spark, tmp_path):
    rng = random.Random(8)
    held_out = [i for i in range(90) if zlib.crc32(str(i).encode()) % 3 == 1]
    rows = [(i, prose(rng, words=30), "only held out" if i in held_out else "en") for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = L.document_languages(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got if r.held_out) == held_out and {r.lang_pred for r in got} == {"en"}
