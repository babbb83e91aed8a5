"""Source mixing, placement on shards, fingerprints and licence texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from made_up import prose
from pyspark.sql import functions as F

from voyagelog.llm import fingerprints as H
from voyagelog.llm import licenses as C
from voyagelog.llm import mixing as M
from voyagelog.llm import sharding as R


def _targets(sizes: dict, weights, share, most):
    """Share out by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        open_ -= over
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["hot"] * 5 + ["b", "é", "", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = M.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r.mix.size == len(r.text.split()) and 0 <= r.mix.copies <= 2
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
    want = _targets(sizes, M.WEIGHTS, M.SHARE, M.MAX_COPIES)
    for r in got:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2
    again = M.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.mix.copies) for r in again} == {(r.doc_id, r.mix.copies) for r in got}


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 1.6).otherwise(0.4).alias("liking"))
    mixed = M.mix_sources(docs, preference=F.col("liking"), share=0.5)
    share = {r.liking: r.share for r in mixed.groupBy("liking").agg(F.avg("mix.copies").alias("share")).collect()}
    assert share[1.6] == pytest.approx(0.8, abs=0.04) and share[0.4] == pytest.approx(0.2, abs=0.04)


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = M.mix_sources(odd_docs)
    assert got.columns == [*odd_docs.columns, "mix"] and got.count() == odd_docs.count()
    assert got.where("mix.copies IS NULL OR mix.copies > 2").count() == 0
    assert M.mix_sources(no_docs).count() == 0


def test_table_is_even_and_few_documents_move():
    names = [f"s{i}" for i in range(10)]
    before, after = R.lookup_table(names, 5003), R.lookup_table(names[:-1], 5003)
    slots = Counter(before)
    assert max(slots.values()) - min(slots.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.15 * 5003
    with pytest.raises(ValueError):
        R.lookup_table(["a", "a"])


def test_placement_of_odd_rows(odd_docs, no_docs):
    got = R.place_documents(odd_docs).select("text", "doc_id", "placement.*").collect()
    owners = R.lookup_table()
    assert len(got) == odd_docs.count() and all(r.shard == R.SHARDS[owners[r.slot]] for r in got)
    assert R.place_documents(no_docs).count() == 0


def test_fingerprints_tell_edits_from_other_texts(odd_docs, no_docs):
    rng = random.Random(2)
    text, other = prose(rng, words=400), prose(rng, words=400)
    edited = text[: 3 * len(text) // 4] + other[: len(text) // 4]
    inserted = "A few new words. " + text
    mark = H.tree_fingerprint
    assert mark(text) == mark(str(text)) and mark(text) != mark(text + " ") and mark(None) == mark("")
    assert H.likeness(mark(text), mark(edited)) > 0.6 and H.likeness(mark(text), mark(inserted)) > 0.9
    assert H.likeness(mark(text), mark(other)) < 0.2 and H.likeness(mark(text), mark(text)) == 1
    left, right = H.differing_leaves(mark(text), mark(inserted))
    assert len(left) <= 2 and 1 <= len(right) <= 6
    odd = odd_docs.select("text", H.fingerprint(F.col("text")).alias("f")).select(
        "text", "f", H.fingerprint_likeness(F.col("f"), F.col("f")).alias("same")).collect()
    assert all(r.f == mark(r.text) and r.same == 1 for r in odd)
    assert no_docs.select(H.fingerprint(F.col("text"))).count() == 0


def test_licence_texts_and_notices(spark, odd_docs, no_docs):
    mit = dict(reversed(C.KNOWN_TEXTS[:3]))["MIT"]
    rows = [(1, f"The MIT Licence\n\nCopyright (c) 2021 Somebody Made Up\n\n{mit}"), (2, f"Copyright 2020 A. B.\n{mit.upper().replace('.', ' ;')}"),
            (3, f"{mit} And one more word."), (4, "Some text.\nLicensed under CC-BY-NC 4.0\nreleased under the MIT licence"), (5, None)]
    got = {r.doc_id: r.licenses for r in C.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}
    assert got[4].notices == ["CC-BY-NC-4.0", "MIT"] and got[3].notices == []
    assert C.scan_licenses(odd_docs).count() == odd_docs.count() and C.scan_licenses(no_docs).count() == 0


def test_common_forms_of_licence_texts(spark):
    long = dict(reversed(C.full_texts()))
    known = {name: text for name, text in reversed(C.KNOWN_TEXTS) if len(text) > 200}
    gpl, apache = long["GPL-2.0-only"], long["Apache-2.0"]
    bsd = known["BSD-3-Clause"].replace("the copyright holder nor", "Made Up Inc. nor")
    rows = [("Apache-2.0", apache), ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. B.")),
            ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", 1)),
            *((name, " ".join(long[name].split(" "))) for name in ("GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0")),
            ("MIT", f"The MIT License\n\nCopyright (c) Somebody Made Up\nAll rights reserved.\n\n{known['MIT']}"), ("MIT", f"Copyright Somebody Made Up\n\n{known['MIT']}"),
            ("BSD-3-Clause", f"Copyright (c) 2020, Made Up Inc.\nAll rights reserved.\n\n{bsd}"), ("BSD-2-Clause", "BSD License\n" + known["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* ")),
            (None, apache + "\nAnd one more line."), (None, "The MIT License"), (None, "Copyright holders and their rights.")]
    docs = spark.createDataFrame(rows, "want string, text string")
    assert [(r.want, r.license) for r in C.scan_licenses(docs).select("want", "licenses.license").collect()] == [(w, w) for w, _ in rows]


def test_a_column_named_like_the_result_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "old")], "doc_id long, text string, source string, Mix string")
    for name, add in (("mix", M.mix_sources), ("placement", R.place_documents), ("licenses", C.scan_licenses)):
        got = add(docs.withColumnRenamed("Mix", name))
        assert got.columns == ["doc_id", "text", "source", name] and dict(got.dtypes)[name].startswith("struct")


def test_extra_copies_follow_the_ranking(spark):
    # Made-up documents of two sources, sized from 1 to 40 words.
    rng = random.Random(11)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice("ab")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    key = F.xxhash64(F.lit(M.SEED), "doc_id", "text")
    mixed = M.mix_sources(docs, weights=(3.0, 2.0), share=1.2).select("doc_id", "source", "mix.*", F.xxhash64(key).alias("draw")).collect()
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        expected = own[0].target / own[0].source_size
        whole, part = int(expected), expected % 1
        chance = {r.doc_id: (((r.draw % 2**64) >> 12) + 0.5) / 2**52 for r in own}
        ranking = sorted(own, key=lambda r: chance[r.doc_id] / (1 - chance[r.doc_id]) * (1 - part) / part)
        left, front = own[0].target - whole * own[0].source_size, []
        while ranking and ranking[0].size <= left:
            left -= ranking[0].size
            front.append(ranking.pop(0).doc_id)
        extra = {r.doc_id for r in own if r.copies == whole + 1}
        assert {r.copies for r in own} <= {whole, whole + 1} and set(front) <= extra
        closing = [r for r in ranking if r.doc_id in extra]
        best = min(abs(r.size - left) for r in ranking)
        assert [abs(r.size - left) for r in closing] == ([best] if best < left else [])
