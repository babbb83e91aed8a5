"""Near-duplicate documents and lines, against brute force."""

from __future__ import annotations

import random

import xxhash
from made_up import prose
from voyagelog.llm import simhash as S


def _components(nodes, linked):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    order = sorted(root)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {x: find(x) for x in root}


def _plain_simhash(text):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + 3]), 42) for i in range(n)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > n)


def test_fingerprints_equal_the_definition():
    rng = random.Random(1)
    for text in [None, "", " \n", "One", "One two", "É TWO\x0bthree", "a a a a a", *(prose(rng, words=n) for n in (3, 4, 90))]:
        assert S.simhash(text) % 2**64 == _plain_simhash(text)


def test_all_close_fingerprints_are_found(spark):
    rng = random.Random(2)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(25):
        base = rng.getrandbits(64)
        prints.add(base - (1 << 64) if base >> 63 else base)
        for _ in range(5):
            other = base
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                other ^= 1 << bit
            prints.add(other - (1 << 64) if other >> 63 else other)
    near = lambda a, b: bin((a ^ b) % 2**64).count("1") <= 3
    df = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    got = {frozenset((r.a, r.b)) for r in S.close_fingerprints(df).collect()}
    assert got == {frozenset((a, b)) for a in prints for b in prints if a < b and near(a, b)}


def test_comparing_fingerprints_sends_no_table_to_every_task(spark, tmp_path, capsys):
    spark.range(100).toDF("fingerprint").write.parquet(str(tmp_path / "prints"))
    S.close_fingerprints(spark.read.parquet(str(tmp_path / "prints"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_document_groups_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = [prose(rng, words=150) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(texts[:4])]
    for k in range(30):                                      # copies with one word changed
        words = texts[k % 6].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((200 + k, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "  ")]
    got = {r.doc_id: r for r in S.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: _plain_simhash(t) for i, t in rows}
    want = _components(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 10
    odd = S.simhash_groups(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.component_id is not None for r in odd)
    assert S.simhash_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = S.distinct_documents(odd_docs)
    assert kept.schema.names == odd_docs.schema.names
    groups = S.simhash_groups(odd_docs)
    assert kept.count() == groups.select("fingerprint").distinct().count()      # none of them are close
    assert S.distinct_documents(no_docs).count() == 0
