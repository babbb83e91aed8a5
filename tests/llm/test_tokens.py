"""Token ids, their files and packed sequences: exact round trips."""

from __future__ import annotations

import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import prose

from voyagelog.llm import packing as P
from voyagelog.llm import simple8b, tokens
from voyagelog.llm.token_files import TOKENIZER, read_token_files, write_token_files
from voyagelog.session import scratch_path

PARTS = ["a", "The", "b's", " ", "  ", "\n", "\n\n", "\t", "\x85", "\xa0", "1", "é", "́", "<|endoftext|>", ".", "!!", "\x1c", "\r\n",
         "ß", "Σ", "İ", "क़", "'", "-", "字", "_", "　", "\x00", "½"]


@pytest.mark.parametrize("file, split, spell", [(P.TOKENIZER, tokens.split_at_spaces, tokens.in_lower_case),
                                                (TOKENIZER, tokens.split_before_spaces, tokens.with_space_mark)])
def test_ids_by_piece_equal_those_of_the_whole_text(tokenizers, file, split, spell):
    cache, rng = tokens.PieceCache(os.path.join(tokenizers, file), split, spell), random.Random(1)
    letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ", k=rng.randrange(1, 30))) for _ in range(3000)]
    accents = ["".join(rng.choices("aeinrstAEÀÉÖØßàäçéíñóöøúüýÿ", k=rng.randrange(1, 20))) for _ in range(3000)]
    for text in [prose(rng), " ".join(accents), " ".join(map(chr, range(1, 0x250))), " ".join(letters), ", ".join(letters), "\n".join(letters),
                 *("".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(3000))]:
        ids = np.frombuffer(cache.ids([text])[0], "<u4").tolist()
        assert ids == cache.tokenizer.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60_000), st.integers(0, 2**64 - 1), st.just(0)), max_size=300), st.integers(1, 40))
def test_coded_values_round_trip(values, repeats):
    array = np.array(values * repeats, np.uint64)
    words, blocks = simple8b.encode(array)
    assert (simple8b.decode(words) == array).all() and len(blocks) == -(-len(array) // simple8b.BLOCK)
    first = len(array) // 3
    assert (simple8b.decode_range(words, blocks, first, len(array) // 2) == array[first:first + len(array) // 2]).all()


def test_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizers):
    path, file = scratch_path(spark, "test-tokens"), os.path.join(tokenizers, TOKENIZER)
    write_token_files(odd_docs, path, file)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    plain = tokens.PieceCache(file, lambda text: [text])
    ids = {(r.doc_id, plain.ids([r.text or ""])[0] + bytes(4)) for r in odd_docs.collect()}
    assert {(r.doc_id, bytes(r.ids)) for r in got} == ids and len(got) == odd_docs.count()
    assert [r.doc_id or 0 for r in got] == sorted(r.doc_id or 0 for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    path = scratch_path(spark, "test-tokens")
    write_token_files(no_docs, path, file)
    assert read_token_files(spark, path).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        places = np.cumsum([0, *(rng.randrange(1, 9) for _ in range(rng.randrange(1, 12)))])
        penalties = np.array([rng.choice([0, 2, 5]) for _ in places])
        cost = {0: 0}
        for j in range(1, len(places)):
            cost[j] = penalties[j] + min(cost[i] + P.padding(int(places[j] - places[i]), 16) for i in range(j) if places[j] - places[i] <= 16)
        cuts = P.choose_cuts(places, penalties, 16)
        penalty = dict(zip(places.tolist(), penalties.tolist(), strict=True))
        found = sum(P.padding(b - a, 16) + penalty[b] for a, b in pairwise(cuts))
        assert found == cost[len(places) - 1] and cuts[0] == 0 and cuts[-1] == places[-1]


def test_sentences_are_told_by_the_pieces_of_a_text(tokenizers):
    cache, rng = tokens.PieceCache(os.path.join(tokenizers, P.TOKENIZER), tokens.split_at_spaces, tokens.in_lower_case), random.Random(4)
    texts = ["", "a.", "a. ", "a.\n", "\n\na", "a  b.  c\n.\n", "x <|endoftext|> b. c\nd", prose(rng),
             *("".join(rng.choices([*PARTS, ". ", "? "], k=rng.randrange(14))) for _ in range(1000))]
    wanted = []
    for text in texts:
        sentences = [len(x) // 4 for x in cache.ids(re.split(r"(?<=[.!?])[ \n]+|\n+", text))]
        wanted.append((cache.ids([text])[0], set(np.cumsum(sentences)[:-1].tolist())))
    assert [(ids, set(ends)) for ids, ends in (P.sentence_ids(cache, x) for x in texts)] == wanted


def test_every_token_lies_in_one_piece(spark, odd_docs, no_docs, tokenizers, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 1 << 15)
    rng = random.Random(3)
    many = spark.createDataFrame([(i, prose(rng, words=rng.randrange(1, 900))) for i in range(300)], "doc_id long, text string")
    file = os.path.join(tokenizers, P.TOKENIZER)
    plain = tokens.PieceCache(file, lambda text: [text])
    for docs in (many, odd_docs):
        pieces, sequences, texts = P.pack_documents(docs, file).collect(), {}, {}
        for r in pieces:
            assert len(r.ids) == 4 * r.length > 0
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
            texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
        for parts in sequences.values():
            parts.sort()
            assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(n for _, n in parts) <= P.LENGTH
        if docs is many:
            want = {r.doc_id: plain.ids([r.text])[0] + P.END_ID.to_bytes(4, "little") for r in docs.collect()}
            assert {d: b"".join(x for _, x in sorted(parts)) for (d, _), parts in texts.items()} == want
            tokens_in = sum(r.length for r in pieces)
            padded = sum(P.padding(sum(n for _, n in parts)) for parts in sequences.values())
            assert padded < 0.06 * tokens_in                 # most of it behind the last sequence of each task
        assert sum(r.length for r in pieces) == sum(len(plain.ids([r.text or ""])[0]) // 4 + 1 for r in docs.collect())
    assert P.pack_documents(no_docs, file).count() == 0
