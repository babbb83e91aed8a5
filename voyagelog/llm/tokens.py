"""Token ids of whole texts by a public tokenizer, computed once per distinct word.

Most of a tokenizer's time goes into merging the pieces of words it has met before.
A text is cut where its tokenizer would cut it anyway, and each piece's ids are
kept by the Python worker for the tasks that follow. Ids are the same as those of
the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import islice
from string import punctuation
from struct import pack
from unicodedata import normalize

from tokenizers import Tokenizer

#: Spark already runs one task on each core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Pieces kept by one worker, about 200 bytes each.
KEPT_PIECES = 1_000_000

_CUT = re.compile(r"(?=[ \n][\w!-~])")
_NO_CUT = re.compile(r"[ \n](?![\w!-~])|\x00")


def split_at_spaces(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


def split_before_spaces(text: str) -> list[str]:
    """Pieces for byte-level tokenizers, which put a single space with the word behind it.

    A cut before a blank or line feed is safe if a visible character follows:
    such a tokenizer always begins anew at the last white space before a word.
    """
    if _NO_CUT.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")


#: Bytes that aren't visible characters, which byte-level models write as the letters from U+0100 on.
_HIDDEN_BYTES = {byte: 0x100 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def with_space_mark(word: str) -> str:
    """A plain word as byte-level models know it, which write each byte as a visible character."""
    return word.replace(" ", "\u0120") if word.isascii() else word.encode().decode("latin-1").translate(_HIDDEN_BYTES)


def in_lower_case(word: str) -> str:
    """A plain word as the byte-level models of tokenizers in lower case know it."""
    return with_space_mark(word.lower())


#: Letters that no normal form changes, of most western languages.
_PLAIN_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


class PieceCache:
    """Ids by piece, as little-endian unsigned 32-bit numbers.

    With ``spell``, plain words go straight to the tokenizer's model, spelled as it knows them.
    That takes a fraction of the time, as nothing in them needs a normal form or a cut.
    """

    def __init__(self, path: str, split: Callable[[str], list[str]], spell: Callable[[str], str] | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spell = self.tokenizer.model, spell
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.cut = split
        self.known: dict[str, bytes] = {"": b""}

    def split(self, text: str) -> list[str]:
        """Special tokens end what stands before them, so a text with one stays whole."""
        return [text] if self.special.search(text) else self.cut(text)

    def parts(self, piece: str) -> tuple[str, ...]:
        """A word and the punctuation behind it, which tokenizers keep apart, so that each word is encoded once.

        A letter that lower case or normal form turns into one with a loose accent isn't kept apart.
        """
        word = piece.rstrip(punctuation)
        if len(word) == len(piece) or not word or self.special.search(piece):
            return (piece,)
        return (word, piece[len(word):]) if normalize("NFC", word[-1]).lower()[-1].isalpha() else (piece,)

    def learn(self, pieces: Iterable[str]) -> None:
        """Add the ids of new pieces."""
        known, new, parts = self.known, set(), {}
        for piece in pieces:
            if piece.isalpha():                              # nothing to keep apart
                new.add(piece)
            else:
                parts[piece] = self.parts(piece)
                new.update(parts[piece])
        whole = []
        for word in new.difference(known):
            if self.spell and _PLAIN_WORD.fullmatch(word):
                ids = [x.id for x in self.model.tokenize(self.spell(word))]
                known[word] = pack(f"<{len(ids)}I", *ids)
            else:
                whole.append(word)
        for part, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
            ids = found.ids
            known[part] = pack(f"<{len(ids)}I", *ids)
        for piece, (first, *rest) in parts.items():
            if rest:
                known[piece] = known[first] + known[rest[0]]

    def ids(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text."""
        pieces = [self.split(x) for x in texts]
        new = set().union(*pieces).difference(self.known)
        if new:
            self.learn(new)
        found = [b"".join(map(self.known.__getitem__, x)) for x in pieces]
        self.make_room()
        return found

    def ids_by_piece(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of a text without special tokens."""
        known = self.known
        found = list(map(known.get, pieces))
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            self.learn({pieces[i] for i in new})
            for i in new:
                found[i] = known[pieces[i]]
            self.make_room()
        return found

    def make_room(self) -> None:
        """Forget half of the pieces if there are too many."""
        if len(self.known) > KEPT_PIECES:
            self.known = dict(islice(self.known.items(), KEPT_PIECES // 2))     # pieces met early are the frequent ones


_CACHES: dict[tuple, PieceCache] = {}


def piece_cache(path: str, split: Callable[[str], list[str]], spell: Callable[[str], str]) -> PieceCache:
    """This worker's cache for a tokenizer file."""
    if (path, split.__name__) not in _CACHES:
        _CACHES[path, split.__name__] = PieceCache(path, split, spell)
    return _CACHES[path, split.__name__]
