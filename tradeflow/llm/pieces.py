"""Encode texts piece by piece, so repeated words are tokenised once.

A byte-level BPE tokeniser starts a new word at every single space that stands
between two visible characters. A text can therefore be cut there, and the
pieces encoded on their own give the ids of the whole text. Most pieces repeat,
so a task keeps the ids of the pieces it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

#: A space between two characters that are not white space.
_CUT = re.compile(r" (?<=\S )(?=\S)")

#: Pieces that a worker process remembers (about 150 MB).
MEMORY_PIECES = 700_000
#: Texts whose pieces are held at once.
TEXTS_AT_ONCE = 256

_LOADED: dict[tuple[Callable, str], object] = {}


def in_use(load: Callable[[str], object], file: str) -> object:
    """``load(file)``, kept by the worker process until it needs another one.

    Workers outlive their stage, so the words that earlier tokenisers remember
    would otherwise add up.
    """
    if (load, file) not in _LOADED:
        _LOADED.clear()
        _LOADED[load, file] = load(file)
    return _LOADED[load, file]


def cut(text: str) -> list[str]:
    """The pieces of ``text``, each without the space before it.

    No later piece starts with white space, so the first one is marked by a
    leading space: it is the only one that had none before it in the text.
    """
    pieces = _CUT.split(text)
    pieces[0] = " " + pieces[0]
    return pieces


def restore(piece: str) -> str:
    """The part of the text that a piece stands for."""
    return piece[1:] if piece[0] == " " else " " + piece


class PieceEncoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers.

    ``encode_many`` turns a list of strings into a list of such byte strings.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]]):
        self._encode_many = encode_many
        self._known: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces. A comma or full stop after a letter or digit is a
        word of its own, so such a piece is known once the rest of it is."""
        ended = [p for p in new if p[-1] in ",." and p[-2:-1].isalnum()]
        plain = list(new.difference(ended).union(p[:-1] for p in ended).difference(self._known))
        comma, stop, *found = self._encode_many([",", ".", *map(restore, plain)])
        self._known.update(zip(plain, found))
        self._known.update((p, self._known[p[:-1]] + (comma if p[-1] == "," else stop)) for p in ended)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The packed ids of each text, in order; a null text counts as empty."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            cuts = [cut(text or "") for text in texts[at:at + TEXTS_AT_ONCE]]
            if len(self._known) > MEMORY_PIECES:
                # Frequent pieces came early, so the older half stays.
                self._known = dict(islice(self._known.items(), MEMORY_PIECES // 2))
            self._learn(set(chain.from_iterable(cuts)).difference(self._known))
            for pieces in cuts:
                yield b"".join(map(self._known.__getitem__, pieces))
