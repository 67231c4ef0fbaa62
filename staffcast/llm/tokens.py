"""Token ids of whole texts, through a cache of the pieces between spaces.

The byte-level tokenizer never joins characters across the border before a
space, unless white space also stands on both sides of that space. So a text
splits at its spaces into pieces whose ids can be looked up one by one; the
rare texts with longer runs of white space, or with special strings, go to the
tokenizer whole. For the same reason pieces not seen before can be encoded
together, as one text, and told apart by the tokens that begin with a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from typing import Any

import numpy as np

RUNS = re.compile(r" (?<!\S )(?!\S)")  # a space between white space or the text's ends


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file: ``path`` itself, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()


class PieceCache:
    """Looks up what a tokenizer makes of each piece, encoding only pieces not seen before.

    ``value`` turns an array of ids into what is kept (their bytes or number),
    ``join`` puts the values of a text's pieces together. ``known`` holds
    values given beforehand; of the rest only what is in use is kept when
    ``limit`` is reached.
    """

    def __init__(self, path: str, value: Callable, join: Callable, known: Mapping[str, Any] | None = None,
                 limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # stands for a space
        self.value, self.join, self.limit = value, join, limit
        self.known = dict(known or {})
        self.cache = dict(self.known)

    def encode(self, texts: list[str]) -> list:
        """Values of texts that are encoded each on its own."""
        return [self.value(np.array(x.ids, "<u4")) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: Iterable[str], together: int = 500) -> dict[str, Any]:
        """Values of distinct pieces as they are after a space."""
        joined, alone = [], []
        for piece in pieces:
            (joined if piece[:1].strip() else alone).append(piece)
        out = dict(zip(alone, self.encode([" " + p for p in alone])))
        lines = [" " + " ".join(joined[i:i + together]) for i in range(0, len(joined), together)]
        for i, line in enumerate(self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(line.ids, "<u4")
            cuts = [*np.flatnonzero(self.spaced[ids]).tolist(), len(ids)]
            values = [self.value(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            out.update(zip(joined[i * together:(i + 1) * together], values, strict=True))
        return out

    def __call__(self, texts: Iterable[str]) -> list:
        """One value per text, in order."""
        texts = list(texts)
        whole = [i for i, t in enumerate(texts) if RUNS.search(t) or any(s in t for s in self.special)]
        out = dict(zip(whole, self.encode([texts[i] for i in whole]))) if whole else {}
        split = {i: t.split(" ") for i, t in enumerate(texts) if i not in out}
        needed = set(chain.from_iterable(p[1:] for p in split.values()))
        if len(self.cache) > self.limit + len(self.known):
            self.cache = self.known | {p: self.cache[p] for p in needed & self.cache.keys()}
        self.cache.update(self.encode_pieces(needed.difference(self.cache)))
        firsts = dict(zip(split, self.encode([p[0] for p in split.values()])))
        look = self.cache.__getitem__
        for i, pieces in split.items():
            out[i] = self.join([firsts[i], *map(look, pieces[1:])])
        return [out[i] for i in range(len(texts))]


_CACHES: dict[tuple, PieceCache] = {}


def piece_cache(key: tuple, make: Callable[[], PieceCache]) -> PieceCache:
    """The worker's own cache for ``key``; it outlives the task that made it."""
    if key not in _CACHES:
        _CACHES.clear()
        _CACHES[key] = make()
    return _CACHES[key]


def slices(texts: list[str], chars: int = 4_000_000) -> Iterable[slice]:
    """Cut a list into runs of about ``chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
