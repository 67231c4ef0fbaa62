"""Hashed words of whole texts, as number arrays."""

from __future__ import annotations

import numpy as np
import xxhash

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their there they
this to was we were which will with you
als am auch auf aus bei das dass dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von
war wie zu zum
au aux avec ce cette dans de des du elle en est et il la le les leur mais ne ou par pas pour que qui se son sur un une
al como con del el ella era es esta este las lo los más no para pero por se sin su sus una y
""".split())


class WordHashes(dict):
    """Maps a run of non-space characters to a hash of its letters and digits in lower case.

    0 stands for none. The lowest bit tells common words from others. With
    ``stem``, only words longer than that count, by their first ``stem``
    letters. Up to ``limit`` entries are remembered.
    """

    def __init__(self, stem: int = 0, limit: int = 300_000):
        super().__init__()
        self.stem, self.limit = stem, limit

    def __missing__(self, token: str) -> int:
        word = "".join(filter(str.isalnum, token.lower()))
        if self.stem:
            word = word[:self.stem] + "*" if len(word) > self.stem else ""
        value = (xxhash.xxh3_64_intdigest(word) | 1) ^ (word not in COMMON_WORDS) if word else 0
        if len(token) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[token] = value
        return value


HASHES = WordHashes()


def word_hashes(text: str | None, hashes: WordHashes = HASHES) -> np.ndarray:
    """Hashes of a text's words in order; empty for null."""
    if not text:
        return np.empty(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, text.split()), np.uint64)
    return found[found != 0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that nearby or related ones look unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mixed(out + words[i:i + count])
    return np.unique(out)
