"""Probability of a word over all its segmentations into the pieces of a subword vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
NEVER = -1e30


class Lattice:
    """Weighs words by all ways to put them together from vocabulary pieces.

    A word starts with the vocabulary's mark for a space, so its pieces' log
    weights add up to the probability of the word and of its end. A character
    that is no piece is spelled by the byte pieces of its UTF-8 form.
    """

    def __init__(self, pieces: Sequence[str], logs: np.ndarray, spelled: np.ndarray):
        self.pieces, self.logs, self.spelled = list(pieces), logs, spelled  # ``spelled``: piece of each byte
        keys = np.array([self._key(np.array([list(map(ord, p))], np.uint64)) for p in self.pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.order = keys[order], order
        self.longest = max(map(len, self.pieces))

    @classmethod
    def load(cls, path: str) -> Lattice:
        """The vocabulary of a sentencepiece file with its scores.

        A unigram file's scores are log probabilities and used as they are.
        Files of merged pairs hold ranks instead; a piece of rank r then weighs 1 / (r + 10).
        """
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        pieces = [file.id_to_piece(i) for i in ids]
        scores = np.array([file.get_score(i) for i in ids])
        byte = np.array([file.is_byte(i) for i in ids])
        if np.allclose(scores[~byte] % 1, 0):
            scores = -np.log(10 - np.maximum(scores, -len(ids)))
        scores[byte] = scores[~byte].min()
        spelled = np.flatnonzero(byte)
        if len(spelled) != 256:
            pieces += [f"<0x{b:02X}>" for b in range(256)]
            spelled = np.arange(len(scores), len(scores) + 256)
            scores = np.append(scores, np.full(256, scores.min()))
        return cls(pieces, scores - np.log(np.exp(scores).sum()), spelled)

    @staticmethod
    def _key(points: np.ndarray) -> np.uint64:
        key = np.zeros(len(points), np.uint64)
        for column in points.T:
            key = (key ^ column) * FACTOR
            key ^= key >> np.uint64(29)
        return key[0]

    def _edges(self, points: np.ndarray) -> np.ndarray:
        """The piece that starts at each character with each length, or -1, as (length, word, start)."""
        count, size = points.shape
        out = np.full((min(self.longest, size), count, size), -1, np.int32)
        key = np.zeros((count, size), np.uint64)
        for length in range(len(out)):
            key = (key[:, :size - length] ^ points[:, length:]) * FACTOR
            key ^= key >> np.uint64(29)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            out[length, :, :size - length] = np.where(self.keys[at] == key, self.order[at], -1)
        return out

    def _batches(self, words: Sequence[str], cells: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length as rows of characters after the space mark, with their places."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        cuts = np.flatnonzero(np.diff(sizes[order])) + 1
        for group in np.split(order, cuts):
            size = sizes[group[0]] + 1 if len(group) else 0
            step = max(1, cells // max(size, 1))
            for start in range(0, len(group), step):
                part = group[start:start + step]
                text = "".join("▁" + words[i] for i in part)
                points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), size)
                yield part, points.astype(np.uint64)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edges, their log weights and the log probability of each word's beginnings."""
        edges = self._edges(points)
        weight = np.where(edges >= 0, self.logs[edges], NEVER)
        word, at = np.nonzero(edges[0] < 0)
        if len(word):
            strange, place = np.unique(points[word, at], return_inverse=True)
            spelled = [self.logs[self.spelled[list(chr(int(c)).encode("utf-8", "surrogatepass"))]].sum() for c in strange]
            weight[0, word, at] = np.array(spelled)[place]
        count, size = points.shape
        ahead = np.full((size + 1, count), NEVER)
        ahead[0] = 0
        for end in range(1, size + 1):
            length = np.arange(min(len(edges), end))
            ways = ahead[end - 1 - length] + weight[length, :, end - 1 - length]
            top = ways.max(axis=0)
            ahead[end] = top + np.log(np.exp(ways - top).sum(axis=0))
        return edges, weight, ahead

    def log_probability(self, words: Sequence[str]) -> np.ndarray:
        """Natural log of each word's probability, all segmentations together."""
        out = np.zeros(len(words))
        for place, points in self._batches(words):
            out[place] = self._forward(points)[2][-1]
        return out

    def expected_uses(self, words: Sequence[str]) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations by their probability."""
        uses = np.zeros(len(self.pieces))
        for _, points in self._batches(words):
            edges, weight, ahead = self._forward(points)
            count, size = points.shape
            behind = np.full((size + 1, count), NEVER)
            behind[size] = 0
            for start in range(size - 1, -1, -1):
                length = np.arange(min(len(edges), size - start))
                ways = behind[start + 1 + length] + weight[length, :, start]
                top = ways.max(axis=0)
                behind[start] = top + np.log(np.exp(ways - top).sum(axis=0))
                part = np.exp(np.minimum(ahead[start] + ways - ahead[size], 0))
                used = edges[length, :, start]
                uses += np.bincount(used[used >= 0], part[used >= 0], len(uses))
                for word in np.flatnonzero(edges[0, :, start] < 0):
                    spelled = self.spelled[list(chr(int(points[word, start])).encode("utf-8", "surrogatepass"))]
                    np.add.at(uses, spelled, part[0, word])
        return uses

    def refitted(self, uses: np.ndarray, trust: float) -> Lattice:
        """The same vocabulary with weights that follow ``uses``, the old ones counting as ``trust`` uses."""
        total = uses + trust * np.exp(self.logs)
        return Lattice(self.pieces, np.log(total / total.sum()), self.spelled)
