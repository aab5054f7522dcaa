"""SentencePiece encoding and decoding by a streaming Viterbi search.

A text is cut into the vocabulary pieces with the highest total score. The
search goes through the characters once and keeps only the end points that a
piece can still start from, at most one piece length back. As soon as all
remaining paths run through one boundary, everything before it is final: its
ids are given out and forgotten, so memory does not grow with the text.

Where no piece of the vocabulary contains two neighbouring characters, every
path runs through the boundary between them. Spaces are such places in usual
vocabularies, and words between them recur, so their ids are remembered.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_LITERAL_SPACE_MARK = "\udfff"  # stands for U+2581 in a text; never part of valid UTF-8
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 600_000
SHORT_WORD, LONG_WORD = 12, 48
TOGETHER = 1_000_000
COMMON_CHARS = 96


def log_probabilities(scores: list[float]) -> list[float]:
    """The scores of a model as log-probabilities.

    Models built by merging hold the negated rank of each merge, whole numbers
    that cannot be added up along a path. Such pieces get the probability that
    Zipf's law gives their rank. Other scores are log-probabilities already.
    """
    if any(s != int(s) for s in scores):
        return scores
    order = np.argsort(-np.array(scores), kind="stable")
    rank = np.empty(len(scores))
    rank[order] = np.arange(1, len(scores) + 1)
    return (-np.log(rank) - np.log((1 / rank).sum())).tolist()


class PieceVocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model, with search and decoding.

    Characters without a piece are written as their UTF-8 bytes, which needs
    a model with byte pieces. Decoding an encoded text gives the same text.
    """

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.bytes_to_id = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes_to_id) != 256:
            raise ValueError("the model has no piece for every byte")
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                         or model.is_unused(i))]
        scores = log_probabilities([model.get_score(i) for i in usable])
        self.pieces = {model.id_to_piece(i): (score, i) for i, score in zip(usable, scores, strict=True)}
        self.texts = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes_to_id.items():
            self.texts[i] = bytes([byte])
        #: the pieces as a tree of characters; the entry "" holds score and id of the piece that ends there
        self.tree: dict = {}
        self.lengths = np.ones(len(ids) + 1, dtype=np.int64)  # the last one stands for a character without a piece
        for piece, found in self.pieces.items():
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""], self.lengths[found[1]] = found, len(piece)
        self.longest = max(map(len, self.pieces))
        self.unknown_score = min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY
        self.steps, self.step_to, self.node_score, self.node_piece = self._steps()
        self.common, self.quick_steps = self._quick_steps()
        self.words = self._word_pattern()
        self.remembered: dict[str, bytes] = {}

    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tree as arrays: sorted (node, character) keys, the node each leads to, and score and id per node."""
        nodes, keys = {"": 0}, []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    keys.append(nodes[piece[:end - 1]] << 21 | ord(piece[end - 1]))
                    nodes[piece[:end]] = len(nodes)
        found = [self.pieces.get(prefix, (-math.inf, -1)) for prefix in nodes]
        order = np.argsort(keys)
        return (np.array(keys)[order], order + 1, np.array([score for score, _ in found]),
                np.array([i for _, i in found], dtype=np.int32))

    def _quick_steps(self) -> tuple[np.ndarray, np.ndarray]:
        """The same steps as a table for the characters that most of them take; 0 where a node has no such step.

        Returns each character's column, the last one for all others, and the table by node and column.
        """
        chars = self.steps & (1 << 21) - 1
        kinds, uses = np.unique(chars, return_counts=True)
        chosen = kinds[np.argsort(-uses, kind="stable")[:COMMON_CHARS]]
        column = np.full(1 << 21, COMMON_CHARS, dtype=np.int16)
        column[chosen] = np.arange(len(chosen))
        table = np.zeros((len(self.node_score), COMMON_CHARS + 1), dtype=np.int32)
        table[self.steps >> 21, column[chars]] = self.step_to
        table[:, COMMON_CHARS] = 0
        return column, table

    def _next_nodes(self, node: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Where each node's step for a character leads to; 0 if there is none."""
        column = self.common[chars]
        found = self.quick_steps[node, column]
        rare = np.flatnonzero(column == COMMON_CHARS)
        if len(rare):
            key = node[rare].astype(np.int64) << 21 | chars[rare]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            found[rare] = np.where(self.steps[place] == key, self.step_to[place], 0)
        return found

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text only where no piece reaches across: before a space mark and around line ends."""
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in self.pieces):
            return re.compile(".+", re.S)
        return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; none for an empty text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """Ids of each text, None for None. Words that are new are searched together, about a million characters at once."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        marked = [SPACE + t.replace(SPACE, _LITERAL_SPACE_MARK).replace(" ", SPACE) if t else "" for t in texts]
        words = [self.words.findall(t) for t in marked]
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        known = self.remembered
        new: set[str] = set()
        for parts in words:
            new.update(filterfalse(known.__contains__, parts))
        long = {w for w in new if len(w) > LONG_WORD}
        short = {w for w in new if len(w) <= SHORT_WORD}
        known.update(self.search_words(list(short)))
        known.update(self.search_words(list(new - long - short)))
        for word in long:
            known[word] = b"".join(array("i", final).tobytes() for final in self.search(word))
        for text, parts in zip(texts, words, strict=True):
            yield None if text is None else np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype=np.int32)
        for word in long:
            del known[word]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def search_words(self, words: list[str]) -> dict[str, bytes]:
        """Each word with the ids of its best path; for words short enough to be one window.

        All words advance together, one character at a time, longest words first.
        """
        if not words:
            return {}
        words.sort(key=len, reverse=True)
        sizes, width = np.array([len(w) for w in words]), len(words[0])
        chars = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"),
                              dtype=np.uint32).reshape(-1, width).T.astype(np.int64, order="C")
        best = np.full((width + 1, len(words)), -np.inf)  # by character, then by word
        best[0] = 0
        back = np.full(best.shape, -1, dtype=np.int32)
        for at in range(width):
            rows = np.arange(np.count_nonzero(sizes > at))
            node, end = np.zeros(len(rows), dtype=np.int32), at
            while len(rows):
                node = self._next_nodes(node, chars[end][rows])
                goes_on, end = node > 0, end + 1
                score, piece = self.node_score[node], self.node_piece[node]
                if end == at + 1:
                    score = np.where(piece < 0, self.unknown_score, score)
                score = best[at][rows] + score
                better = score > best[end][rows]
                best[end][rows[better]], back[end][rows[better]] = score[better], piece[better]
                goes_on &= sizes[rows] > end
                rows, node = rows[goes_on], node[goes_on]
        #: the piece that ends at each character on the best path; -2 for a character without a piece
        path, rows, ends = np.full((len(words), width), -1, dtype=np.int32), np.arange(len(words)), sizes
        while len(rows):
            piece = back[ends, rows]
            path[rows, ends - 1] = np.where(piece < 0, -2, piece)
            ends = ends - self.lengths[piece]
            rows, ends = rows[ends > 0], ends[ends > 0]
        known = path >= 0
        ids, stops = path[known].tobytes(), (np.cumsum(np.count_nonzero(known, axis=1)) * 4).tolist()
        found = dict(zip(words, map(ids.__getitem__, map(slice, [0, *stops], stops))))
        for row in np.flatnonzero((path == -2).any(axis=1)).tolist():
            found[words[row]] = self._spelled(words[row], path[row].tolist())
        return found

    def _spelled(self, word: str, path: list[int]) -> bytes:
        """The ids of a path with characters that have no piece."""
        out = array("i")
        for char, piece in zip(word, path):
            out.extend([piece] if piece >= 0 else self._byte_ids(char)[::-1] if piece == -2 else [])
        return out.tobytes()

    def search(self, text: str) -> Iterator[list[int]]:
        """Yield the ids of the best path, each time a stretch of it has become final."""
        size = len(text)
        start, best, back = 0, [0.0], [(0, 0)]  # of the boundaries from start on; back: piece begin and id
        reach, patience = 0, 4 * self.longest
        for at in range(size):
            if at == reach and at > start:
                yield self._path(text, back, start, at)
                start, best, back = at, [best[at - start]], [(0, 0)]
            elif at - start >= patience:
                if (met := self._meeting(back, start, at, reach)) > start:
                    yield self._path(text, back, start, met)
                    best, back, start = best[met - start:], back[met - start:], met
                patience = at - start + self.longest
            here = best[at - start]
            if here is None:
                continue
            end, node = at + 1, self.tree.get(text[at])
            if node is None or "" not in node:
                reach = max(reach, end)
                self._offer(best, back, end - start, here + self.unknown_score, at, -1)
            while node is not None:
                if found := node.get(""):
                    reach = max(reach, end)
                    self._offer(best, back, end - start, here + found[0], at, found[1])
                node = node.get(text[end]) if end < size else None
                end += 1
        if size > start:
            yield self._path(text, back, start, size)

    @staticmethod
    def _offer(best: list, back: list, to: int, score: float, begin: int, piece: int) -> None:
        while len(best) <= to:
            best.append(None)
            back.append(None)
        if best[to] is None or score > best[to]:
            best[to], back[to] = score, (begin, piece)

    def _path(self, text: str, back: list, start: int, end: int) -> list[int]:
        out: list[int] = []
        while end > start:
            begin, piece = back[end - start]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self._byte_ids(text[begin]))
            end = begin
        return out[::-1]

    def _byte_ids(self, char: str) -> list[int]:
        """Ids of the bytes of a character without a piece, last byte first."""
        return [self.bytes_to_id[b] for b in reversed((SPACE if char == _LITERAL_SPACE_MARK else char).encode())]

    @staticmethod
    def _meeting(back: list, start: int, at: int, reach: int) -> int:
        """The last boundary that the best paths to all open end points share."""
        ends = {e for e in range(at, reach + 1) if e - start < len(back) and back[e - start] is not None}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(back[last - start][0])
        return ends.pop()


_LOADED: dict[bytes, PieceVocabulary] = {}


def vocabulary(model_proto: bytes) -> PieceVocabulary:
    """The vocabulary of this Python worker, built once and kept with its remembered words."""
    if model_proto not in _LOADED:
        _LOADED[model_proto] = PieceVocabulary(model_proto)
    return _LOADED[model_proto]


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(text: Column | str, model_proto: bytes) -> Column:
    """``array<int>``: the piece ids of a text; null for null, empty for an empty text."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        known = vocabulary(model_proto)
        return pd.Series(list(known.encode_all(texts)), dtype=object)
    return encode(text)


def decode_pieces(ids: Column | str, model_proto: bytes) -> Column:
    """The text that ``ids`` stand for; null for null."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        known = vocabulary(model_proto)
        return pd.Series([None if x is None else known.decode(x) for x in lists], dtype=object)
    return decode(ids)
