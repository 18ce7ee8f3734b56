"""Byte-level BPE: texts to token ids and back, on rank files in the tiktoken format.

A text is split into pieces by the tokenizer's split pattern, and each piece is merged on
its own: as long as two neighbouring parts form a known token, the pair of the lowest rank
(the leftmost of equals) becomes one part. A segment tree over the piece's byte positions
holds the rank of the pair that starts there, so each merge costs a few logarithmic updates
and a piece of n bytes takes O(n log n) time, also when a text has no spaces at all.

Null texts encode to an empty list. Decoding any encoded text returns its exact bytes.
"""

from __future__ import annotations

import base64
import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martforge.llm.arrow_text import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a Python worker remembers; the memory this takes is bounded.
CACHED_PIECES = 150_000
#: Longer pieces are merged one by one and not remembered.
SHORT_PIECE_CHARS = 32
PIECES_AT_ONCE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << max(0, n - 1).bit_length()
    none = 1 << 62
    # a leaf is rank * width + position, so the root is the leftmost of the lowest ranks
    tree = [none] * (2 * width)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(position: int, value: int) -> None:
        node = width + position
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    def put_pair(left: int) -> None:
        right = after[left]
        rank = ranks.get(piece[left:after[right]]) if right < n else None
        put(left, none if rank is None else rank * width + left)

    while tree[1] != none:
        left = tree[1] % width
        right = after[left]
        put(right, none)
        after[left] = after[right]
        if after[right] < n:
            before[after[right]] = left
        put_pair(left)
        if before[left] >= 0:
            put_pair(before[left])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PairRanks:
    """Ranks of neighbouring token pairs, looked up for whole arrays at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        self.span = max(ranks.values(), default=0) + 1
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.span + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where the two don't form a token."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)


def merge_many(pieces: list[bytes], pair_ranks: PairRanks) -> list[bytes]:
    """Token ids (as the bytes of 32-bit ints) of many short pieces: the merging of ``merge_bytes`` with a segment tree per
    piece, where each step merges one pair in every piece that still has one."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    width = 1 << max(1, int(lengths.max()) - 1).bit_length()
    m, none, row = len(pieces), np.int64(1 << 62), width + 1
    padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(m, width)
    ids = np.zeros((m, row), np.int64)
    ids[:, :width] = pair_ranks.byte_ids[padded]
    rank = pair_ranks(ids[:, :-1], ids[:, 1:])
    place = np.arange(width)
    tree = np.full((m, 2 * width), none)
    tree[:, width:] = np.where((rank >= 0) & (place + 1 < lengths[:, None]), rank * width + place, none)
    for level in range(width.bit_length() - 2, -1, -1):
        tree[:, 1 << level:2 << level] = tree[:, 2 << level:4 << level].reshape(m, -1, 2).min(2)
    after, before = np.tile(np.arange(1, row + 1), (m, 1)), np.tile(np.arange(-1, width), (m, 1))
    alive = np.ones((m, row), bool)
    tree_, ids_, after_, before_, alive_ = (x.reshape(-1) for x in (tree, ids, after, before, alive))

    def pair_leaf(r: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = pair_ranks(ids_[r * row + left], ids_[r * row + right])
        return np.where((rank >= 0) & (left >= 0) & (right < lengths[r]), rank * width + left, none)

    r = np.flatnonzero(tree[:, 1] != none)
    while len(r):
        best = tree_[r * 2 * width + 1]
        left = best % width
        right = after_[r * row + left]
        beyond, earlier = after_[r * row + right], before_[r * row + left]
        ids_[r * row + left] = best // width
        after_[r * row + left] = beyond
        before_[r * row + np.minimum(beyond, width)] = left
        alive_[r * row + right] = False
        base = r * 2 * width
        tree_[base + width + right] = none
        tree_[base + width + left] = pair_leaf(r, left, np.minimum(beyond, width))
        some = earlier >= 0
        tree_[(base + width + earlier)[some]] = pair_leaf(r[some], earlier[some], left[some])
        base = np.concatenate([base, base, base[some]])
        node = width + np.concatenate([right, left, earlier[some]])
        for _ in range(width.bit_length() - 1):
            node >>= 1
            children = base + 2 * node
            tree_[base + node] = np.minimum(tree_[children], tree_[children + 1])
        r = r[tree_[r * 2 * width + 1] != none]
    alive[:, :width] &= place < lengths[:, None]
    flat = ids[:, :width][alive[:, :width]].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(alive[:, :width].sum(1))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class PieceIds(dict):
    """Piece to token ids, as the bytes of 32-bit ints; pieces are merged on first use and forgotten when there are too many."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pair_ranks = ranks, PairRanks(ranks)

    def learn(self, pieces: set[str]) -> None:
        """Merge what is new among ``pieces`` together, short ones by their length."""
        new = pieces - self.keys()
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = pieces
        by_width: dict[int, list[str]] = {}
        for piece in new:
            known = self.ranks.get(piece.encode())
            if known is not None:
                self[piece] = known.to_bytes(4, sys.byteorder)
            elif len(piece) <= SHORT_PIECE_CHARS:
                by_width.setdefault((len(piece) + 3) // 4, []).append(piece)
        for some in by_width.values():
            for first in range(0, len(some), PIECES_AT_ONCE):
                part = some[first:first + PIECES_AT_ONCE]
                self.update(zip(part, merge_many([p.encode() for p in part], self.pair_ranks)))

    def __missing__(self, piece: str) -> bytes:
        return np.array(merge_bytes(piece.encode(), self.ranks), np.int32).tobytes()

    def encode(self, texts: list[str], split) -> list[np.ndarray]:
        pieces = [split(text) for text in texts]
        self.learn(set().union(*pieces))
        return [np.frombuffer(b"".join(map(self.__getitem__, p)), np.int32) for p in pieces]


_KNOWN: dict[str, PieceIds] = {}


def piece_ids(key: str, ranks: Broadcast) -> PieceIds:
    """What this Python worker knows of the vocabulary ``key``, kept from task to task."""
    if key not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[key] = PieceIds(ranks.value)
    return _KNOWN[key]


class ByteBpe:
    """Column functions of one vocabulary. The file is read on the driver and broadcast; a
    vocabulary has a fixed size of some tens of thousands of tokens."""

    def __init__(self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        self._ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
        self._key = uuid.uuid4().hex
        self._pattern = split_pattern

    def encode(self, text: Column | str) -> Column:
        """Token ids as an array of ints."""
        key, ranks, pattern = self._key, self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known, split = piece_ids(key, ranks), regex.compile(pattern).findall
            for texts in small_batches(batches):
                ids = known.encode([t or "" for t in texts.to_pylist()], split)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that a list of token ids stands for (null for null)."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = {rank: token for token, rank in ranks.value.items()}
            words = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
            table = np.frombuffer(b"".join(words), np.uint8)
            length = np.array([len(w) for w in words], np.int64)
            start = np.cumsum(length) - length
            for lists in small_batches(batches):
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(length[ids])])
                data = table[np.arange(ends[-1]) + np.repeat(start[ids] - ends[:-1], length[ids])]
                rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [
                    None, pa.py_buffer(ends[rows].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
                yield pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.binary())) if lists.null_count else texts

        return decoded(ids)


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
