"""Byte-level byte-pair encoding and decoding with a published vocabulary.

A text is split by the vocabulary's pattern. A piece that is a token as a whole is
resolved by one probe of a minimal perfect hash over the vocabulary. Other pieces
are merged pair by pair, lowest rank first, with a heap over linked bytes, so a
very long piece takes time in proportion to its length times its logarithm.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections import defaultdict

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame

from tillfold.llm.texts import map_texts

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pieces whose ids a task remembers, and their greatest length; the memory is emptied when it is full.
REMEMBERED_PIECES = 250_000
REMEMBERED_LENGTH = 64


def read_ranks(path: str | None = None) -> list[bytes]:
    """Tokens by rank, from a rank file or from the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, RANK_FILE)
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class TokenTable:
    """Minimal perfect hash from the vocabulary's tokens to their ranks.

    Tokens fall into small buckets. Each bucket stores the displacement under which
    its tokens take slots that no other bucket uses, found for full buckets first.
    ``places`` are the displacements and the rank in each slot, if they are known already.
    """

    def __init__(self, tokens: list[bytes], places: tuple[list[int], list[int]] | None = None):
        self.size = len(tokens)
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}  # for merges
        self.buckets = self.size // 3 + 1
        self.shift, self.rank_at = places or self._placed()
        self.token_at = [tokens[rank] for rank in self.rank_at]

    def _placed(self) -> tuple[list[int], list[int]]:
        size, all_shifts, rank_at = self.size, [0] * self.buckets, [-1] * self.size
        members = defaultdict(list)
        for token, rank in self.ranks.items():
            h = xxhash.xxh3_64_intdigest(token)
            members[h % self.buckets].append((h, rank))
        free = size - 1
        for bucket, entries in sorted(members.items(), key=lambda b: -len(b[1])):
            if len(entries) == 1:  # takes any free slot, named by a negative displacement
                while rank_at[free] >= 0:
                    free -= 1
                shift, slots = -free - 1, [free]
            else:
                shift = 0
                while True:
                    slots = [self._slot(h, shift) for h, _ in entries]
                    if len({*slots}) == len(slots) and all(rank_at[s] < 0 for s in slots):
                        break
                    shift += 1
            all_shifts[bucket] = shift
            for slot, (_, rank) in zip(slots, entries):
                rank_at[slot] = rank
        return all_shifts, rank_at

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 16) + shift * ((h >> 40) | 1)) % self.size

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1 if the vocabulary lacks it."""
        h = xxhash.xxh3_64_intdigest(token)
        shift = self.shift[h % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return self.rank_at[slot] if self.token_at[slot] == token else -1

    def merged(self, piece: bytes) -> list[int]:
        """Ranks of the tokens that remain when no neighbours can be merged."""
        size, rank_of = len(piece), self.ranks.get
        after = list(range(1, size + 1))  # where the part that starts here ends
        before = list(range(-1, size - 1))  # where the part to its left starts
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            middle = after[left]
            if middle < 0 or middle >= size or after[middle] != end:
                continue  # one of the two parts has changed since
            after[left], after[middle] = end, -1
            if end < size:
                before[end] = left
                if (rank := rank_of(piece[left : after[end]])) is not None:
                    heapq.heappush(heap, (rank, left, after[end]))
            start = before[left]
            if start >= 0 and (rank := rank_of(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))
        ranks, left = [], 0
        while left < size:
            ranks.append(self.ranks[piece[left : after[left]]])
            left = after[left]
        return ranks


class PieceIds(dict):
    """Packed ids of pieces seen lately, computed on first sight."""

    def __init__(self, table: TokenTable):
        super().__init__()
        self.table = table

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        token = piece.encode()
        rank = self.table.rank(token)
        ranks = (rank,) if rank >= 0 else self.table.merged(token)
        ids = struct.pack(f"<{len(ranks)}I", *ranks)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids


def spelled(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, decode: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of every whole text: one row per document with its ``ids``.

    ``ids`` is the usual packed form, little-endian unsigned 32-bit integers. Text that
    looks like a special token is ordinary text. With ``decode`` the column ``decoded``
    holds the bytes that the ids spell, to check them. Null and empty texts have no ids.
    Repeated rows each get their row; other columns are ignored. Row-wise; the broadcast
    is the vocabulary.
    """
    built = TokenTable(read_ranks(ranks_path))
    # Lists travel to workers that lack this package; objects of its classes do not.
    shared = docs.sparkSession.sparkContext.broadcast((built.tokens, (built.shift, built.rank_at)))

    def start():
        table = TokenTable(*shared.value)
        pieces, split = PieceIds(table), regex.compile(SPLIT_PATTERN)

        def encode(texts: list[bytes]) -> dict[str, list[bytes]]:
            ids = [b"".join(map(pieces.__getitem__, split.findall(text.decode()))) for text in texts]
            return {"ids": ids, "decoded": [spelled(row, table.tokens) for row in ids] if decode else []}

        return encode

    return map_texts(docs, "ids binary, decoded binary" if decode else "ids binary", start, id_col, text_col)


def decode_texts(encoded: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``ids`` and the UTF-8 ``text`` that they spell, as bytes; null ids spell nothing."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        return lambda rows: {"ids": rows, "text": [spelled(row, tokens.value) for row in rows]}

    return map_texts(encoded, "ids binary, text binary", start, id_col, ids_col)
