"""Byte-level byte-pair encoding with published merge ranks, and its inverse.

A text is split by the tokenizer's pattern; each piece starts as single bytes,
and the neighbouring pair with the lowest rank (the leftmost, if several) is
joined until no pair has a rank.  A segment tree over the piece's byte positions
holds the leftmost lowest pair, so a join costs a few point updates, each
logarithmic in the length of the piece: one piece of a million letters stays cheap.

Encoded pieces are kept in a bounded cache per task.  Ids are stored as bytes,
four little-endian ones each.  NULL reads as the empty text, which has no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    none = 1 << 62  # above every key
    shift = leaves.bit_length()
    mask = (1 << shift) - 1
    # A pair's key is its rank followed by its position, so the least key is the leftmost pair of the lowest rank.
    tree = [none] * (2 * leaves)
    find = ranks.get
    for i in range(n - 1):
        rank = find(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << shift | i
    for i in range(leaves - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after = list(range(1, n + 2))  # where the next live part starts
    before = list(range(-1, n))

    def put(position: int, key: int) -> None:
        i = leaves + position
        if tree[i] == key:
            return
        tree[i] = key
        while i > 1:
            other = tree[i ^ 1]
            i >>= 1
            low = key if key < other else other
            if tree[i] == low:
                return
            tree[i] = key = low

    while tree[1] < none:
        left = tree[1] & mask
        gone = after[left]
        end = after[gone]
        after[left] = end
        before[end] = left
        put(gone, none)
        rank = find(piece[left : after[end]]) if end < n else None
        put(left, none if rank is None else rank << shift | left)
        if left:
            first = before[left]
            rank = find(piece[first:end])
            put(first, none if rank is None else rank << shift | first)
    ids = []
    i = 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(
    docs: DataFrame,
    rank_file: bytes,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    checked: bool = False,
) -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of the whole text as bytes.

    With ``checked`` the ids of every text are decoded again, and the job fails if the result differs.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("ids"))
    names = list(keep)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(rank_file)
        pieces = regex.compile(pattern).findall

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                found = np.array(encode_piece(piece.encode(), ranks), "<u4").tobytes()
                if len(self) >= CACHED_PIECES:
                    self.clear()
                if len(piece) <= 64:
                    self[piece] = found
                return found

        cache = Pieces()
        tokens = {rank: token for token, rank in ranks.items()} if checked else {}
        for batch in batches:
            texts = batch.column(len(names))
            ids = [b"".join(map(cache.__getitem__, pieces(t.as_py()))) for t in texts]
            if checked and any(decode(own, tokens) != t.as_py().encode() for own, t in zip(ids, texts, strict=True)):
                raise ValueError("token ids do not decode to the text")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(ids, pa.binary())], names=[*names, "ids"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(encoded, f"{schema}, ids binary" if schema else "ids binary")


def decoded_bytes(ids: Column, rank_file: bytes) -> Column:
    """The bytes that the token ids stand for."""

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
        for rows in batches:
            yield pd.Series([decode(row, tokens) for row in rows])

    return F.pandas_udf(decoded, "binary")(ids)
