"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q that no neighbouring word
extends, of at least ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods.  Models that
repeat themselves and broken page extractors write such text.

Runs are read off the suffix array of each document.  Neighbouring suffixes are
united by falling length of their common prefix, as Kruskal's method unites the ends of
edges.  Each class keeps its positions in order.  When two classes unite at length L, every
two positions that become neighbours, at a distance d, start the same L words.  If d is at
most L, these words repeat with period d; they are a run if the word before breaks it.
Positions between them would have joined at a greater length, so d is the smallest period.

A run needs five words that occur again in the same document.  Only documents with such
words are sorted, and only their repeating positions are united.

Every document is worked on alone, so nothing is shuffled.  NULL and empty texts have no
words and no runs.  Repeated rows and rows without an id each get their own result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.llm.corpus import whole_text

LEAST_WORDS = 6
LEAST_ROUNDS = 4
# A run of LEAST_WORDS words and period 1 has two suffixes that share one word less.
SHARED = LEAST_WORDS - 1
ROWS_AT_ONCE = 500
# A class is inserted position by position if it is smaller than the other by this factor.
MERGE_SHARE = 40

Run = tuple[int, int, int]


def repeating(ids: np.ndarray) -> np.ndarray:
    """Positions whose next ``SHARED`` words occur again; few others may slip in, none is left out."""
    n = len(ids) - SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for i in range(SHARED):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n].astype(np.uint64)
        hashes ^= hashes >> np.uint64(31)
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.flatnonzero(twice)


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length that is compared."""
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    ranked = ids[order]
    rank = np.zeros(n + 1, np.int64)  # rank of a suffix: where its group starts; past the end: 0
    heads = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], np.arange(n), 0))
    rank[order] = heads + 1
    length = 1
    open_ = np.flatnonzero(_shared(heads))
    while len(open_):
        positions = order[open_]
        after = rank[np.minimum(positions + length, n)]
        sort = np.lexsort((after, heads[open_]))
        positions, after, group = positions[sort], after[sort], heads[open_]
        order[open_] = positions
        starts = np.r_[True, (after[1:] != after[:-1]) | (group[1:] != group[:-1])]
        heads[open_] = np.maximum.accumulate(np.where(starts, open_, 0))
        rank[positions] = heads[open_] + 1
        open_ = open_[_shared(heads[open_])]
        length *= 2
    return order


def _shared(groups: np.ndarray) -> np.ndarray:
    """Which members of a sorted array equal a neighbour."""
    same = groups[1:] == groups[:-1]
    return np.r_[False, same] | np.r_[same, False]


def common_prefixes(words: list[int], order: np.ndarray, positions: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, suffix, suffix before it in order) for ``positions`` that share ``SHARED`` words with the latter."""
    n = len(words)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    edges = []
    length, last = 0, -2
    for i, j in zip(positions.tolist(), before[positions].tolist(), strict=True):
        length = length - 1 if i == last + 1 and length else 0
        last = i
        if j < 0:
            length = 0
            continue
        most = n - max(i, j)
        while length < most and words[i + length] == words[j + length]:
            length += 1
        if length >= SHARED:
            edges.append((length, i, j))
    return edges


def _unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Add the ordered positions ``small`` to ``large``; returns the pairs of both that are now neighbours."""
    pairs = []
    last = len(small) - 1
    for k, p in enumerate(small):
        at = bisect_left(large, p)
        if at and (k == 0 or small[k - 1] < large[at - 1]):
            pairs.append((large[at - 1], p))
        if at < len(large) and (k == last or small[k + 1] > large[at]):
            pairs.append((p, large[at]))
    if large[-1] < small[0]:
        large += small
    elif MERGE_SHARE * len(small) > len(large):
        large += small
        large.sort()  # two ordered stretches: one merge
    else:
        for p in small:
            insort(large, p)
    return pairs


def find_runs(ids: np.ndarray) -> list[Run]:
    """All runs (start, length, period) of a sequence of word numbers, by start and period."""
    positions = repeating(ids)
    if not len(positions):
        return []
    words = ids.tolist()
    classes: dict[int, list[int]] = {}
    runs = []
    for shared, i, j in sorted(common_prefixes(words, suffix_array(ids), positions), reverse=True):
        large, small = classes.setdefault(i, [i]), classes.setdefault(j, [j])
        if len(large) < len(small):
            large, small = small, large
        for p in small:
            classes[p] = large
        for a, b in _unite(large, small):
            period = b - a
            if shared >= max((LEAST_ROUNDS - 1) * period, LEAST_WORDS - period) and (
                a == 0 or words[a - 1] != words[b - 1]
            ):
                runs.append((a, shared + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def number_words(words: list[bytes]) -> np.ndarray:
    """Each word as a number; equal words have equal numbers."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def first_rounds(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: of each run only the first period stays."""
    keep = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return list(compress(words, keep))


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            all_runs, texts = [], []
            for text in part.column("text"):
                words = text.as_py().split()  # bytes split at exactly the white space that separates words
                runs = find_runs(number_words(words))
                all_runs.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(b" ".join(first_rounds(words, runs) if runs else words).decode())
            columns = [part.column("doc_id"), pa.array(all_runs, _ARROW_RUNS), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, its ``runs`` by start and period, and ``collapsed``: its words without the repetition.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(_runs_of_batches, f"doc_id bigint, runs {RUNS}, collapsed string")
