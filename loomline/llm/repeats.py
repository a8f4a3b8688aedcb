"""Removal of passages that earlier documents already hold, byte for byte.

A byte goes if some string of ``MATCH`` bytes covering it also starts in a document
with a smaller id.  The method is prefix-free parsing.  A rolling hash over short
byte runs sets triggers: each window of ``MATCH`` bytes belongs to the lowest hash
in it, and neighbouring windows with the same trigger form a phrase.  Phrases overlap,
so no window crosses their borders, and equal windows always have equal triggers.

Repeated text gives equal phrases, so the corpus shrinks to a dictionary of distinct
phrases and a parse that lists them per document:

1. Each part of the corpus reports its triggers.  A trigger that only one document
   holds cannot belong to a repeat, so its phrases go no further.
2. Each part sends its other phrases, once, with the smallest id that holds them.
   Grouped by trigger they form the dictionary.  A suffix array of it, sorted by
   bytes as far as ``MATCH``, brings equal windows together and gives each the
   smallest id that it starts in.
3. Each part walks its parse: a phrase loses the windows that started earlier.

Because phrases overlap by all but one byte of a match, the order of the dictionary's
suffixes is the order of the corpus to that depth, and nothing is left for a suffix
array of the parse to decide.  Hashes only choose what is compared; every match is
one of bytes.  Every phrase is sent once per part, however often the text repeats in
it, so one very common line does not fill a task, and the number of parts follows
from the bytes of text.

NULL and short texts keep all bytes.  Documents with a NULL id are kept whole and do
not affect others; documents with the same id do not affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH = 50
TRIGGER = 20
LONGEST_PHRASE = 50  # in windows
PHRASE_BYTES = LONGEST_PHRASE + MATCH - 1
BLOCK_BYTES = 1 << 20
PART_BYTES = 12 << 20
SORTED_WINDOWS = 1 << 20  # how many windows are sorted at a time, if no trigger has more

# A phrase of the dictionary.  Sorted as bytes, equal phrases lie together by rising id.
PHRASE = np.dtype([("trigger", ">u4"), ("text", f"V{PHRASE_BYTES}"), ("windows", "u1"), ("doc", ">u8")])
SIGN = np.uint64(1 << 63)  # turns signed ids into unsigned ones of the same order

_MULTIPLIERS = [np.uint64(m) for m in np.random.default_rng(20).integers(0, 2**63, 8, dtype=np.uint64) * 2 + 1]
_BYTE_VALUES = np.random.default_rng(21).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ hashes >> np.uint64(29)
    hashes *= _MULTIPLIERS[6]
    hashes ^= hashes >> np.uint64(32)
    return hashes


def run_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, a hash of the run of bytes that starts at each position."""
    hashes = {1: _BYTE_VALUES[data]}
    size = 1
    while 2 * size <= max(sizes):
        short = hashes[size]
        hashes[2 * size] = short[:-size] * _MULTIPLIERS[size.bit_length() - 1] + short[size:]
        size *= 2
    out = []
    for wanted in sizes:
        at, total = 0, None
        for size in sorted(hashes, reverse=True):
            if wanted & size:
                part = hashes[size][at:]
                total = part if total is None else total[: len(part)] * _MULTIPLIERS[7] + part
                at += size
        out.append(_mixed(total))
    return out


def parse(data: np.ndarray, starts: np.ndarray, hash_bits: int = 64) -> tuple[np.ndarray, ...]:
    """The phrases of documents that lie one after another in ``data``, beginning at ``starts`` (and ending at its last).

    Returns each phrase's first window, number of windows, trigger and hash.
    """
    if len(data) < MATCH:
        empty = np.zeros(0, np.uint64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64), empty, empty
    lowest, windows = (hashes >> np.uint64(64 - hash_bits) for hashes in run_hashes(data, (TRIGGER, MATCH)))
    size, inside = 1, MATCH - TRIGGER + 1
    while 2 * size <= inside:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < inside:
        lowest = np.minimum(lowest[: size - inside], lowest[inside - size :])
    whole = np.zeros(len(windows), bool)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        whole[a : max(a, b - MATCH + 1)] = True
    edge = np.ones(len(windows), bool)
    edge[1:] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])
    edge[starts[:-1][starts[:-1] < len(windows)]] = True
    first = np.flatnonzero(edge)
    length = np.diff(np.append(first, len(windows)))
    first, length = first[whole[first]], length[whole[first]]
    if len(length) and length.max() > LONGEST_PHRASE:
        pieces = -(-length // LONGEST_PHRASE)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(np.repeat(length, pieces) - step * LONGEST_PHRASE, LONGEST_PHRASE)
        first = np.repeat(first, pieces) + step * LONGEST_PHRASE
    last = windows[first + length - 1]
    phrase = _mixed(windows[first] * _MULTIPLIERS[0] + last * _MULTIPLIERS[1] + length.astype(np.uint64))
    return first, length, lowest[first], phrase


def _texts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of documents in order of their ids and texts: (places in the table, their bytes joined, where each begins).

    The order does not depend on that of the rows, so a repeated task finds the same phrases in the same places.
    """
    places = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy()
    texts = table.column("text").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    start = 0
    while start < len(places):
        stop, size, parts = start, 0, []
        while stop < len(places) and (not parts or size < BLOCK_BYTES):
            parts.append(texts[int(places[stop])].as_buffer())
            size += parts[-1].size
            stop += 1
        data = np.frombuffer(b"".join(parts), np.uint8)
        yield places[start:stop], data, np.cumsum([0, *(p.size for p in parts)])
        start = stop


def _spread(triggers: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers and the places of the triggers that belong there."""
    bucket = _mixed(triggers) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    groups = np.split(order, first[1:]) if len(found) else []
    yield from zip(found.tolist(), groups, strict=True)


BLOB = "part int, bucket int, content binary"
SHARED = -1  # in place of a bucket: the blob lists triggers that several documents hold


def _blobs(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.int32(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "bucket", "content"])


def _joined(table: pa.Table, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """The items in all blobs of a table, and how many each blob holds."""
    blobs = table.column("content").to_pylist()
    return np.frombuffer(b"".join(blobs), kind), np.array([len(b) for b in blobs], np.int64) // np.dtype(kind).itemsize


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _changes(values: np.ndarray) -> np.ndarray:
    """Which items (or rows) differ from the one before; the first always does."""
    differs = values[1:] != values[:-1]
    return np.append(True, differs.any(1) if values.ndim > 1 else differs)[: len(values)]


def _report_triggers(buckets: int, hash_bits: int):
    """Each part's distinct triggers; one that several of its documents hold is listed twice."""

    def report(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        triggers, owners = [], []
        for places, data, starts in _texts(table):
            first, _, trigger, _ = parse(data, starts, hash_bits)
            triggers.append(trigger)
            owners.append(ids[places[np.searchsorted(starts, first, side="right") - 1]])
        trigger, owner = np.concatenate(triggers), np.concatenate(owners)
        order = np.lexsort((owner, trigger))
        trigger, owner = trigger[order], owner[order]
        trigger = trigger[_changes(trigger) | _changes(owner)]
        trigger = trigger[np.append([True, True], trigger[2:] != trigger[:-2])[: len(trigger)]]
        # Within a bucket 32 bits tell triggers apart; a mix-up only causes comparisons that find nothing.
        short = trigger.astype(np.uint32)
        return _blobs([(key[0].as_py(), b, short[at].tobytes()) for b, at in _spread(trigger, buckets)])

    return report


def _find_shared(table: pa.Table) -> pa.Table:
    """Tells each part which of its triggers more than one document holds."""
    trigger, sizes = _joined(table, np.uint32)
    part = np.repeat(table.column("part").to_numpy(), sizes)
    order = np.lexsort((part, trigger))
    part, trigger = part[order], trigger[order]
    fresh = _changes(trigger)
    shared = ~fresh | np.append(~fresh[1:], False)[: len(fresh)]
    once = shared & (fresh | _changes(part))
    part, trigger = part[once], trigger[once]
    return _blobs([(p, SHARED, trigger[part == p].tobytes()) for p in np.unique(part).tolist()])


class _Phrases:
    """The phrases of a part that have shared triggers: distinct ones, and where they occur."""

    def __init__(self, table: pa.Table, shared: np.ndarray, hash_bits: int):
        ids = table.column("doc_id").to_numpy()
        shared = np.sort(shared)
        self.blocks = []
        triggers, hashes, entries = [], [], []
        for places, data, starts in _texts(table):
            found = parse(data, starts, hash_bits)
            open_ = _within(found[2].astype(np.uint32), shared)
            first, length, trigger, phrase = (column[open_] for column in found)
            entry = np.zeros(len(first), PHRASE)
            entry["trigger"], entry["windows"] = trigger.astype(np.uint32), length
            entry["doc"] = ids[places[np.searchsorted(starts, first, side="right") - 1]].astype(np.int64).view(np.uint64) ^ SIGN
            padded = np.append(data, np.zeros(PHRASE_BYTES, np.uint8))
            text = sliding_window_view(padded, PHRASE_BYTES)[first]
            text[np.arange(PHRASE_BYTES) >= (length + MATCH - 1)[:, None]] = 0
            entry["text"] = text.view(f"V{PHRASE_BYTES}").ravel()
            self.blocks.append((places, data, starts, first, length))
            triggers.append(trigger)
            hashes.append(phrase)
            entries.append(entry)
        # Without its type given, the joined array would change to this machine's byte order.
        entry, phrase = np.concatenate(entries, dtype=PHRASE), np.concatenate(hashes)
        order = np.argsort(phrase, kind="stable")
        # Documents come by rising id, so the first of equal phrases has the smallest.  Where hashes
        # collide, a phrase may be listed more than once, which changes no answer.
        fresh = _changes(phrase[order]) | _changes(_content(entry[order]))
        self.listed = np.empty(len(entry), np.int64)
        self.listed[order] = np.cumsum(fresh) - 1
        self.distinct = entry[order[fresh]]
        self.triggers = np.concatenate(triggers)[order[fresh]]
        self.later = entry["doc"] > self.distinct["doc"][self.listed]


def _content(entries: np.ndarray) -> np.ndarray:
    """The bytes of trigger, text and length of dictionary entries, a row for each."""
    return entries.view(np.uint8).reshape(-1, PHRASE.itemsize)[:, : PHRASE.fields["doc"][1]]


def _report_phrases(buckets: int, hash_bits: int):
    """The distinct phrases of each part that have shared triggers."""

    def report(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        phrases = _Phrases(table, _joined(answers, np.uint32)[0], hash_bits)
        spread = _spread(phrases.triggers, buckets)
        return _blobs([(key[0].as_py(), b, phrases.distinct[at].tobytes()) for b, at in spread])

    return report


def _all_windows(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of all windows of the phrases."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


EVERY = np.uint64(2**64 - 1)


def held_earlier(phrases: np.ndarray) -> np.ndarray:
    """For each phrase, bit i says whether its window i also starts in a document with a smaller id.

    The phrases are distinct and sorted.  The suffixes of those with the same trigger are sorted together.
    """
    held = np.zeros(len(phrases), np.uint64)
    edges = np.append(np.flatnonzero(_changes(phrases["trigger"])), len(phrases))
    # A phrase alone under its trigger shares no window.
    several = np.flatnonzero(np.repeat(np.diff(edges) > 1, np.diff(edges)))
    rows = phrases[several]
    ends = np.cumsum(rows["windows"], dtype=np.int64)
    borders = np.append(np.flatnonzero(_changes(rows["trigger"])), len(rows))
    start = 0
    while start < len(rows):
        limit = (ends[start - 1] if start else 0) + SORTED_WINDOWS
        fitting = borders[np.searchsorted(borders, np.searchsorted(ends, limit, side="right"), side="right") - 1]
        stop = fitting if fitting > start else borders[np.searchsorted(borders, start, side="right")]
        group = rows[start:stop]
        length = group["windows"].astype(np.int64)
        begin = np.arange(len(group)) * PHRASE_BYTES
        text = np.ascontiguousarray(group["text"]).view(np.uint8)
        suffixes = sliding_window_view(text, MATCH)[_all_windows(begin, length)]
        order = np.argsort(suffixes.view(f"V{MATCH}").ravel())
        doc = np.repeat(group["doc"].astype(np.uint64), length)
        fresh = _changes(suffixes[order])
        least = np.minimum.reduceat(doc[order], np.flatnonzero(fresh))
        earlier = np.empty(len(doc), np.uint64)
        earlier[order] = least[np.cumsum(fresh) - 1] < doc[order]
        offset = _all_windows(np.zeros(len(group), np.int64), length).astype(np.uint64)
        held[several[start:stop]] = np.bitwise_or.reduceat(earlier << offset, np.cumsum(length) - length)
        start = stop
    return held


def _sort_dictionary(key: tuple, table: pa.Table) -> pa.Table:
    """Tells each part, phrase by phrase, which windows start in a document with a smaller id."""
    entries, sizes = _joined(table, PHRASE)
    order = np.argsort(entries.view(f"V{PHRASE.itemsize}"))
    entries = entries[order]
    fresh = _changes(_content(entries))
    distinct, listed = entries[fresh], np.cumsum(fresh) - 1
    answer = np.empty(len(entries), np.uint64)
    answer[order] = np.where(entries["doc"] > distinct["doc"][listed], EVERY, held_earlier(distinct)[listed])
    own = np.split(answer, np.cumsum(sizes)[:-1])
    parts = table.column("part").to_pylist()
    return _blobs([(part, key[0].as_py(), held.tobytes()) for part, held in zip(parts, own, strict=True)])


def _remove(buckets: int, hash_bits: int):
    """The documents of a part without the bytes that earlier documents hold."""

    def remove(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        about = answers.column("bucket").to_numpy()
        phrases = _Phrases(table, _joined(answers.filter(pa.array(about == SHARED)), np.uint32)[0], hash_bits)
        told = dict(zip(about.tolist(), answers.column("content").to_pylist(), strict=True))
        held = np.zeros(len(phrases.distinct), np.uint64)
        for bucket, at in _spread(phrases.triggers, buckets):
            held[at] = np.frombuffer(told[bucket], np.uint64)
        held = np.where(phrases.later, EVERY, held[phrases.listed])

        ids = table.column("doc_id").to_numpy()
        out_ids, spans, kept, done = [], [], [], 0
        for places, data, starts, first, length in phrases.blocks:
            own = held[done : done + len(first)]
            done += len(first)
            whole, some = own == EVERY, (own != EVERY) & (own != 0)
            offset = _all_windows(np.zeros(some.sum(), np.int64), length[some])
            single = np.repeat(own[some], length[some]) >> offset.astype(np.uint64) & np.uint64(1) == 1
            at = _all_windows(first[some], length[some])[single]
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, first[whole], 1)
            np.add.at(depth, first[whole] + length[whole] + MATCH - 1, -1)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + MATCH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            for place, a, b in zip(places, starts[:-1], starts[1:], strict=True):
                lost = gone[a:b]
                spans.append(np.flatnonzero(np.diff(lost, prepend=False, append=False)) if lost.any() else ())
                kept.append(data[a:b][~lost].tobytes())
                out_ids.append(ids[place])
        return pa.table(
            {
                "doc_id": pa.array(out_ids, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.int64())),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    return remove


def without_repeats(docs: DataFrame, part_bytes: int = PART_BYTES, hash_bits: int = 64) -> DataFrame:
    """(doc_id, spans, kept): the bytes of each text that no earlier document holds in a run of ``MATCH``.

    ``spans`` lists where removed runs begin and end, in turn; ``kept`` joins what remains.
    About ``part_bytes`` of text are parsed in one piece.  Shorter hashes cost time and change no result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where(F.col("doc_id").isNotNull())
    size = known.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = size // part_bytes + 1
    # The text takes part in the hash so that rows which share an id are spread too.
    by_part = known.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).groupBy("part")
    shared = by_part.applyInArrow(_report_triggers(parts, hash_bits), BLOB).groupBy("bucket").applyInArrow(_find_shared, BLOB)
    held = (
        by_part.cogroup(shared.groupBy("part"))
        .applyInArrow(_report_phrases(parts, hash_bits), BLOB)
        .groupBy("bucket")
        .applyInArrow(_sort_dictionary, BLOB)
    )
    result = by_part.cogroup(shared.union(held).groupBy("part")).applyInArrow(
        _remove(parts, hash_bits), "doc_id long, spans array<long>, kept binary"
    )
    nameless = rows.where(F.col("doc_id").isNull()).select(
        "doc_id", F.array().cast("array<long>").alias("spans"), F.col("text").cast("binary").alias("kept")
    )
    return result.union(nameless)
