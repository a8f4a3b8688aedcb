"""Benchmark passages in documents, found by meaning first and confirmed word by word.

Documents are cut into overlapping passages at least as long as the longest
benchmark item.  Passages become TF-IDF vectors over the benchmark's telling words:
all but the very common ones, and in any case the rarest few of each item.
A randomised singular value decomposition over all passages gives a small latent
space: each task multiplies its passages with a sketch and the products are
summed by Spark.  For the search, items are grouped by length and each group has passages
of its own size.  A passage is a candidate when it covers enough of an item's vector in
the latent space, whatever else it holds.  A candidate counts when its longest common subsequence with the item covers enough of the
item's words, and enough of its answer, the item's last sentence.  Texts that drop,
add or replace a few words are thus found as well.

NULL and empty texts hold no passages and match nothing; items without a word are
ignored, and repeated items each report their matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUNCTUATION = b".,;:!?\"'()[]{}*#$%&|"
LATENT_DIMENSIONS = 128
SPARE_DIMENSIONS = 32  # of the random sketch, so that the leading directions come out well
LEAST_COVERED = 0.3  # of an item's latent vector; the space is approximate, so this stays well under LEAST_COMMON
LENGTH_RATIO = 1.5  # between the longest and the shortest item that share passages
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
ITEMS_PER_PASS = 5_000
COMMON_SHARE = 1 / 20_000  # of all words; a more frequent word tells little about a passage
RAREST_KEPT = 8
CHUNK = 1 << 18  # words of text whose passages are handled together
PASSAGES_AT_ONCE = 10_000
TERMS_AT_ONCE = 1 << 16  # whose vectors are held together


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation; marks that stand alone are no words."""
    return text.lower().encode().translate(None, PUNCTUATION).split() if text else []


def common_words(first: list[bytes], second: list[bytes]) -> int:
    """The length of the longest common subsequence of words, one machine word operation per row of the table."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(first)) - 1
    row = full
    for word in second:
        match = places.get(word)
        if match:
            kept = row & match
            row = (row + kept | row - kept) & full
    return len(first) - row.bit_count()


@dataclass
class Vectors:
    """``total`` sparse rows: ``passage``, ``term`` and ``times`` tell how often which term is in which row."""

    passage: np.ndarray
    term: np.ndarray
    times: np.ndarray
    total: int

    @classmethod
    def counted(cls, passage: np.ndarray, term: np.ndarray, total: int, terms: int) -> Vectors:
        """From a row and a term for each occurrence."""
        found, times = np.unique(passage * terms + term, return_counts=True)
        return cls(*np.divmod(found, max(1, terms)), times, total)


@dataclass
class Benchmark:
    """Items with their words and answers, and the terms that searches look at."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]

    def __post_init__(self) -> None:
        self.terms = {word: i for i, word in enumerate(sorted({w for item in self.words for w in item}))}
        self.stride = max((len(item) for item in self.words), default=1)

    def telling(self, counts: np.ndarray, total: float) -> Benchmark:
        """The same items with only those terms that are rare among ``total`` words, or the rarest of an item."""
        kept = {word for word, i in self.terms.items() if counts[i] <= COMMON_SHARE * total}
        for item in self.words:
            kept.update(sorted({w for w in item}, key=lambda w: (counts[self.terms[w]], w))[:RAREST_KEPT])
        out = Benchmark(self.ids, self.words, self.answers)
        out.terms = {word: i for i, word in enumerate(sorted(kept))}
        return out

    def by_length(self) -> list[np.ndarray]:
        """The places of the items, in groups of like length."""
        groups: list[list[int]] = []
        for place in sorted(range(len(self.words)), key=lambda i: len(self.words[i])):
            if not groups or len(self.words[place]) > LENGTH_RATIO * len(self.words[groups[-1][0]]):
                groups.append([])
            groups[-1].append(place)
        return [np.array(group) for group in groups]

    def places(self, words: list[list[bytes]], size: int) -> np.ndarray:
        """The terms among the words of several texts, joined; -1 for other words."""
        return np.fromiter(map(self.terms.get, chain.from_iterable(words), repeat(-1)), np.int64, size)

    def as_vectors(self) -> Vectors:
        """The items, a vector each."""
        sizes = [len(item) for item in self.words]
        term = self.places(self.words, sum(sizes))
        return Vectors.counted(np.repeat(np.arange(len(sizes)), sizes)[term >= 0], term[term >= 0], len(sizes), len(self.terms))


@dataclass
class Passages:
    """Some texts of a batch, from ``start`` on, cut into passages.

    Each passage is two strides long and begins one stride after the last.
    ``firsts`` has each text's first passage.
    """

    batch: pa.RecordBatch
    start: int
    words: list[list[bytes]]
    firsts: np.ndarray
    vectors: Vectors


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, list[list[bytes]]]]:
    """The words of the texts, lower-cased, in runs of bounded length."""
    for batch in batches:
        start, words, size = 0, [], 0
        for place, text in enumerate(batch.column(column)):
            words.append(words_of(text.as_py()))
            size += len(words[-1])
            if size > CHUNK or place == len(batch) - 1:
                yield batch, start, words
                start, words, size = place + 1, [], 0


def _passages(
    bench: Benchmark, batches: Iterator[pa.RecordBatch], strides: list[int], column: int = 0
) -> Iterator[tuple[int, Passages]]:
    """For each run of texts, its passages at one stride after the other, with the stride's place in the list."""
    for batch, start, words in _texts(batches, column):
        sizes = np.array([len(own) for own in words])
        terms = bench.places(words, int(sizes.sum()))
        at = np.flatnonzero(terms >= 0)
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, at, side="right")
        offset = at - ends[text] + sizes[text]
        for number, stride in enumerate(strides):
            counts = np.where(sizes > 0, np.maximum(1, -(-sizes // stride) - 1), 0)
            firsts = np.cumsum(counts) - counts
            place = offset // stride
            later, earlier = place < counts[text], place > 0
            passage = np.concatenate([(firsts[text] + place)[later], (firsts[text] + place - 1)[earlier]])
            term = np.concatenate([terms[at[later]], terms[at[earlier]]])
            vectors = Vectors.counted(passage, term, int(counts.sum()), len(bench.terms))
            yield number, Passages(batch, start, words, firsts, vectors)


def read_benchmark(items: DataFrame) -> list[Benchmark]:
    """The items in groups of bounded size; each group is one search over the documents."""
    rows = [
        (row.item_id, row.text) for row in items.select("item_id", "text").where("text is not null").toLocalIterator()
    ]
    rows = [(i, words_of(text), text) for i, text in rows if words_of(text)]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[2]))
    groups = []
    for start in range(0, len(rows), ITEMS_PER_PASS):
        part = rows[start : start + ITEMS_PER_PASS]
        sentences = [[s for s in re.split(r"(?<=[.!?])\s+", text) if words_of(s)] for _, _, text in part]
        groups.append(Benchmark([i for i, _, _ in part], [w for _, w, _ in part], [words_of(s[-1]) for s in sentences]))
    return groups


def _values(part: Vectors, weights: np.ndarray) -> np.ndarray:
    """TF-IDF values of a part's terms."""
    return ((1 + np.log(part.times)) * weights[part.term]).astype(np.float32)


def _weighted(part: Vectors, weights: np.ndarray) -> np.ndarray:
    """TF-IDF values of a part's terms, each row scaled to length one."""
    values = _values(part, weights)
    lengths = np.sqrt(np.bincount(part.passage, values**2, part.total))
    return (values / np.maximum(lengths[part.passage], 1e-9)).astype(np.float32)


def _products(part: Vectors, values: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passages that have terms, and their vectors times a matrix with a row for each term."""
    filled, first = np.unique(part.passage, return_index=True)
    if not len(filled):
        return filled, np.zeros((0, matrix.shape[1]), np.float32)
    return filled, _segment_sums(matrix, part.term, values, first)


def _segment_sums(matrix: np.ndarray, places: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``matrix`` at ``places``, times ``values``, over segments that begin at ``first``."""
    out = np.empty((len(first), matrix.shape[1]), np.float32)
    ends = np.append(first[1:], len(places))
    start = 0
    while start < len(first):
        stop = max(start + 1, int(np.searchsorted(ends, first[start] + TERMS_AT_ONCE, side="right")))
        own = slice(first[start], ends[stop - 1])
        out[start:stop] = np.add.reduceat(matrix[places[own]] * values[own, None], first[start:stop] - first[start])
        start = stop
    return out


def _sums(texts: DataFrame, out: np.ndarray, summed) -> np.ndarray:
    """Adds up over all tasks the rows of ``out``, which ``summed`` fills from a task's texts."""

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros_like(out)
        summed(batches, own)
        places = np.flatnonzero(own.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(list(own[places]), pa.list_(pa.float64()))], names=["place", "sums"]
        )

    parts = texts.mapInArrow(filled, "place long, sums array<double>")
    # One row for each term of the benchmark, whatever the number of documents.
    for row in parts.groupBy("place").agg(*[F.sum(F.col("sums")[k]) for k in range(out.shape[1])]).collect():
        out[row[0]] = row[1:]
    return out


def word_counts(texts: DataFrame, bench: Benchmark) -> np.ndarray:
    """How often each term occurs in the texts, and last how many words they have."""

    def count(batches: Iterator[pa.RecordBatch], out: np.ndarray) -> None:
        for _, _, words in _texts(batches, 0):
            size = sum(map(len, words))
            out[:-1, 0] += np.bincount(bench.places(words, size) + 1, minlength=len(out))[1:]
            out[-1] += size

    return _sums(texts, np.zeros((len(bench.terms) + 1, 1)), count)[:, 0]


def _multiply_twice(part: Vectors, weights: np.ndarray, sketch: np.ndarray, out: np.ndarray) -> int:
    """Add to ``out`` the rows' transpose times the rows times the sketch; returns how many rows have terms."""
    values = _weighted(part, weights)
    filled, products = _products(part, values, sketch)
    order = np.argsort(part.term, kind="stable")
    found, first = np.unique(part.term[order], return_index=True)
    if len(found):
        out[found] += _segment_sums(products, np.searchsorted(filled, part.passage[order]), values[order], first)
    return len(filled)


def leading_directions(product: np.ndarray, sketch: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of a matrix A, as columns, and its singular values, from AᵀA times a sketch.

    This is the Nyström form of the randomised decomposition, which needs A only once.
    """
    shift = 1e-8 * np.linalg.norm(product, 2)
    shifted = product + shift * sketch
    core = sketch.T @ shifted
    sizes, turned = np.linalg.eigh((core + core.T) / 2)
    sound = sizes > 1e-8 * max(sizes[-1], 1e-30)
    vectors, values, _ = np.linalg.svd(shifted @ (turned[:, sound] / np.sqrt(sizes[sound])), full_matrices=False)
    return vectors[:, :dimensions], np.sqrt(np.maximum(values[:dimensions] ** 2 - shift, 0))


def latent_space(texts: DataFrame, bench: Benchmark, weights: np.ndarray, dimensions: int, seed: int = 1) -> np.ndarray:
    """The terms' coordinates in the space of the leading singular vectors of all passages.

    The items join the passages with as much weight as all of them, so each keeps a
    place in the space even when no document holds it.
    """
    width = min(dimensions + SPARE_DIMENSIONS, len(bench.terms))
    sketch = np.random.default_rng(seed).normal(size=(len(bench.terms), width)).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch], out: np.ndarray) -> None:
        for _, part in _passages(bench, batches, [bench.stride]):
            out[-1] += _multiply_twice(part.vectors, weights, sketch, out)

    sums = _sums(texts, np.zeros((len(bench.terms) + 1, width)), multiply)
    items = np.zeros((len(bench.terms), width))
    count = _multiply_twice(bench.as_vectors(), weights, sketch, items)
    product = sums[:-1] + max(1.0, sums[-1, 0] / max(1, count)) * items
    return leading_directions(product, sketch.astype(float), dimensions)[0].astype(np.float32)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, dimensions: int = LATENT_DIMENSIONS, least_covered: float = LEAST_COVERED
) -> DataFrame:
    """(doc_id, item_id, first_word, cosine, common, answer): the best passage for each document and item that match.

    ``common`` and ``answer`` are the shares of the item's and its answer's words
    found in order in the passage that starts at ``first_word``.
    """
    texts = docs.select("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, first_word int, cosine double, common double, answer double"
    found = docs.sparkSession.createDataFrame([], schema)
    for bench in read_benchmark(items):
        counts = word_counts(texts, bench)
        telling = bench.telling(counts, counts[-1])
        weights = np.log((counts[-1] + 2) / (np.array([counts[bench.terms[w]] for w in telling.terms]) + 1)).astype(np.float32)
        bench, basis = telling, latent_space(texts, telling, weights, dimensions)
        found = found.union(docs.select("doc_id", "text").mapInArrow(_matcher(bench, weights, basis, least_covered), schema))
    best = F.max_by(
        F.struct("first_word", "cosine", "common", "answer"), F.struct("common", "answer", "cosine", -F.col("first_word"))
    )
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _matcher(bench: Benchmark, weights: np.ndarray, basis: np.ndarray, least_covered: float):
    """A function for tasks that gives the confirmed matches of their texts."""

    def lengths(rows: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    items = bench.as_vectors()
    latent = np.zeros((items.total, basis.shape[1]), np.float32)
    filled, products = _products(items, _values(items, weights), basis)
    latent[filled] = products
    groups = [(max(len(bench.words[i]) for i in group), group, latent[group]) for group in bench.by_length()]
    distinct = [frozenset(item) for item in bench.words]

    def confirmed(part: Passages, stride: int, group: np.ndarray, items: np.ndarray) -> Iterator[tuple]:
        filled, products = _products(part.vectors, _values(part.vectors, weights), basis)
        sizes = lengths(items).T
        wanted = (items.T / sizes**2).astype(np.float32)
        for start in range(0, len(filled), PASSAGES_AT_ONCE):
            own = products[start : start + PASSAGES_AT_ONCE]
            covered, norms = own @ wanted, lengths(own)
            last = None
            for row, column in np.argwhere(covered >= least_covered).tolist():
                if row != last:
                    last, passage = row, filled[start + row]
                    text = int(np.searchsorted(part.firsts, passage, side="right")) - 1
                    first = int(passage - part.firsts[text]) * stride
                    window = part.words[text][first : first + 2 * stride]
                    held = frozenset(window)
                item = int(group[column])
                size = len(bench.words[item])
                # Each word that the passage lacks is missing from the common subsequence too.
                if size - len(distinct[item] - held) < LEAST_COMMON * size:
                    continue
                common = common_words(bench.words[item], window) / size
                answer = common_words(bench.answers[item], window) / len(bench.answers[item])
                if common >= LEAST_COMMON and answer >= LEAST_ANSWER:
                    cosine = float(covered[row, column] * sizes[0, column] / norms[row, 0])
                    yield part.batch.column(0)[part.start + text].as_py(), bench.ids[item], first, cosine, common, answer

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _passages(bench, batches, [stride for stride, _, _ in groups], 1):
            rows = list(confirmed(part, *groups[number]))
            names = ["doc_id", "item_id", "first_word", "cosine", "common", "answer"]
            kinds = [part.batch.schema.field(0).type, pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return matched
