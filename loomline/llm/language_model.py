"""Log-probabilities of texts under word counts and under a small causal attention model.

A text is its words, lower-cased, and one end mark.  The base score takes each word
from add-one smoothed counts over all training documents.

The model predicts subword ids of a public tokenizer.  One head of causal attention
reads the ids before a position and gives the odds of the next id's class; within a
class, ids follow their counts over all training documents.  Frequent ids are
classes of their own.  Training reads every training document as a whole: each task
runs gradient descent with numpy from the same weights, and Spark averages the results,
weighted by their number of ids, once per round.

Scoring cuts a text's ids into blocks.  A block's ids attend to the block before and to
earlier ids of their own, so windows overlap and each id is scored once, many blocks at a
time under one mask.

Word counts meet by hash: each part of the corpus reports its distinct words once, so a
frequent word gives one row per part.  NULL and empty texts hold the end mark alone.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.llm.byte_pairs import SPLIT_PATTERN, parse_ranks
from loomline.llm.corpus import shuffle_width

BLOCK = 16
WIDTH = 16
CLASSES = 64
UNITS = 1024  # ids the attention tells apart; rarer ones share the last few
SHARED_UNITS = 64
ROUNDS = 2
LONGEST = 12.0
BLOCKS_AT_ONCE = 256  # few enough to stay in the processor's cache
PART_BYTES = 64 << 20
CHUNK = 1 << 22  # characters of text whose words are looked up together


class Subwords:
    """The tokenizer's ids for words that follow a space; the id after the last one marks the end."""

    def __init__(self, rank_file: bytes):
        ranks = parse_ranks(rank_file)
        self.end = len(ranks)
        self.encode = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.starts_word = np.zeros(len(ranks), bool)
        self.starts_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, joined, and the number of ids of each; ``END`` has the end mark's id."""
        ends = [i for i, word in enumerate(words) if word == END]
        plain = [word for word in words if word != END]
        ids = self.encode((b" " + b" ".join(plain)).decode("utf-8", "replace")) if plain else []
        ids = np.fromiter(ids, np.int32, len(ids))
        first = np.flatnonzero(self.starts_word[ids])
        if len(first) != len(plain) or (len(first) and first[0]):
            # A word with a white-space character of its own may hold several ids that start with a space.
            apart = [self.encode(" " + word.decode("utf-8", "replace")) for word in plain]
            sizes = np.array([len(a) for a in apart], np.int64)
            ids = np.array([i for a in apart for i in a], np.int32)
        else:
            sizes = np.diff(np.append(first, len(ids)))
        for i in ends:
            ids = np.insert(ids, sizes[:i].sum(), self.end)
            sizes = np.insert(sizes, i, 1)
        return ids, sizes


END = b""  # stands for the end mark among words


@dataclass
class Chunk:
    """Texts as numbers: ``words`` are the distinct ones, ``codes`` their places, joined over texts of ``sizes`` words."""

    words: list[bytes]
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def each(cls, texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
        """The texts in runs of bounded length, in lower case; every text ends with ``END``."""
        for run in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
            run = pc.fill_null(run, "")
            read = np.cumsum(pc.utf8_length(run).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(run):
                stop = int(np.searchsorted(read, (read[start - 1] if start else 0) + CHUNK, "right")) + 1
                yield cls.of(run[start:stop])
                start = stop

    @classmethod
    def of(cls, texts: pa.Array) -> Chunk:
        """Only ASCII letters change case, and only ASCII white space separates words."""
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        # A space at the end of a text that has words splits off one more word, an empty one: ``END``.
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
        # Joined and split again, words become Python objects much faster than one by one.
        distinct = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        joined = pc.binary_join(distinct, " ")[0].as_buffer().to_pybytes()
        return cls(joined.split(b" "), coded.indices.to_numpy(), sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' values."""
        return np.add.reduceat(values[self.codes], np.cumsum(self.sizes) - self.sizes)

    def subwords(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and their number for each text, from the ids of the distinct words."""
        own = counts[self.codes]
        at = np.repeat((np.cumsum(counts) - counts)[self.codes] - np.cumsum(own) + own, own)
        at += np.arange(len(at))
        return ids[at], self.sums(counts)


@dataclass
class Layout:
    """How ids map to classes and units, and what each id adds to the log-probability of its class."""

    classes: np.ndarray
    units: np.ndarray
    within: np.ndarray
    priors: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, counts: np.ndarray, tokens: list[bytes]) -> Layout:
        """Frequent ids alone, the rest in alphabetical order cut into classes of about equal weight."""
        smooth = counts + 0.1
        order = np.argsort(-counts, kind="stable")
        alone = CLASSES // 2
        classes = np.zeros(len(counts), np.uint8)
        classes[order[:alone]] = np.arange(alone)
        rest = np.array(sorted(order[alone:].tolist(), key=lambda i: tokens[i]), np.int64)
        share = np.cumsum(smooth[rest]) / smooth[rest].sum()
        classes[rest] = alone + np.minimum((share * (CLASSES - alone)).astype(int), CLASSES - alone - 1)
        units = (UNITS - SHARED_UNITS + classes.astype(int) % SHARED_UNITS).astype(np.int16)
        units[order[: UNITS - SHARED_UNITS]] = np.arange(min(len(order), UNITS - SHARED_UNITS))
        totals = np.bincount(classes, smooth, CLASSES)
        within = np.log(smooth / totals[classes])
        return cls(classes, units, within, np.log(np.maximum(totals, 1e-9) / totals.sum()))


SHAPES = {
    "units": (UNITS + 1, WIDTH),  # the last one stands for the start of a text
    "near": (BLOCK, 2 * BLOCK),  # what a pair of places adds to the attention between them
    "ask": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "out": (WIDTH, CLASSES),
    "bias": (1, CLASSES),
}


def first_weights(priors: np.ndarray, seed: int = 9) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in SHAPES.items()}
    weights["bias"] = priors[None].astype(np.float32)
    return weights


def pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in SHAPES])


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([a * b for a, b in SHAPES.values()])[:-1]
    parts = np.split(np.asarray(flat, np.float32), ends)
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), parts, strict=True)}


def blocks_of(ids: np.ndarray, sizes: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input units and target ids in blocks, and which blocks begin a text.  Targets past a text's end are -1.

    ``ids`` joins texts of ``sizes`` ids.  The first block belongs to no text, so that each has one before it.
    """
    counts = -(-sizes // BLOCK)
    firsts = 1 + np.cumsum(counts) - counts
    targets = np.full((1 + counts.sum()) * BLOCK, -1, np.int32)
    targets[np.arange(len(ids)) + np.repeat(firsts * BLOCK - np.cumsum(sizes) + sizes, sizes)] = ids
    inputs = np.full(len(targets), UNITS, np.int32)
    inputs[1:] = layout.units[targets[:-1]]
    inputs[firsts * BLOCK] = UNITS
    begins = np.zeros(1 + counts.sum(), bool)
    begins[firsts] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), begins


_FUTURE = np.concatenate([np.zeros((BLOCK, BLOCK)), np.triu(np.full((BLOCK, BLOCK), -1e9), 1)], 1).astype(np.float32)


def projections(weights: dict[str, np.ndarray]) -> np.ndarray:
    """For each unit, side by side: its vector, what it asks for, its key and its value.

    Vectors longer than ``LONGEST`` are shortened, which keeps every exponential in range.
    """
    steps = np.concatenate([np.eye(WIDTH, dtype=np.float32), weights["ask"], weights["key"], weights["value"]], 1)
    table = (weights["units"] @ steps).reshape(-1, WIDTH)
    lengths = np.sqrt((table * table) @ np.ones(WIDTH, np.float32))
    if lengths.max() > LONGEST:
        table *= np.minimum(1, LONGEST / np.maximum(lengths, 1e-9))[:, None]
    table = table.reshape(-1, 4 * WIDTH)
    table[:, WIDTH : 2 * WIDTH] /= WIDTH**0.5
    return table


def attend(weights: dict[str, np.ndarray], own: np.ndarray, before: np.ndarray, begins: np.ndarray) -> dict:
    """The attention of blocks, given as their units' projections, to the blocks before them and to themselves.

    A block that begins a text sees nothing before it, and no place sees a later one.
    """
    ask = own[..., WIDTH : 2 * WIDTH]
    key, earlier = own[..., 2 * WIDTH : 3 * WIDTH], before[..., 2 * WIDTH : 3 * WIDTH]
    pull = np.empty((len(own), BLOCK, 2 * BLOCK), np.float32)
    np.matmul(ask, earlier.transpose(0, 2, 1), out=pull[:, :, :BLOCK])
    np.matmul(ask, key.transpose(0, 2, 1), out=pull[:, :, BLOCK:])
    pull += weights["near"] + _FUTURE
    pull[begins, :, :BLOCK] = -1e9
    np.exp(pull, out=pull)
    total = (pull.reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(-1, BLOCK, 1)
    state = pull[:, :, :BLOCK] @ before[..., 3 * WIDTH :]
    state += pull[:, :, BLOCK:] @ own[..., 3 * WIDTH :]
    state /= total
    state += own[..., :WIDTH]
    return {"pull": pull, "total": total, "state": state, "logits": state.reshape(-1, WIDTH) @ weights["out"] + weights["bias"]}


def log_odds(weights: dict[str, np.ndarray], layout: Layout, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The natural log-probability of each text; ``ids`` joins texts of ``sizes`` ids."""
    inputs, targets, begins = blocks_of(ids, sizes, layout)
    table = projections(weights)
    total = np.zeros(len(inputs))
    places = np.arange(BLOCKS_AT_ONCE * BLOCK)
    ones = np.ones(CLASSES, np.float32)
    for start in range(1, len(inputs), BLOCKS_AT_ONCE):
        stop = min(start + BLOCKS_AT_ONCE, len(inputs))
        seen = table.take(inputs[start - 1 : stop], 0)
        logits = attend(weights, seen[1:], seen[:-1], begins[start:stop])["logits"]
        wanted = targets[start:stop].ravel()
        chosen = logits[places[: len(wanted)], layout.classes[wanted]]
        np.exp(np.minimum(logits, 80, out=logits), out=logits)
        odds = chosen - np.log(logits @ ones) + layout.within[wanted]
        odds[wanted < 0] = 0
        total[start:stop] = odds.reshape(-1, BLOCK).sum(1)
    return np.add.reduceat(total, np.flatnonzero(begins)) if len(sizes) else np.zeros(0)


def descend(
    weights: dict[str, np.ndarray],
    layout: Layout,
    ids: np.ndarray,
    sizes: np.ndarray,
    rate: float = 0.01,
    batch: int = 128,
) -> dict[str, np.ndarray]:
    """One pass of gradient descent with adaptive steps over joined texts."""
    inputs, targets, begins = blocks_of(ids, sizes, layout)
    inputs = inputs.astype(np.int16)
    pairs = np.concatenate([np.roll(inputs, 1, 0), inputs], axis=1)
    classes = layout.classes[targets]
    flat = pack(weights)
    weights = unpack(flat)  # views, which follow each step
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    order = 1 + np.random.default_rng(4).permutation(len(inputs) - 1)
    ones = np.ones(batch * BLOCK, np.float32)
    for step, start in enumerate(range(0, len(order), batch), 1):
        at = order[start : start + batch]
        both, shape = pairs[at].astype(np.intp), (len(at), BLOCK, WIDTH)
        seen = projections(weights).take(both, 0)
        vectors, asked = seen[..., :WIDTH], seen[:, BLOCK:, WIDTH : 2 * WIDTH]
        run = attend(weights, seen[:, BLOCK:], seen[:, :BLOCK], begins[at])
        error, share = run["logits"], run["pull"]
        np.exp(np.minimum(error, 80, out=error), out=error)
        real = (targets[at].ravel() >= 0).astype(np.float32)
        real /= max(1, np.count_nonzero(real))
        error *= (real / np.maximum(error @ ones[:CLASSES], 1e-30))[:, None]
        error[np.arange(len(real)), classes[at].ravel()] -= real
        slope = {"out": run["state"].reshape(-1, WIDTH).T @ error, "bias": ones[: len(real)] @ error}
        state = (error @ weights["out"].T).reshape(shape)
        share /= run["total"]
        pull = state @ seen[..., 3 * WIDTH :].transpose(0, 2, 1)
        # What a place found, times its slope, is the mean of the pulls under its shares.
        found = run["state"] - vectors[:, BLOCK:]
        found *= state
        pull -= (found.reshape(-1, WIDTH) @ ones[:WIDTH]).reshape(-1, BLOCK, 1)
        pull *= share
        slope["near"] = ones[: len(at)] @ pull.reshape(len(at), -1)
        ask = (pull @ seen[..., 2 * WIDTH : 3 * WIDTH]).reshape(-1, WIDTH)
        ask /= np.float32(WIDTH**0.5)
        told = np.empty((len(at), 2 * BLOCK, 2 * WIDTH), np.float32)  # slopes of keys and values, side by side
        np.matmul(pull.transpose(0, 2, 1), asked, out=told[..., :WIDTH])
        np.matmul(share.transpose(0, 2, 1), state, out=told[..., WIDTH:])
        told = told.reshape(-1, 2 * WIDTH)
        slope["ask"] = vectors[:, BLOCK:].reshape(-1, WIDTH).T @ ask
        slope["key"], slope["value"] = np.split(vectors.reshape(-1, WIDTH).T @ told, 2, axis=1)
        back = (told @ np.concatenate([weights["key"], weights["value"]], 1).T).reshape(-1, 2 * BLOCK, WIDTH)
        state += (ask @ weights["ask"].T).reshape(shape)
        back[:, BLOCK:] += state
        cells = both[..., None] * WIDTH + np.arange(WIDTH)
        slope["units"] = np.bincount(cells.ravel(), back.ravel(), weights["units"].size)
        slopes = pack(slope).astype(np.float32)
        pace = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes**2 - square)
        flat -= pace * mean / (np.sqrt(square) + 1e-8)
    return weights


def subword_counts(texts: DataFrame, rank_file: bytes) -> np.ndarray:
    """How often each id occurs in all the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(rank_file)
        total = np.zeros(subwords.end + 1)
        for batch in batches:
            for chunk in Chunk.each(batch.column(0)):
                ids, sizes = subwords.of_words(chunk.words)
                times = np.bincount(chunk.codes, minlength=len(sizes))
                total += np.bincount(ids, np.repeat(times, sizes), len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "times"])

    counts = np.zeros(len(parse_ranks(rank_file)) + 1)
    # One row per id of the vocabulary, whatever the size of the corpus.
    for row in texts.select("text").mapInArrow(counted, "id long, times double").groupBy("id").agg(F.sum("times")).collect():
        counts[row[0]] = row[1]
    return counts


def train(texts: DataFrame, rank_file: bytes, rounds: int = ROUNDS) -> tuple[dict[str, np.ndarray], Layout]:
    """Fit the model on all blocks of every text, once in each round."""
    ranks = parse_ranks(rank_file)
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])] + [b"\xff"]
    layout = Layout.of(subword_counts(texts, rank_file), tokens)
    weights = first_weights(layout.priors)
    for turn in range(rounds):
        descent = _descent(weights, layout, rank_file, 0.02 / (1 + 2 * turn))
        moved = texts.select("text").mapInArrow(descent, "place int, weight double, ids double")
        means = moved.groupBy("place").agg(F.sum(F.col("weight") * F.col("ids")) / F.sum("ids")).collect()
        if means:
            flat = np.zeros(len(means), np.float32)
            flat[[row[0] for row in means]] = [row[1] for row in means]
            weights = unpack(flat)
    return weights, layout


def _descent(weights: dict[str, np.ndarray], layout: Layout, rank_file: bytes, rate: float):
    """A function for tasks that trains on their texts and gives each weight with the number of ids behind it."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, own, total = Subwords(rank_file), weights, 0
        for batch in batches:
            for chunk in Chunk.each(batch.column(0)):
                ids, sizes = chunk.subwords(*subwords.of_words(chunk.words))
                own = descend(own, layout, ids, sizes, rate)
                total += len(ids)
        if total:
            flat = pack(own).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat), pa.array(np.full(len(flat), float(total)))],
                names=["place", "weight", "ids"],
            )

    return trained


REPORT = "part int, bucket int, words binary, counts binary, total long, different long"


def _report(rows: list[tuple[int, int, np.ndarray, np.ndarray, int, int]]) -> pa.Table:
    """Rows of (part, bucket, word hashes, counts, all counts of the bucket, its distinct words that have a count)."""
    part, bucket, words, counts, total, different = list(zip(*rows, strict=True)) or [()] * 6
    return pa.table(
        {
            "part": pa.array(part, pa.int32()),
            "bucket": pa.array(bucket, pa.int32()),
            "words": pa.array([w.tobytes() for w in words], pa.binary()),
            "counts": pa.array([_small(c) for c in counts], pa.binary()),
            "total": pa.array(total, pa.int64()),
            "different": pa.array(different, pa.int64()),
        }
    )


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _count_words(buckets: int):
    """Each part's distinct words with their counts in its training documents."""

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        learn, words, times = table.column("learn").to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0)]
        for chunk in Chunk.each(table.column("text")):
            own, learn = np.split(learn, [len(chunk.sizes)])
            words.append(_hashes(chunk.words))
            times.append(np.bincount(chunk.codes, np.repeat(own, chunk.sizes), len(chunk.words)))
        codes, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, np.concatenate(times), len(codes)).astype(np.int64)
        bucket = (codes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        # Every bucket gets a row, if only to send back its totals.
        groups = np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))
        return _report([(key[0].as_py(), b, codes[at], counts[at], 0, 0) for b, at in enumerate(groups)])

    return counted


def _small(counts: np.ndarray) -> bytes:
    """Counts as bytes, with those from 255 on added in full at the end."""
    large = counts >= 255
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[large].astype("<i8").tobytes()


def _full(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=size)
    return counts


def _read_report(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    words = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
    return words, [_full(c, len(w)) for c, w in zip(table.column("counts").to_pylist(), words, strict=True)]


def _add_counts(table: pa.Table) -> pa.Table:
    """Tells each part the counts of its words over all parts, and the bucket's totals."""
    words, counts = _read_report(table)
    found, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, place, np.concatenate(counts))
    sums = int(totals.sum()), int(np.count_nonzero(totals))
    places = np.split(place, np.cumsum([len(w) for w in words])[:-1])
    parts = table.column("part").to_pylist()
    return _report([(part, 0, own, totals[at], *sums) for part, own, at in zip(parts, words, places, strict=True)])


def _score(weights: dict[str, np.ndarray], layout: Layout, rank_file: bytes):
    """A function for tasks that scores a part's documents with the counts it was told."""

    def scored(_: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        subwords = Subwords(rank_file)
        codes, counts = map(np.concatenate, _read_report(told))
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        train_tokens = sum(told.column("total").to_pylist())
        unit = np.log10(train_tokens + sum(told.column("different").to_pylist()) + 1.0)
        columns = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for chunk in Chunk.each(table.column("text")):
            found = counts[np.searchsorted(codes, _hashes(chunk.words))]
            columns["n_tokens"].append(chunk.sizes)
            columns["n_known"].append(chunk.sums((found > 0).astype(np.int64)))
            columns["base_score"].append(chunk.sums(np.log10(found + 1.0) - unit))
            ids, sizes = chunk.subwords(*subwords.of_words(chunk.words))
            columns["score"].append(log_odds(weights, layout, ids, sizes) / np.log(10))
        out = {name: pa.array(np.concatenate(parts)) for name, parts in columns.items()}
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "held_out": pc.invert(table.column("learn")),
                "n_tokens": out["n_tokens"],
                "n_known": out["n_known"],
                "train_tokens": pa.array([train_tokens] * len(table), pa.int64()),
                "base_score": out["base_score"],
                "score": out["score"],
            }
        )

    return scored


def score_documents(docs: DataFrame, learn: Column, rank_file: bytes, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Only documents where ``learn`` holds are learned from.  Scores are sums of
    log10 probabilities over the words and the end mark.  Words are counted and
    documents scored in parts of about ``part_bytes`` of text at most.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    weights, layout = train(rows.where("learn"), rank_file)
    width = shuffle_width(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = max(width, size // part_bytes + 1)
    by_part = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int")).groupBy("part")
    told = by_part.applyInArrow(_count_words(width), REPORT).groupBy("bucket").applyInArrow(_add_counts, REPORT)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_part.cogroup(told.groupBy("part")).applyInArrow(
        _score(weights, layout, rank_file),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
