import random

from loomline.llm import repeats


def plain(texts):
    """Spans by looking up every 50-byte string in all documents."""
    data = [(i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, b in data:
        if i is not None:
            for p in range(len(b) - 49):
                first[b[p : p + 50]] = min(i, first.get(b[p : p + 50], i))
    out = []
    for i, b in data:
        gone = [False] * len(b)
        if i is not None:
            for p in range(len(b) - 49):
                if first[b[p : p + 50]] < i:
                    gone[p : p + 50] = [True] * 50
        edges = [p for p in range(len(b) + 1) if (p > 0 and gone[p - 1]) != (p < len(b) and gone[p])]
        out.append((i if i is not None else -1, edges, bytes(c for c, g in zip(b, gone, strict=True) if not g)))
    return sorted(out)


def found(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, list(r.spans), bytes(r.kept)) for r in df.collect())


def test_odd_documents(odd_docs, odd_texts):
    assert found(repeats.without_repeats(odd_docs)) == plain(odd_texts)


def test_texts_made_of_shared_pieces(spark):
    rng = random.Random(6)
    pieces = ["".join(rng.choice("ab c") for _ in range(rng.choice([20, 49, 50, 51, 90]))) for _ in range(25)]
    pieces += ["a" * 120, "ab" * 70, "-" * 49]
    texts = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))) for i in rng.sample(range(10**6), 150)]
    texts += [(-i, text) for i, text in texts[:5]] + [(texts[7][0], texts[8][1]), (3, "nul\0" * 30), (4, "nul\0" * 30 + "\0")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    assert found(repeats.without_repeats(docs)) == plain(texts)
    # Many parts, and hashes so short that most of them collide.
    assert found(repeats.without_repeats(docs, part_bytes=3000, hash_bits=5)) == plain(texts)


def test_large_dictionaries_are_sorted_in_steps(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(3)
    phrases = np.zeros(300, repeats.PHRASE)
    phrases["trigger"] = np.sort(rng.integers(0, 40, 300))
    text = np.frombuffer(b"ab" * 50 + b"abb" * 40, np.uint8)
    # Equal windows have equal triggers, so each trigger gets letters of its own.
    places = zip(phrases["trigger"], rng.integers(0, 120, 300), strict=True)
    phrases["text"] = [(text[i : i + repeats.PHRASE_BYTES] + np.uint8(t * 3)).tobytes() for t, i in places]
    phrases["windows"] = rng.integers(1, 51, 300)
    phrases["doc"] = rng.integers(0, 50, 300)
    whole = repeats.held_earlier(phrases)
    monkeypatch.setattr(repeats, "SORTED_WINDOWS", 400)
    assert whole.any() and (repeats.held_earlier(phrases) == whole).all()


def test_phrases_hold_every_window_once():
    import numpy as np

    texts = [b"short", b"", b"z" * 400, bytes(range(256)) * 2, b"x" * 50]
    starts = np.cumsum([0, *map(len, texts)])
    first, length, *_ = repeats.parse(np.frombuffer(b"".join(texts), np.uint8), starts)
    windows = sorted(p for a, n in zip(first, length, strict=True) for p in range(a, a + n))
    assert windows == [p for a, b in zip(starts, starts[1:], strict=False) for p in range(a, b - 49)]


def test_no_documents(no_docs):
    assert repeats.without_repeats(no_docs).count() == 0
