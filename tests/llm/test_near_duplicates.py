import random

import xxhash

from loomline.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius):
    """The smallest key reachable over values that differ in few bits, by comparing all pairs."""
    group = {key: key for key, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_follow_their_definition(odd_texts):
    assert [nd.fingerprint_of(t) for _, t in odd_texts] == [plain_fingerprint(t) for _, t in odd_texts]


def test_groups_of_odd_documents(odd_docs, odd_texts):
    rows = sorted({(i, plain_fingerprint(t)) for i, t in odd_texts if i is not None})
    wanted = plain_groups(rows, 4)
    found = nd.near_duplicate_groups(odd_docs).collect()
    assert len(found) == len(odd_texts)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == wanted
    assert {r.component_id for r in found if r.doc_id is None} == {wanted[1], wanted[2]}


def test_links_join_what_all_pairs_would_join(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(450):  # chains of changed copies
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    rows = list(enumerate(dict.fromkeys(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in rows]
    links = nd.fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"), 4).collect()
    by_node = dict(rows)
    assert all((by_node[a] ^ by_node[b]).bit_count() <= 4 for a, b in links)
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(rows, 4)


def test_any_cut_leaves_agreeing_blocks():
    rng = random.Random(9)
    for rows in (10, 10**6, 10**9, 10**13):
        masks = nd.block_masks(rows, 4)
        for _ in range(300):
            change = sum(1 << bit for bit in rng.sample(range(64), 4))
            assert any(change & mask == 0 for mask in masks)


def test_no_documents(no_docs):
    assert nd.near_duplicate_groups(no_docs).count() == 0
