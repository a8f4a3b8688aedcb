import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loomline.llm import byte_pairs


def known_encoder(rank_file):
    return tiktoken.Encoding(
        "known", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(rank_file), special_tokens={}
    )


def test_pieces_encode_as_a_plain_merge_does(rank_file):
    ranks = byte_pairs.parse_ranks(rank_file)

    def plain(piece):
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:], strict=False)]
            if min(pairs) == 1 << 60:
                break
            i = pairs.index(min(pairs))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.text(alphabet="abets hrn", min_size=1, max_size=40), st.text(min_size=1, max_size=20)))
    def check(text):
        piece = text.encode()
        assert byte_pairs.encode_piece(piece, ranks) == (plain(piece) if piece not in ranks else [ranks[piece]])

    check()


def test_documents_encode_like_the_public_library_and_decode_to_their_bytes(odd_docs, odd_texts, rank_file):
    known = known_encoder(rank_file)
    encoded = byte_pairs.encode_texts(odd_docs, rank_file, keep=("doc_id", "part"))
    rows = encoded.withColumn("bytes", byte_pairs.decoded_bytes(encoded.ids, rank_file)).collect()
    found = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.bytes)) for r in rows)
    wanted = sorted((i or -1, known.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_texts)
    assert found == wanted


def test_unusual_white_space_splits_like_the_public_library(spark, rank_file):
    texts = ["a\x1cb \x1d\x85c", " x　 y\xa0z", "1٠२ ½ x́y", "\x0b\x0c \r\n\n q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in byte_pairs.encode_texts(docs, rank_file).collect()}
    assert found == {i: known_encoder(rank_file).encode_ordinary(t) for i, t in enumerate(texts)}


def test_no_documents(no_docs, rank_file):
    assert byte_pairs.encode_texts(no_docs, rank_file).count() == 0
