"""Secrets in texts: patterns propose candidates, a random forest removes the false ones.

Long runs of letters and digits, values assigned to names such as ``password``, and the
passwords of links and of command options are candidates.  Most are harmless: card numbers, checksums, ids, links and long
words.  A forest trained on labelled findings tells them apart by length, changes
between kinds of characters, how much of the candidate dictionary words cover,
whether it is part of a path, and the words beside it.

``example_findings`` makes up the labelled findings the default model learns from;
reviewed findings of one's own can be added to them.  NULL and empty texts have no
findings.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.llm.forest import Node, forest_share, grow_forest

Finding = tuple[str, str, str, int]  # text before, candidate, text after, 1 if it is a secret

SECRET_NAME = r"(?i:pass(?:w(?:or)?d|phrase)?|pwd|secret|token|api_?key)"
CANDIDATE = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"
    # A link's or an option's password comes after the user: //user:password@host, -u user:password.
    r"|://[^\s:/@\"']{0,64}:(?P<link>[^\s/@\"']{6,})(?=@)"
    r"|(?<!\S)(?:-u|--user)[ \t=]{1,3}[\"']?[^\s:\"']{1,64}:(?P<option>[^\s\"']{6,})"
    r"|<[A-Za-z0-9_.\-]{0,64}" + SECRET_NAME + r"[A-Za-z0-9_.\-]{0,64}>[ \t]{0,3}(?P<element>[^\s<\"']{6,})(?=[ \t]{0,3}</)"
    # A name may go on before and after the telling word; a long name must not pass for a long run.
    r"|(?:(?=[A-Za-z0-9+/_\-]{16})[A-Za-z0-9+/_\-]*?)?" + SECRET_NAME + r"[A-Za-z0-9_\-]{0,64}"
    r"[\"']?[ \t]{0,3}(?:=>?|:)[ \t]{0,3}[\"']?(?P<value>[^\s\"']{6,})"
    r"|[A-Za-z0-9+/_\-]{16,}={0,2}"
)
CONTEXT = 40
MASK = "[SECRET]"

# Words whose presence just before a value speaks for a secret, and those that speak for something else.
SECRET_WORDS = "password passwd passphrase pass pwd secret token key apikey api_key auth credential credentials bearer private access aws"
OTHER_WORDS = (
    "sha sha1 sha256 md5 commit checksum digest hash uuid guid id order card account invoice phone iban isbn version "
    "http https www image file path page session"
)
# Common words and parts of words in identifiers and paths.
DICTIONARY = (
    "able about access account admin after all and application archive article assets backup base before build button "
    "cache category change class client code color com common config content copy core count css customer data date "
    "default detail dev directory document download edit email error event example export field file filter folder font "
    "form format from function group header height home html http icon image import index info input item java json "
    "label language library line link list local login main manager media menu message method mobile module name new "
    "number object option order org output page parent password path photo picture post print product profile project "
    "public query read release report request resource result return script search section server service session "
    "setting shop source start static status storage string style system table target template test text theme thread "
    "time title token tool type update upload user util value version video view web width window with world write www "
    "the tion ing ment ness ation ung lich keit heit schaft ción mente eaux elle"
)


@cache
def _words(listed: str) -> frozenset[str]:
    return frozenset(listed.split())


def _kind(character: str) -> str:
    if character.isdigit():
        return "d"
    if character.isalpha():
        return "u" if character.isupper() else "l"
    return "o"


def covered_share(candidate: str) -> float:
    """The share of characters that lie in dictionary words."""
    lowered = candidate.lower()
    known = _words(DICTIONARY)
    covered = i = 0
    while i < len(lowered):
        size = next((n for n in range(11, 2, -1) if lowered[i : i + n] in known), 0)
        covered += size
        i += size or 1
    return covered / max(1, len(lowered))


def finding_features(before: str, candidate: str, after: str) -> list[float]:
    kinds = [_kind(c) for c in candidate]
    n = len(candidate)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    counts = Counter(kinds)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(candidate).values())
    beside = re.findall(r"[a-z0-9]+", before.lower())[-3:]
    return [
        n,
        changes / max(1, n - 1),
        entropy,
        counts["d"] / n,
        counts["u"] / n,
        counts["l"] / n,
        float(all(c in string.hexdigits for c in candidate)),
        covered_share(candidate),
        candidate.count("/") + float(before.endswith(("/", ".", "@", "?", "&"))) + float(after.startswith(("/", ".", "@"))),
        float(before.rstrip(" \t\"'").endswith(("=", ":", ">"))),
        float(any(word in _words(SECRET_WORDS) for word in beside)),
        float(any(word in _words(OTHER_WORDS) for word in beside)),
        float(candidate.startswith(("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ", "AIza", "-----BEGIN"))),
    ]


def example_findings(rows: int = 4000, seed: int = 3) -> list[Finding]:
    """Made-up findings, half of them secrets; none of the values was ever in use."""
    rng = np.random.default_rng(seed)
    hexes, letters = "0123456789abcdef", string.ascii_letters + string.digits
    words = sorted(_words(DICTIONARY))

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), int(rng.integers(low, high + 1))))

    def pick(*options: str) -> str:
        return str(rng.choice(options))

    def phrase(gap: str, low: int, high: int) -> str:
        return gap.join(rng.choice(words, int(rng.integers(low, high + 1))))

    def secret() -> tuple[str, ...]:
        prose = phrase(" ", 1, 4)
        name = pick("password", "secret", "token", "api_key", "auth token", "access key", "pwd", "DB_PASS")
        gap = pick("=", " = ", ": ", ' = "', "='", " => '")
        user, host = phrase("", 1, 1), phrase(".", 1, 3)
        return [
            lambda: (f"{prose} ", pick("AKIA", "ASIA") + draw(string.ascii_uppercase + "234567", 16, 16)),
            lambda: (f"{prose} ", pick("ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "AIza") + draw(letters, 24, 40)),
            lambda: (f"{prose} {name}{gap}", draw(hexes, 16, 64)),
            lambda: (f"{prose} {name}{gap}", draw(letters + "+/_-", 10, 44)),
            lambda: (f"{prose} {name}{gap}", draw(letters + "!#%&*", 8, 16)),
            lambda: (f"{prose} ", draw(letters + "+/", 36, 44)),
            lambda: ("", "-----BEGIN PRIVATE KEY-----" + draw(letters + "+/", 60, 200)),
            lambda: (f"{prose} {pick('postgres', 'https', 'ftp')}://{user}:", draw(letters + "!#%&*", 8, 16), f"@{host}/"),
            lambda: (f"curl {pick('-u', '--user')} {user}:", draw(letters + "!#%&*", 8, 16), f" https://{host}"),
            lambda: (f"<{name}>", draw(letters + "!#%&*", 8, 16), f"</{name}>"),
        ][int(rng.integers(10))]()

    def harmless() -> tuple[str, ...]:
        prose = phrase(" ", 1, 4)
        name = pick("sha256", "commit", "md5", "checksum", "uuid", "id", "order")
        return [
            lambda: (f"{prose} ", draw(string.digits, 16, 19)),
            lambda: (f"{prose} {name} ", draw(hexes, 32, 64)),
            lambda: (f"{prose} {name}: ", "-".join(draw(hexes, n, n) for n in (8, 4, 4, 4, 12))),
            lambda: (f"{prose} ", phrase("", 3, 6)),
            lambda: (f"{prose} ", phrase("", 3, 6).upper()),
            lambda: (f"{prose} ", phrase(pick("-", "_", "/"), 3, 7)),
            lambda: (f"https://www.{phrase('', 1, 2)}.com/", phrase("/", 2, 5) + "/" + draw(string.digits, 3, 8)),
            lambda: (f"{prose} ", "".join(draw(pick("aeiou", "aeo"), 1, 1) + draw("nrstlhdm", 1, 2) for _ in range(9))),
            lambda: (f"{prose} ", pick("-", "_", "=", "a", "0") * int(rng.integers(16, 60))),
            lambda: (f"{prose} {pick('password', 'token', 'secret', 'pass')}: ", phrase("", 1, 2)),
            lambda: (f"https://{phrase('', 1, 1)}:", phrase("", 1, 2), f"@{phrase('.', 1, 3)}/"),
            lambda: (f"<{pick('password', 'token')}>", phrase("", 1, 2), "</"),
        ][int(rng.integers(12))]()

    found = []
    for i in range(rows):
        before, candidate, *after = harmless() if i % 2 else secret()
        found.append((before, candidate, after[0] if after else pick("", " ", '"', ".\n", ", "), 1 - i % 2))
    return found


def fit_findings(findings: list[Finding], trees: int = 30, depth: int = 8) -> list[Node]:
    """A random forest over the features of labelled findings."""
    rows = np.array([finding_features(*finding[:3]) for finding in findings])
    return grow_forest(rows, np.array([finding[3] for finding in findings]), trees, depth, tried=4, least=2)


def scan(text: str, forest: list[Node], threshold: float) -> list[tuple[int, int, float]]:
    """(start, end, score) of each secret in a text, by character."""
    spans, features = [], []
    for match in CANDIDATE.finditer(text):
        start, end = match.span(match.lastgroup or 0)
        candidate = text[start:end].rstrip(".,;:)")
        # Plain words and numbers are most of the long runs; a secret mixes kinds of characters.
        if match.lastgroup is None and (candidate.isalpha() or candidate.isdigit()):
            continue
        if not candidate:
            continue
        end = start + len(candidate)
        spans.append((start, end))
        features.append(finding_features(text[max(0, start - CONTEXT) : start], candidate, text[end : end + CONTEXT]))
    if not spans:
        return []
    scores = forest_share(forest, np.array(features))
    return [(a, b, float(s)) for (a, b), s in zip(spans, scores, strict=True) if s >= threshold]


def find_secrets(docs: DataFrame, forest: list[Node] | None = None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, start, end, score, value): each secret in the whole texts, by character position from 0."""
    model = forest or fit_findings(example_findings())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, a, b, score, text[a:b])
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                if text
                for a, b, score in scan(text, model, threshold)
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int32(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "start", "end", "score", "value"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, start int, end int, score double, value string"
    )


def without_secrets(text: Column, forest: list[Node] | None = None, threshold: float = 0.5) -> Column:
    """The text with each secret replaced by a mask; NULL stays NULL."""
    model = forest or fit_findings(example_findings())

    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, done = [], 0
            for a, b, _ in scan(text, model, threshold) if text else ():
                parts += [text[done:a], MASK]
                done = b
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pd.Series(out, dtype=object)

    masked.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(masked, "string")(text)
