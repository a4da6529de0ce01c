"""Find credentials in texts, with a random forest that removes false findings.

Candidates are long runs of characters that keys and tokens are made of, private
key blocks, and whatever is assigned to a credential's name, of any length and
with any signs.  The forest judges each by its length, how often it changes between kinds of
characters, how much of it ordinary words cover, whether it is part of a path or
address, and the words and signs beside it.  The rule that labels examples where
no reviewed findings exist is not among them.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import stored, text_batches, uniform
from clipyard.llm.quality_trees import Trees, grow

# An equals sign is part of a value only as padding at its end; elsewhere it parts a name from a value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/.\-])[A-Za-z0-9_+/.\-]{10,}+(?:={1,6}(?![A-Za-z0-9_+/=.\-]))?")
SHORTEST = 16
# Words that announce a credential, and words that announce a harmless long string.
NAMING = re.compile(r"(?i)secret|token|passw|pwd|credential|auth|bearer|api.?key|access.?key|private.?key")
HARMLESS = re.compile(r"(?i)sha\d*|md5|hash|checksum|digest|commit|uuid|guid|example|version|https?:|www|@")
NAMED = (r"(?i)(?:secret|token|passw(?:or)?d|passphrase|(?<![a-z])pass(?![a-z])|pwd|credential|authorization|api.?key|access.?key|private.?key)"
         r"\w{0,40}(?:[ \-]key)?\\?[\"'`]?\s*(?:=>|:=|==?|:)\s*")
NAME_PARTS = ("secret", "token", "pass", "pwd", "credential", "authorization", "key")  # every name holds one of these
SCHEME = r"(?:(?:bearer|basic|token)\s+)?"
ASSIGNED = re.compile(NAMED + r"(?:\\?[\"'`])*" + SCHEME + "$")
# A value in quotes ends at the closing one.  A bare one ends at a space or quote, at the next
# parameter of an address, or before the punctuation that closes a list, call or sentence.
VALUE = re.compile(NAMED + r"(?:(?P<quote>\\?[\"'`])" + SCHEME + r"(?P<quoted>(?:(?!(?P=quote))(?:\\[^\n]|[^\n]))++)(?P=quote)"
                   r"|(?:\\?[\"'`])*" + SCHEME + r"(?P<bare>(?:(?!&\w+=|[,;.)\]}]{0,4}(?:[\s\"'`]|\\[\"'`]|$))[^\s\"'`])++))")
# A private key with its first and last line; of one that is cut off, the lines that are there.
BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY[A-Z ]{0,40}-----(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,40}PRIVATE KEY[A-Z ]{0,40}-----"
                   r"|(?:(?:\s|\\n)*+[A-Za-z0-9+/]{16,}+=*+)*+)")
# How the keys of well-known services begin.
PREFIXED = re.compile(r"(?:A[KS]IA[A-Z0-9]{12}|gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[srp]k_(?:live|test)_|sk-|AIza|ya29\.|npm_|pypi-|hf_|SG\.|eyJ[\w\-]+\.eyJ)"
                      r"(?=[\w.\-]*\d)")
BEARER = re.compile(r"(?i)\bbearer\s+$")
# What stands for a value that is kept elsewhere: a variable, a placeholder, a call.
ELSEWHERE = re.compile(r"(?i)\$\{?\w+\}?|<[^<>]*>|\{+[^{}]*\}*|%\(?\w+\)?s?|\*+|x+|\.+|[a-z_.]{3,}[(\[][a-z_., ]*")
COUNTED = re.compile(r"(?i)tokens?\w*[\"'`]?\s*(?:=>|:=|==?|:)\s*[\"'`]?$")  # a number after "tokens" counts them
BEFORE = 100  # characters that a name, its separator and quotes may take
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "path", "naming_before", "harmless_before", "naming_after",
            "assigned", "quoted", "address", "punctuation"]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end, in characters, of each candidate in a whole text, in order and without overlaps."""
    folded = text.casefold()
    named = any(part in folded for part in NAME_PARTS)  # much faster than the search for values
    spans = _beside([m.span() for m in BLOCK.finditer(text)], [m.span(m.lastgroup) for m in VALUE.finditer(text)] if named else [])
    return _beside(spans, [m.span() for m in CANDIDATE.finditer(text) if m.end() - m.start() >= SHORTEST])


def _beside(spans: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans and those of the others that overlap none of them, in order."""
    i, free = 0, []
    for a, b in more:
        while i < len(spans) and spans[i][1] <= a:
            i += 1
        if i == len(spans) or b <= spans[i][0]:
            free.append((a, b))
    return sorted(spans + free)


def written_as_secret(text: str, start: int, end: int) -> bool:
    """Whether a value has a form that credentials are written in.

    These are private key blocks, keys that begin like those of well-known
    services, bearer tokens with digits, and values assigned to a credential's
    name, unless they are plain words or names or stand for a value kept elsewhere.
    """
    value, before = text[start:end], text[max(0, start - BEFORE):start]
    digits = any(c.isdigit() for c in value)
    if BLOCK.match(value) or PREFIXED.match(value) or digits and BEARER.search(before):
        return True
    if not ASSIGNED.search(before) or ELSEWHERE.fullmatch(value):
        return False
    if digits:
        return not (COUNTED.search(before) and re.fullmatch(r"[\d.,_]{1,15}[kKmM]?", value))
    return not re.search(r"\s", value) and (before[-1:] in "\"'`" or re.search(r"[^\w.\-/]", value) is not None)


def label(text: str, start: int, end: int) -> bool | None:
    """True for a secret, False for a harmless string, None if its surroundings do not tell.

    Harmless are strings of words and long numbers, and those that follow a word
    such as "commit" or an address, unless a credential is named before them.
    What is assigned to a credential's name without being written as one is
    harmless too, but a plain word after "password" may be either.
    """
    if written_as_secret(text, start, end):
        return True
    before = text[max(0, start - BEFORE):start]
    if assigned := ASSIGNED.search(before):
        return None if re.match("(?i)pass|pwd", assigned[0]) and not ELSEWHERE.fullmatch(text[start:end]) else False
    before = before[-40:]
    if NAMING.search(before):
        return None
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+|\d+", text[start:end])
    readable = sum(map(len, parts)) >= 3.5 * len(parts)  # parts of a random string have about two characters
    return False if readable or HARMLESS.search(before) else None


def features(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    value, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 40]
    n = end - start
    kinds = [_kind(c) for c in value]
    covered = 0
    for run in re.findall("[a-z]{3,}", value.lower()):
        i = 0
        while i < len(run):  # longest ordinary word from each place on
            size = next((k for k in range(min(12, len(run) - i), 2, -1) if run[i:i + k] in words), 0)
            covered += size
            i += size or 1
    m = len(kinds)
    return [np.log(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / m, kinds.count(0) / m, kinds.count(2) / m, len(set(value)) / min(m, 64),
            covered / m, value.count("/") + value.count("."), len(NAMING.findall(before)), len(HARMLESS.findall(before)), len(NAMING.findall(after)),
            float(before.rstrip("\"'`\\ ")[-1:] in (":", "=", ">")), float(before[-1:] in "\"'`" and before != ""), float(before[-1:] == "@" or after[:1] == "@"),
            sum(not c.isalnum() for c in value) / m]


@dataclass
class Forest:
    words: frozenset[str]
    trees: list[tuple[np.ndarray, Trees]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Mean vote of the trees; 0 if there are none."""
        return np.mean([t.score(x[:, columns]) for columns, t in self.trees], 0) if self.trees and len(x) else np.zeros(len(x))


def common_words(docs: DataFrame, *, text: str = "text", most: int = 5_000) -> frozenset[str]:
    """The dictionary: the ``most`` frequent words of 3 to 12 letters, counted over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("w"))
    return frozenset(r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(most).collect())


def label_findings(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", sample: int = 20_000, seed: int = 23) -> DataFrame:
    """Findings labelled by what surrounds them, for corpora without reviewed ones.

    Findings whose surroundings do not tell are left out.  Columns: context (the
    value with up to 100 characters before and 40 after it), start and end of the
    value in it, and secret.  About ``sample`` of either kind are returned, chosen
    by a hash.
    """
    def find(batches):
        for batch in text_batches(batches):
            out = []
            for key, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for a, b in candidates(t or ""):
                    low = max(0, a - BEFORE)
                    secret = label(t, a, b)
                    if secret is not None:
                        out.append((key, t[low:b + 40], a - low, b - low, secret))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [()] * 5, (
                batch.schema.types[0], pa.string(), pa.int32(), pa.int32(), pa.bool_()), strict=True)], names=["doc_id", "context", "start", "end", "secret"])

    key = docs.schema[id_col].dataType.simpleString()
    found = stored(docs.select(F.col(id_col), F.col(text)).mapInArrow(find, f"doc_id {key}, context string, start int, end int, secret boolean"))
    count = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    share = F.when(F.col("secret"), sample / max(1, count.get(True, 0))).otherwise(sample / max(1, count.get(False, 0)))
    return found.where(uniform("doc_id", "start", "context", seed=seed) < share).select("context", "start", "end", "secret")


def fit_forest(findings: DataFrame, words: frozenset[str], *, trees: int = 30, depth: int = 6, most: int = 40_000, seed: int = 29) -> Forest:
    """A forest from labelled findings: each tree sees a resample of them and about two thirds of the features.

    Of more than ``most`` findings, about that many are used, chosen by a hash.
    """
    used = findings.where(uniform("context", "start", seed=seed) < most / max(1, findings.count())).toArrow().to_pylist()
    used.sort(key=lambda r: (r["context"], r["start"], r["end"], r["secret"]))
    if not used:
        return Forest(words, [])
    x = np.array([features(r["context"], r["start"], r["end"], words) for r in used], np.float32)
    y = np.array([r["secret"] for r in used], float)
    rng, forest = np.random.default_rng(seed), []
    for _ in range(trees):
        rows = rng.integers(0, len(x), len(x))
        columns = np.sort(rng.choice(x.shape[1], 2 * x.shape[1] // 3, replace=False))
        forest.append((columns, grow(x[rows][:, columns], y[rows], trees=1, depth=depth, rate=1.0)))
    return Forest(words, forest)


def _judged(texts: list[str], forest: Forest) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    spans = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t)]
    x = np.array([features(texts[i], a, b, forest.words) for i, a, b in spans], np.float32).reshape(len(spans), len(FEATURES))
    return spans, forest.score(x)


def scan_secrets(docs: DataFrame, forest: Forest, *, id_col: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per candidate: document, place in characters, length, SHA-256 of the value, score and verdict.

    Values themselves are not returned.  Null and empty texts have no candidates.
    """
    def scan(batches):
        for batch in text_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans, score = _judged(texts, forest)
            i, a, b = np.array(spans, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(i)), pa.array(a), pa.array(b - a),
                 pa.array([hashlib.sha256(texts[k][s:e].encode()).hexdigest() for k, s, e in spans], pa.string()), pa.array(score), pa.array(score >= threshold)],
                names=["doc_id", "start", "n_chars", "value_sha256", "score", "is_secret"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(
        scan, f"doc_id {key}, start bigint, n_chars bigint, value_sha256 string, score double, is_secret boolean")


def redact_secrets(docs: DataFrame, forest: Forest, *, text: str = "text", threshold: float = 0.5, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each found secret replaced by ``mark``; all other columns and texts are unchanged."""
    at = docs.columns.index(text)

    def redact(batches):
        for batch in text_batches(batches):
            texts = batch.column(at).to_pylist()
            spans, score = _judged([t or "" for t in texts], forest)
            for (i, a, b), s in reversed(list(zip(spans, score, strict=True))):
                if s >= threshold:
                    texts[i] = texts[i][:a] + mark + texts[i][b:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.types[at]))

    return docs.mapInArrow(redact, docs.schema)
