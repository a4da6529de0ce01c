"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier over hashed letter
n-grams learns each bit.  A text gets the language whose codeword is nearest to
the classifiers' answers, where a confident answer of a reliable classifier
weighs more.  Texts about as near to a second codeword are flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import text_batches, uniform, utf8

UNKNOWN = "und"
GRAMS = 4096

# Byte classes: letters in lower case, everything else in ASCII as a blank; other bytes belong to letters mostly.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_shares(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the share of each hashed three-byte gram among its letters, and whether it has a letter."""
    data, offsets = utf8(column)
    shares, letters = np.zeros((len(column), GRAMS), np.float32), np.zeros(len(column), bool)
    for i in range(len(column)):
        raw = data[offsets[i]:offsets[i + 1]]
        if not len(raw):
            continue
        total = np.zeros(GRAMS, np.int64)
        for start in range(0, len(raw), 1 << 20):  # whole texts, in pieces that overlap by one gram
            text = _LETTERS[raw[max(0, start - 2):start + (1 << 20)]]
            capital = np.flatnonzero((text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] <= 0x9E)) + 1
            text[capital] += 32
            blank = text == 32
            blank[1:] &= blank[:-1]
            text = text[~blank].astype(np.int32)
            if len(text) > 2:
                total += np.bincount((text[:-2] * 2531 + text[1:-1] * 499 + text[2:] * 43) % GRAMS, minlength=GRAMS)
            letters[i] |= bool(((text >= 97) & (text < 123)).any())
        if not letters[i]:
            letters[i] = any(c.isalpha() for c in raw.tobytes().decode("utf-8", "ignore"))
        shares[i] = total / max(1, total.sum())
    return shares, letters


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """One row of -1 and 1 per class: all distinct splits for up to five classes, else the best spread of random ones."""
    if n <= 5:
        columns = [c for c in itertools.product((-1, 1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns or [(1,) * n]).T.astype(np.float32)
    rng, best = np.random.default_rng(seed), None
    for _ in range(200):
        code = rng.choice([-1, 1], (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        apart = min(int((a != b).sum()) for a, b in itertools.combinations(code, 2))
        best = max(best or (-1, None), (apart, code), key=lambda x: x[0])
    return best[1].astype(np.float32)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray    # languages x bits
    weights: np.ndarray  # grams x bits
    bias: np.ndarray
    trust: np.ndarray    # how far each bit's classifier is to be believed

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest language, its score, and the score's lead over the second nearest."""
        answers = shares @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -answers * code) * self.trust).sum(1) for code in self.codes], 1)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        odds /= odds.sum(1, keepdims=True)
        ranked = np.sort(odds, 1)
        second = ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(odds))
        return loss.argmin(1), odds.max(1), ranked[:, -1] - second


def fit(shares: np.ndarray, languages: list[str], steps: int = 150) -> Model:
    """Logistic classifiers for all bits at once, each language with the same total weight."""
    names = sorted(set(languages))
    known = np.array([names.index(x) for x in languages])
    codes = codewords(len(names))
    weight = (1 / np.bincount(known, minlength=len(names)))[known].astype(np.float32)
    weight /= weight.sum()
    scale = 1 / np.sqrt(shares.mean(0) + 1e-5)
    x, y = shares * scale, codes[known]
    w, b = np.zeros((GRAMS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    last_w, last_b = w, b
    for step in range(steps):  # gradient descent with momentum
        push = step / (step + 3)
        at_w, at_b = w + push * (w - last_w), b + push * (b - last_b)
        slope = -y / (1 + np.exp(np.clip(y * (x @ at_w + at_b), -30, 30))) * weight[:, None]
        last_w, last_b = w, b
        w, b = at_w - 2 * (x.T @ slope + 1e-4 * at_w), at_b - 2 * slope.sum(0)
    right = ((np.sign(x @ w + b) == y) * weight[:, None]).sum(0)
    return Model(names, codes, (w * scale[:, None]).astype(np.float32), b, np.clip(2 * right - 1, 0.05, 1))


def learn_languages(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 400, seed: int = 3) -> Model | None:
    """Fit a model on about ``per_language`` labelled documents of each language, chosen by a hash of their id.

    Rows without a language or text teach nothing.  None if no row is left.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(id_col).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, per_language / n)]), F.col("lang"))
    sample = rows.where(uniform("doc_id", seed=seed) < share)

    def features(batches):
        for batch in text_batches(batches):
            shares, letters = gram_shares(batch.column(0))
            use = np.flatnonzero(letters)
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(use)), pa.array([shares[i].tobytes() for i in use], pa.binary())], names=["lang", "shares"])

    got = sample.select("text", "lang").mapInArrow(features, "lang string, shares binary").toArrow()
    if not got.num_rows:
        return None
    return fit(np.stack([np.frombuffer(x, np.float32) for x in got["shares"].to_pylist()]), got["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: Model | None, *, id_col: str = "doc_id", text: str = "text", lead: float = 0.1) -> DataFrame:
    """Per document: predicted language, score from 0 to 1, and whether a second language comes within ``lead``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if ``model`` is None.  The prediction sees nothing but the text.
    """
    def predicted(batches):
        for batch in text_batches(batches):
            shares, letters = gram_shares(batch.column(1))
            if model is None:
                letters[:] = False
            found, score, ahead = model.decode(shares) if model else (np.zeros(len(letters), int), np.zeros(len(letters)), np.ones(len(letters)))
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(found, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0).astype(float)), pa.array(letters & (ahead < lead))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text)).mapInArrow(
        predicted, f"doc_id {key}, lang_pred string, score double, ambiguous boolean")
