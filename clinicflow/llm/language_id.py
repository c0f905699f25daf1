"""Tells the language of texts with a linear model over character n-grams.

Features are hashed two- and three-letter sequences, weighted by TF-IDF.  The
model is a sparse multinomial logistic regression, fitted with the
follow-the-regularised-leader update and elastic-net penalties, whose
probabilities are calibrated with a temperature on texts kept out of the fit.
Document frequencies cover every labelled text; the fit itself takes a bounded
sample with equally many texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.word_hashes import text_buffer

FEATURES = 1 << 16
UNKNOWN = "und"
_PRIMES = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """A number per code point: that of its lower case, or 0 if it is no letter."""
    if not _letters:
        codes = np.zeros(0x110000, dtype=np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                lower = chr(c).lower()
                codes[c] = ord(lower) if len(lower) == 1 else c
        _letters.append(codes)
    return _letters[0]


def letter_grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature numbers (0: none) at every character of all texts, per n-gram size.

    Also gives where each text's characters begin, and its number of letters.
    """
    raw, starts = text_buffer(texts)
    ahead = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    starts = ahead[starts]
    chars = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    codes = _letter_codes()[chars]
    letters = np.concatenate([[0], np.cumsum(codes > 0)])[starts]
    grams = []
    for size in (2, 3):
        features = np.zeros(len(codes), dtype=np.uint32)
        n = max(0, len(codes) - size + 1)
        total, some = np.full(n, size, dtype=np.uint32), np.zeros(n, dtype=bool)
        for k in range(size):
            total += codes[k : k + n] * _PRIMES[k]
            total ^= total >> np.uint32(15)
            some |= codes[k : k + n] > 0
        features[:n] = np.where(some, (total * _PRIMES[0] >> np.uint32(16)) % (FEATURES - 1) + 1, 0)
        for k in range(1, size):  # sequences that run into the next text
            features[starts[1:][starts[1:] >= k] - k] = 0
        grams.append(features)
    return grams, starts, np.diff(letters)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs (``FEATURES`` numbers, whatever the corpus)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                grams, starts, _ = letter_grams(batch.column(0).slice(at, 256))
                owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                present = np.zeros((len(starts) - 1, FEATURES), dtype=bool)
                for features in grams:
                    present[owner, features] = True
                total += np.count_nonzero(present, axis=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found, out = rows.toPandas(), np.zeros(FEATURES, dtype=np.int64)
    out[found["feature"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights per feature and language, with the IDF already multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, grams: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """One row per text; term frequencies are shares of the text's n-grams."""
        out = np.zeros((len(starts) - 1, len(self.languages)))
        n = np.zeros(len(starts) - 1)
        for features in grams:
            n += np.diff(np.concatenate([[0], np.cumsum(features > 0)])[starts])
            for c in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[c][features], dtype=np.float64)])
                out[:, c] += np.diff(sums[starts])
        return out / np.maximum(n, 1)[:, None] + self.bias


def _fit(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, visits: int, rate: float, l1: float, l2: float):
    """Follow-the-regularised-leader over (features, values, class) examples."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(-(-visits // max(1, len(examples)))):
        for k in order.permutation(len(examples)):
            features, values, label = examples[k]
            zf, nf = z[features], n[features]
            w = weights(zf, nf)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = nf + gradient**2
            z[features] = zf + gradient - (np.sqrt(grown) - np.sqrt(nf)) / rate * w
            n[features] = grown
    return weights(z, n)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    choices = np.exp(np.linspace(np.log(0.05), np.log(20), 120))
    rows = np.arange(len(labels))
    losses = [-np.log(np.maximum(_softmax(logits / t)[rows, labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_languages(
    labelled: DataFrame, sample: int = 4000, visits: int = 12000, rate: float = 0.5, l1: float = 0.002, l2: float = 0.01
) -> LanguageModel | None:
    """Learn from ``text, lang``; rows without either are left out.

    ``sample`` bounds the texts that the fit takes, shared out evenly among the
    languages, and ``visits`` how often it looks at one; document frequencies come from all rows.  Returns None if no row
    is labelled.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / sizes[lang])])
    chance = F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = labelled.where(chance < share[F.col("lang")]).limit(2 * sample).toArrow()
    frequencies = document_frequencies(labelled)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    idf[0] = 0

    labels = np.array([languages.index(x) for x in chosen.column("lang").to_pylist()], dtype=np.int64)
    texts, examples = chosen.column("text").combine_chunks(), []
    for k, label in enumerate(labels):
        own = np.concatenate(letter_grams(texts.slice(k, 1))[0])
        features, counts = np.unique(own[own > 0], return_counts=True)
        features, values = np.append(features, 0), np.append(counts / max(1, counts.sum()) * idf[features], 1.0)
        examples.append((features, values, label))  # feature 0 stands for the bias
    fitted, aside = [e for k, e in enumerate(examples) if k % 5], examples[::5]
    weights = _fit(fitted or examples, len(languages), visits, rate, l1, l2)
    model = LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None]).T, dtype=np.float32), weights[0].copy())
    if aside:
        model.temperature = _temperature(np.array([v @ weights[f] for f, v, _ in aside]), labels[::5])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All rows and columns of ``docs`` plus ``lang_pred`` and ``score`` (replaced if present).

    ``score`` is the calibrated probability of the prediction.  A null text, one
    without letters, or any text when there is no model, is ``und`` with score 0.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    at = kept.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                grams, starts, letters = letter_grams(part.column(at))
                names, scores = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                if model:
                    chances = _softmax(model.logits(grams, starts) / model.temperature)
                    names[letters > 0] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)][letters > 0]
                    scores[letters > 0] = chances.max(axis=1)[letters > 0]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"]
                )

    return docs.select(*kept).mapInArrow(identify, schema)
