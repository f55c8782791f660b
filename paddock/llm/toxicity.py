"""Scores how likely texts are toxic, with a linear model of their words learned online (FTRL-proximal).

A text is the set of its words, pairs of neighbours and pairs with one word between (skip-grams), each hashed to one of a
fixed number of weights.  A word also stands as its first letters alone, so that its endings share what is learned.
Every weight has a learning rate of its own, which falls as its feature is seen, and stays at zero until the evidence
outweighs an L1 penalty.  What is left is small enough to send to every worker.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir

WORD = re.compile(r"[^\W\d_]+")
BITS = 22
STEM = 4
#: Odd factors that tell the parts of a feature apart.
SECOND, SKIPPED, STEMMED = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Words whose hashes a worker keeps.
MOST_WORDS = 200_000
#: Learning rate, its smoothing, and the L1 and L2 penalties.  A text adds at most one to a feature in each pass, so with
#: this L1 no feature of fewer than four texts gets a weight.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 6.0, 0.0
PASSES = 2


class _Hashes(defaultdict):
    """Hash of each word and of its first letters, worked out once."""

    def __missing__(self, word: str) -> tuple[int, int]:
        self[word] = found = xxhash.xxh3_64_intdigest(word), xxhash.xxh3_64_intdigest(word[:STEM])
        return found


def features(text: str | None, hashes: _Hashes) -> np.ndarray:
    """Places of a text's features among the weights, each once, in ascending order."""
    if len(hashes) > MOST_WORDS:
        hashes.clear()
    words = np.array([hashes[w] for w in WORD.findall((text or "").lower())], np.uint64).reshape(-1, 2)
    word, stem = words[:, 0], words[:, 1]
    found = np.concatenate([word, stem * STEMMED, word[:-1] + word[1:] * SECOND, word[:-2] + word[2:] * SKIPPED])
    return np.unique(found * SECOND >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that aren't zero, and the log-odds of a text without any of them."""

    places: np.ndarray
    weights: np.ndarray
    base: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.places] = self.weights
        return out


def _chance(odds: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(odds, -35, 35))))


def train(texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Weights from texts given as features, in several passes over them in the order given."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    base = float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 9)))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) > L1, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(PASSES):
        for own, label in zip(texts, toxic.tolist()):
            w = weights(own)
            g = _chance(base + w.sum()) - label
            z[own] += g - (np.sqrt(n[own] + g * g) - np.sqrt(n[own])) / ALPHA * w
            n[own] += g * g
    w = weights(slice(None))
    places = np.flatnonzero(w)
    return ToxicityModel(places, w[places].astype(np.float32), base)


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model of labelled texts (toxic: 1 or 0; null isn't a label), read in the order of a hash of the text.

    One task learns from all rows, so their number must be bounded.  Without rows every text gets a tenth."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, labels = _Hashes(), [], []
        for batch in batches:
            texts += [features(t.as_py(), hashes).astype(np.int32) for t in batch.column(0)]
            labels += batch.column(1).to_pylist()
        found = train(texts, np.array(labels, bool))
        yield pa.RecordBatch.from_arrays([pa.array([found.places.astype(np.int32).tobytes()]), pa.array([found.weights.tobytes()]),
                                          pa.array([found.base])], ["places", "weights", "base"])

    rows = (labelled.where(F.col(toxic).isNotNull()).select(F.col(text).cast("string"), (F.col(toxic) == 1).alias("toxic"), F.xxhash64(text).alias("order"))
            .repartition(1).sortWithinPartitions("order", "toxic").drop("order"))
    row = rows.mapInArrow(fit, "places binary, weights binary, base double").first()
    if not row:
        return train([], np.zeros(0, bool))
    return ToxicityModel(np.frombuffer(row["places"], np.int32), np.frombuffer(row["weights"], np.float32), row["base"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance that a text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, hashes = model.dense(), _Hashes()
        for texts in batches:
            yield pa.array([_chance(model.base + float(weights[features(t.as_py(), hashes)].sum())) for t in texts], pa.float64())

    return score(text.cast("string"))


def with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", fit_rows: int = 15_000) -> DataFrame:
    """One row for each row of ``docs``: its key, held_out, score (0 to 1) and predicted (1 from a half on).

    A fifth of the keys, chosen by CRC-32, is held out: their labels are never learned from, so they can tell how good
    the scores are.  Of the other labelled documents about ``fit_rows`` are used, chosen by a hash of the key.  A null
    key is held out.  Repeated keys, labels and texts count as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select(F.col(key), F.col("toxic"))
    part = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(part * 1_000_000))
    model = learn_toxicity(docs.select(key, text).join(F.broadcast(chosen), key), text)
    scored = docs.select(F.col(key), held_out.alias("held_out"), toxicity(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
