"""Scoring texts for toxicity by their character n-grams.

The classifier is linear over which n-grams a text contains. Each n-gram's feature is scaled by
its naive Bayes log-count ratio between toxic and other texts, and a logistic regression over the
scaled features sets the weights. N-grams are hashed into a fixed number of buckets, so the model
is a table of bounded size however much text it is fitted on or applied to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.session import store

SIZES = (4, 5)
BITS = 19
#: Odd multipliers that mix the characters of an n-gram into one number.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


def buckets(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-gram buckets of a text, without case; only ``wanted`` ones if given.

    White space counts as one blank, also before the first and after the last word.
    """
    plain = f" {' '.join((text or '').lower().split())} "
    chars = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    found = []
    for size in SIZES:
        n = len(chars) - size + 1
        if n <= 0:
            continue
        mixed = chars[:n] * FACTORS[0]
        for i in range(1, size):
            mixed ^= mixed >> np.uint32(15)
            mixed += chars[i:i + n]
            mixed *= FACTORS[i]
        mixed >>= np.uint32(32 - BITS)
        found.append(mixed if wanted is None else mixed[wanted[mixed]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint32)


class ToxicityModel(NamedTuple):
    """A weight for each bucket (most are zero) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        total = self.intercept + float(self.weights[buckets(text, self.weights != 0)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _logistic(rows: np.ndarray, features: np.ndarray, values: np.ndarray, toxic: np.ndarray,
              n_features: int, penalty: float, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and intercept of a penalised logistic regression on sparse rows, by Newton
    steps. Rows become dense a few thousand at a time."""
    n, at = len(toxic), 4096
    w = np.zeros(n_features + 1)
    ridge = np.full(n_features + 1, penalty * n)
    ridge[-1] = 1e-6
    for _ in range(steps):
        slope, curve = ridge * w, np.diag(ridge)
        for begin in range(0, n, at):
            a, b = np.searchsorted(rows, [begin, begin + at])
            part = np.zeros((min(at, n - begin), n_features + 1))
            part[rows[a:b] - begin, features[a:b]] = values[a:b]
            part[:, -1] = 1
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (p - toxic[begin:begin + at])
            curve += (part * (p * (1 - p))[:, None]).T @ part
        change = np.linalg.solve(curve, slope)
        w -= change * min(1.0, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000,
                 n_features: int = 1024, smoothing: float = 0.5,
                 penalty: float = 3e-4) -> ToxicityModel:
    """Fit on texts whose id has a 0/1 ``toxic`` label.

    At most ``sample_rows`` labels are used, taken by a hash of their ids. The ``n_features``
    buckets that set toxic texts apart most significantly enter the regression. Null
    labels and ids are left out; without labels of both kinds every text scores the share of
    toxic labels, or a half without any.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = (known.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # Bounded by sample_rows, so it may go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", "toxic")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), dtype=np.int64)
        seen = np.zeros(2, dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic, buckets(text)] += 1
                seen[toxic] += 1
        there = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": np.append(there, -1),
                                          "clean": np.append(counts[0, there], seen[0]),
                                          "toxic": np.append(counts[1, there], seen[1])})

    totals = store(
        texts.mapInArrow(tally, "bucket long, clean long, toxic long").groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "ngram_counts", spread=False)
    ends = totals.where("bucket = -1").first() or {"clean": 0, "toxic": 0}
    weights = np.zeros(1 << BITS)
    n_clean, n_toxic = ends["clean"], ends["toxic"]
    if not n_clean or not n_toxic:
        share = n_toxic / (n_clean + n_toxic) if n_clean + n_toxic else 0.5
        return ToxicityModel(weights, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    ratio = (F.log((F.col("toxic") + smoothing) / (n_toxic + 2 * smoothing))
             - F.log((F.col("clean") + smoothing) / (n_clean + 2 * smoothing)))
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    apart = ((F.col("toxic") / n_toxic - F.col("clean") / n_clean)
             / F.sqrt(share * (1 - share) + 1e-9))
    best = (totals.where("bucket >= 0").withColumn("ratio", ratio)
            .orderBy(F.desc(apart), "bucket")
            .limit(n_features).select("bucket", "ratio").toPandas())
    chosen = best["bucket"].to_numpy()
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    wanted = place >= 0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [place[buckets(t, wanted)].astype(np.int32).tobytes()
                   for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(own, pa.binary())],
                                             ["toxic", "features"])

    rows = texts.mapInArrow(features, "toxic int, features binary").toPandas()
    own = [np.frombuffer(f, dtype=np.int32) for f in rows["features"]]
    at = np.repeat(np.arange(len(own)), [len(f) for f in own])
    flat = np.concatenate(own)
    scale = best["ratio"].to_numpy()
    fitted, intercept = _logistic(at, flat, scale[flat], rows["toxic"].to_numpy(),
                                  len(chosen), penalty)
    weights[chosen] = fitted * scale
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) for each row's whole ``text``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in text.to_pylist()], pa.float64())

    return docs.withColumn("toxicity", score("text"))
