"""Quality classifier by attention-based multiple-instance learning.

Only whole documents are labelled, but what makes one bad may stand in a single passage. A
document is therefore a bag of passages. Every passage is encoded from its hashed byte
trigrams; a gated attention network, learned from the documents' labels, weighs the passages,
and the weighted sum of their encodings gives the document's score. The network is small and
written in numpy; the same rows give the same weights every time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rowforge.llm.common import release_memory, with_results

PASSAGE = 1000  # bytes of a passage, at most
TRIGRAMS, BYTES = 1024, 256
INPUTS = TRIGRAMS + BYTES + 2
ENCODED, GATES = 32, 16
AT_ONCE = 256  # passages whose inputs are in memory at once

Weights = dict[str, np.ndarray]


def passages(text: bytes) -> Iterator[bytes]:
    """A text cut into passages of equal length; an empty one is one empty passage."""
    n = max(1, -(-len(text) // PASSAGE))
    return (text[i * len(text) // n : (i + 1) * len(text) // n] for i in range(n))


def inputs(texts: list[bytes]) -> np.ndarray:
    """For each passage the roots of its trigram and byte shares, its share of distinct trigrams and its commonest one's."""
    joined = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.uint32)
    lengths = np.array([len(t) + 2 for t in texts])
    ends = np.cumsum(lengths)
    hashed = np.zeros(len(joined), np.int64)
    mixed = joined[:-2] * np.uint32(0x9E3779B1) + joined[1:-1] * np.uint32(0x85EBCA77) + joined[2:] * np.uint32(0xC2B2AE3D)
    hashed[:-2] = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(22)
    hashed[ends - 1] = hashed[ends - 2] = 0  # these would reach into the next passage
    rows = np.repeat(np.arange(len(texts)), lengths)
    trigrams = np.bincount(rows * TRIGRAMS + hashed, minlength=len(texts) * TRIGRAMS).reshape(-1, TRIGRAMS)
    single = np.bincount(rows * BYTES + joined, minlength=len(texts) * BYTES).reshape(-1, BYTES)
    sizes = lengths[:, None]
    extra = np.concatenate([(trigrams > 0).sum(axis=1, keepdims=True), trigrams.max(axis=1, keepdims=True)], axis=1)
    return np.concatenate([np.sqrt(trigrams / sizes), np.sqrt(single / sizes), extra / sizes], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(weights: Weights, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encodings of passages, the two halves of their attention gates, and their attention before normalising."""
    encoded = np.tanh(x @ weights["encode"] + weights["encode_bias"])
    shown, gate = np.tanh(encoded @ weights["show"]), _sigmoid(encoded @ weights["gate"])
    return encoded, shown, gate, (shown * gate) @ weights["attend"]


def pool(encoded: np.ndarray, attention: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each passage's share of its document's attention, and the documents' weighted encodings."""
    lengths = np.diff([*starts, len(attention)])
    share = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), lengths))
    share /= np.repeat(np.add.reduceat(share, starts), lengths)
    return share, np.add.reduceat(encoded * share[:, None], starts, axis=0)


def gradients(weights: Weights, x: np.ndarray, starts: np.ndarray, good: np.ndarray) -> Weights:
    """The slope of the mean log loss of documents, whose passages begin at ``starts``."""
    encoded, shown, gate, attention = encode(weights, x)
    share, pooled = pool(encoded, attention, starts)
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    error = (_sigmoid(pooled @ weights["out"] + weights["out_bias"]) - good) / len(good)
    d_encoded = error[owner, None] * weights["out"]
    d_share = (d_encoded * encoded).sum(axis=1)
    d_attention = share * (d_share - np.add.reduceat(share * d_share, starts)[owner])
    d_gated = d_attention[:, None] * weights["attend"]
    d_shown, d_gate = d_gated * gate * (1 - shown**2), d_gated * shown * gate * (1 - gate)
    d_encoded = d_encoded * share[:, None] + d_shown @ weights["show"].T + d_gate @ weights["gate"].T
    d_inner = d_encoded * (1 - encoded**2)
    return {
        "encode": x.T @ d_inner, "encode_bias": d_inner.sum(axis=0), "show": encoded.T @ d_shown, "gate": encoded.T @ d_gate,
        "attend": (shown * gate).T @ d_attention, "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
    }


def fit_bags(bags: list[np.ndarray], good: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> Weights:
    """Fit the network on bags of passage inputs by Adam, 64 documents at a time."""
    random = np.random.default_rng(seed)
    shapes = {
        "encode": (INPUTS, ENCODED), "encode_bias": (ENCODED,), "show": (ENCODED, GATES), "gate": (ENCODED, GATES),
        "attend": (GATES,), "out": (ENCODED,), "out_bias": (1,),
    }
    weights = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
    if not bags:
        return weights | {"out": np.zeros(ENCODED, np.float32), "out_bias": np.zeros(1, np.float32)}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    spread = {name: np.zeros_like(w) for name, w in weights.items()}
    n, last = 0, epochs * -(-len(bags) // 64)
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), 64):
            n += 1
            some = order[at : at + 64]
            starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
            x = np.concatenate([bags[i] for i in some]).astype(np.float32)
            for name, slope in gradients(weights, x, starts, good[some]).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.001 * (slope**2 - spread[name])
                step = mean[name] / (1 - 0.9**n) / (np.sqrt(spread[name] / (1 - 0.999**n)) + 1e-8)
                weights[name] = (weights[name] - rate * (1 - (n - 1) / last) * (step + 1e-3 * weights[name])).astype(np.float32)
    return weights


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_labels: int = 5000,
    longest: int = 16 * PASSAGE,
) -> Weights:
    """Learn from ``labels`` (id, good) of ``docs`` what a good document is.

    The network is fitted on at most ``sample_labels`` labelled documents of up to ``longest``
    characters, drawn by a hash. Labels that are null or of null ids are not used, and an id
    that is labelled in both ways counts as bad. Without labels every score will be 0.5.
    """
    id_name, good_name = labels.columns[:2]
    known = labels.where(F.col(id_name).isNotNull() & F.col(good_name).isNotNull())
    known = known.groupBy(F.col(id_name).alias("labelled")).agg(F.min(F.col(good_name).cast("int")).alias("good"))
    texts = docs.select(F.col(id_column).alias("labelled"), F.col(text_column).alias("text"))
    # Ids are matched first, so that no text is moved but those of the sample.
    drawn = texts.where(F.char_length("text") <= longest).select("labelled").distinct().join(known, "labelled")
    drawn = drawn.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_labels)
    sample = texts.where(F.char_length("text") <= longest).join(F.broadcast(drawn), "labelled")
    sample = sample.orderBy(F.xxhash64("labelled"), "labelled", "text").limit(sample_labels)
    rows = sample.select(F.col("text").cast("binary").alias("text"), "good").toPandas()
    bags = [inputs(list(passages(text))).astype(np.float16) for text in rows["text"]]
    return fit_bags(bags, rows["good"].to_numpy(np.float32))


def scores(weights: Weights, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The score and the number of passages of every text."""
    counts = np.array([max(1, -(-len(text) // PASSAGE)) for text in texts])
    rest = (passage for text in texts for passage in passages(text))
    found = []
    while some := list(islice(rest, AT_ONCE)):
        encoded, _, _, attention = encode(weights, inputs(some))
        found.append((encoded, attention))
    encoded, attention = (np.concatenate(part) for part in zip(*found))
    _, pooled = pool(encoded, attention, np.cumsum([0, *counts[:-1]]))
    return _sigmoid((pooled @ weights["out"] + weights["out_bias"]).astype(np.float64)), counts


def score_quality(docs: DataFrame, weights: Weights, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, how likely each is good (0 to 1), and ``n_passages``.

    Every passage of every text is read. A null or empty text is one empty passage and gets
    that passage's score. Rows and other columns stay, without the text; a column named as a
    result is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, counts = scores(weights, [text or b"" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array(counts, pa.int64())], ["row", "score", "n_passages"])
        release_memory()

    rest = [c for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text_column).cast("binary"))
    schema = StructType([rows.schema["row"], StructField("score", DoubleType()), StructField("n_passages", LongType())])
    return with_results(rows.mapInArrow(score, schema), "row", {n: F.col(n) for n in ("score", "n_passages")})
