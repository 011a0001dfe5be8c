"""N-gram Jaccard join with Bayesian pruning of candidates.

Texts become sets of hashed five-word shingles; texts with equal sets form one class, and
classes are compared. MinHash bands propose candidates. A pair's MinHash values are compared a
few at a time, and the pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance. What survives is verified exactly
on the shingles of the whole texts. Pairs never leave the task that finds them: it returns
one row for each member, with a count of links and a root.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from rowforge.llm.common import Memo, group_starts, release_memory, stored, whole_groups
from rowforge.llm.links import in_block_pairs, roots, sum_links
from rowforge.operators.graph import connected_components

# 32 bands of 5 values miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
STEP = 32  # values compared between two looks at the posterior
MOST = 1024  # members in a block
MIX = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(5)
FACTORS = _seeds.integers(0, 2**32, (HASHES, 1), np.uint32) | np.uint32(1)
SHIFTS = _seeds.integers(0, 2**32, (HASHES, 1), np.uint32)
BAND_FACTORS = _seeds.integers(0, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def word_hash(run: str) -> int:
    """The hash of a white-space-free run's letters and digits in lower case; 0 if it has none."""
    word = re.sub(r"\W+", "", run.lower())
    return xxhash.xxh3_64_intdigest(word) or 1 if word else 0


def shingles(text: str, hashes: Memo, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    runs = text.split()
    h = np.fromiter(map(hashes.__getitem__, runs), np.uint64, len(runs))
    h = h[h != 0]
    width = min(words, len(h))
    if not width:
        return h
    mixed = np.zeros(len(h) - width + 1, np.uint64)
    for n in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + h[n : n + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minhash(found: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    low = found.astype(np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, (FACTORS * low[at : at + 4096] + SHIFTS).min(axis=1))
    return least


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """How many values must agree after each step for a pair to stay.

    With a uniform prior, m matches among n values give the posterior Beta(m + 1, n - m + 1);
    it exceeds the threshold t as often as n + 1 draws of chance t succeed at most m times.
    """
    found = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return tuple(found)


def alike(one: np.ndarray, others: np.ndarray, needed: tuple[int, ...]) -> np.ndarray:
    """The rows of ``others`` that the posterior leaves as partners of ``one`` (or of its rows)."""
    left = np.arange(len(others))
    matches = np.zeros(len(others), np.int64)
    for step, least in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        mine = one[part] if one.ndim == 1 else one[left, part]
        matches = matches + (others[left, part] == mine).sum(axis=1)
        stay = matches >= least
        left, matches = left[stay], matches[stay]
        if not len(left):
            break
    return left


def surviving_tree(values: np.ndarray, needed: tuple[int, ...]) -> list[tuple[int, int]]:
    """Pairs that connect what surviving pairs connect: every member meets the unconnected ones once."""
    pairs, left, reached = [], np.arange(1, len(values)), [0]
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        one = reached.pop()
        found = alike(values[one], values[left], needed)
        pairs += [(one, int(n)) for n in left[found]]
        reached += left[found].tolist()
        left = np.delete(left, found)
    return pairs


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, text_hash, class, values, bands) of rows (id, text_hash, text); the last two are null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(word_hash)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                classes, values, bands = [], [], []
                for text in part.column(2).to_pylist():
                    found = shingles(text or "", hashes, words)
                    if not len(found):  # no bands: such a text has copies, but no near copies
                        classes.append(xxhash.xxh3_64_intdigest(text or "", 1) >> 1)
                        values.append(None)
                        bands.append(None)
                        continue
                    least = minhash(found)
                    classes.append(xxhash.xxh3_64_intdigest(found.tobytes()) >> 1)
                    values.append(((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes())
                    keys = ((least.reshape(BANDS, ROWS) + np.uint64(1)) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                    bands.append(((keys ^ (keys >> np.uint64(31))) * MIX).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:2],
                        pa.array(classes, pa.int64()),
                        pa.array(values, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "text_hash", "class", "values", "bands"],
                )
        release_memory()

    schema = StructType(
        [
            docs.schema["id"],
            docs.schema["text_hash"],
            StructField("class", LongType()),
            StructField("values", BinaryType()),
            StructField("bands", ArrayType(LongType())),
        ]
    )
    return docs.mapInArrow(sign, schema)


def _proposed(classes: DataFrame, needed: tuple[int, ...]) -> DataFrame:
    """Edges (u, v) that connect all classes which share a band and survive the pruning."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 3):
            starts = group_starts(rows, 3)
            sizes = np.diff(starts, append=rows.num_rows)
            member, values = rows.column(3).to_numpy(), _values(rows.column(4))
            two = starts[sizes == 2]
            two = two[alike(values[two], values[two + 1], needed)] if len(two) else two
            pairs = [np.stack([two, two + 1], axis=1)]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                found = surviving_tree(values[start : start + size], needed)
                if found:
                    pairs.append(np.array(found) + start)
            pairs = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(member[pairs[:, 0]]), pa.array(member[pairs[:, 1]])], ["u", "v"])

    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").withColumn("zero", F.pmod("count", F.lit(1)))
    # The constant key lets adaptive execution split a hot band; see the join of components.
    members = banded.withColumn("zero", F.pmod("class", F.lit(1))).join(shared, ["band", "zero"])
    members = members.join(classes.select("class", "values"), "class")
    return (
        in_block_pairs(members, F.col("count"), F.col("class"), MOST)
        .select("band", "i", "j", "class", "values")
        .repartition("band", "i", "j")
        .sortWithinPartitions("band", "i", "j")
        .mapInArrow(prune, "u long, v long")
        .where("u != v")
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def exact_links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses > 1)
    place = np.full(len(uses), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(shared), 4096):
        inside = (column >= at) & (column < at + 4096)
        table = np.zeros((len(sets), min(4096, len(shared) - at)), np.float32)
        table[owner[inside], column[inside] - at] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None] - common
    return common >= threshold * union - 1e-6


def _verified(members: DataFrame, words: int, threshold: float, needed: tuple[int, ...]) -> DataFrame:
    """(node, links, root) of rows (group, i, j, class, block, copies, values, text)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(word_hash)
        for rows in whole_groups(batches, 3):
            starts = [*group_starts(rows, 3).tolist(), rows.num_rows]
            for start, end in zip(starts, starts[1:]):
                group = rows.slice(start, end - start)
                member, first = np.unique(group.column(3).to_numpy(), return_index=True)
                group = group.take(pa.array(first))
                block, copies, values = group.column(4).to_numpy(), group.column(5).to_numpy(), _values(group.column(6))
                linked = exact_links([shingles(t, hashes, words) for t in group.column(7).to_pylist()], threshold)
                stay = np.zeros_like(linked)
                for n in range(len(member)):
                    stay[n, n + 1 + alike(values[n], values[n + 1 :], needed)] = True
                linked &= stay | stay.T
                if group.column(1)[0].as_py() != group.column(2)[0].as_py():
                    linked &= block[:, None] != block[None]  # pairs within a block are counted where it meets itself
                top = roots(len(member), np.argwhere(np.triu(linked)).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(member), pa.array((linked * copies).sum(axis=1)), pa.array(member[top])],
                    ["node", "links", "root"],
                )

    return (
        members.select("group", "i", "j", "class", "block", "copies", "values", "text")
        .repartition("group", "i", "j")
        .sortWithinPartitions("group", "i", "j")
        .mapInArrow(verify, "node long, links long, root long")
    )


def link_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """(id, class_id, n_links, component_id) for every row of ``docs`` that has an id.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``threshold`` or more; case and punctuation don't count. ``class_id`` is the smallest id
    with the same set, ``n_links`` counts all other rows linked directly, and
    ``component_id`` is the smallest id reachable by links. Texts without a word are linked if
    they are equal; a null text is empty. Repeated rows are copies of each other.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )
    needed = least_matches(threshold, tolerance)
    signed = stored(_signatures(texts, words), "ngram_signatures")
    classes = stored(
        signed.groupBy("class")
        .agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.first("values").alias("values"),
            F.first("bands").alias("bands"),
        )
        .select("class", F.col("first.id").alias("class_id"), "first.text_hash", "copies", "values", "bands"),
        "ngram_classes",
    )
    edges = stored(_proposed(classes, needed), "ngram_candidates")
    ends = edges.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    groups = stored(connected_components(edges, ends), "ngram_groups").select(
        F.col("vertex").alias("class"), F.col("component").alias("group")
    )
    sizes = groups.groupBy("group").count()
    candidates = groups.join(sizes, "group").join(classes.drop("bands"), "class")
    # Ids may repeat, with the same text or with others: a class gets one text, and one of its own.
    own = texts.withColumnRenamed("id", "class_id").dropDuplicates(["class_id", "text_hash"])
    members = in_block_pairs(candidates.join(own, ["class_id", "text_hash"]), F.col("count"), F.col("class"), MOST)
    links = sum_links(_verified(members, words, threshold, needed), "ngram_links")
    named = classes.select("class", "class_id", "copies").join(links.withColumnRenamed("node", "class"), "class", "left")
    first = (
        named.where("component is not null").groupBy("component").agg(F.min("class_id").alias("component_id"))
    )
    named = named.join(first, "component", "left").select(
        "class",
        "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
        F.pmod("copies", F.lit(1)).alias("zero"),
    )
    return (
        signed.select("id", "class", F.pmod("class", F.lit(1)).alias("zero"))
        .join(named, ["class", "zero"])
        .select(F.col("id").alias(id_column), "class_id", F.col("n_links").cast("long"), "component_id")
    )
