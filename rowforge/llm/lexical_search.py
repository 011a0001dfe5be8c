"""Ranked lexical search of all documents for every item of a query set, over document FP-trees.

Only terms that an item uses matter. A document becomes the vector of its counts of them,
ordered from the commonest term to the rarest, so that documents with the same common terms
share a path in a trie. Each node knows the highest count of every term below it, and the
lowest length norm; together they bound the scores of all its documents. An item descends into
the most promising node first and leaves out those that can't reach its best scores so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowforge.llm.common import release_memory, stored
from rowforge.operators.partitioning import spread

# Terms are runs of ASCII letters and digits and of all other characters above ASCII; A-Z become a-z.
FOLDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LEAF = 32  # documents of a leaf, about
CELLS = 12_000_000  # counts in memory at once: documents of a tree times terms
BLOCK_CHARS = 200_000  # characters of the items that are searched for in one pass
NO_ID = (1 << 63) - 1  # stands for a null id, so that it comes last among ties


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


@dataclass
class Query:
    row: int
    terms: np.ndarray  # ranks of its distinct terms
    weights: np.ndarray  # their weights, times their repeats in the item


def parts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What each count adds to a score before weighting; higher for more counts and for lower norms."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * norms[:, None])


class DocumentTree:
    """A trie of documents by their terms from common to rare; a node is a run of the sorted documents."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        """``vectors`` holds, for every document, ascending term ranks and their counts."""
        keys = [ranks.astype(">u4").tobytes() for ranks, _ in vectors]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.ids, self.norms = ids[order], norms[order]
        self.counts = np.zeros((len(order), n_terms), np.int32)
        for at, n in enumerate(order):
            self.counts[at, vectors[n][0]] = vectors[n][1]
        shared = np.array([0] + [_shared(vectors[a][0], vectors[b][0]) for a, b in zip(order, order[1:])])
        self.runs, self.children = [(0, len(order))], [range(0)]
        at = 0
        while at < len(self.runs):
            first = len(self.runs)
            self.runs += _branches(shared, *self.runs[at])
            self.children[at] = range(first, len(self.runs))
            self.children += [range(0)] * (len(self.runs) - first)
            at += 1
        self.most = np.zeros((len(self.runs), n_terms), np.int32)
        self.least = np.zeros(len(self.runs), np.int64)
        for node in range(len(self.runs) - 1, -1, -1):
            below, run = self.children[node], slice(*self.runs[node])
            counts, lowest = (self.most, self.least) if below else (self.counts, self.norms)
            run = slice(below.start, below.stop) if below else run
            self.most[node], self.least[node] = counts[run].max(axis=0), lowest[run].min()

    def search(self, query: Query, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best (scores, ids) among those given and the tree's documents."""
        bounds = parts(self.most[:, query.terms], self.least) @ query.weights
        worst = scores[-1] if len(scores) == top else 1
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < worst:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)  # the best one is taken next
                continue
            run = slice(*self.runs[node])
            found = parts(self.counts[run, query.terms], self.norms[run]) @ query.weights
            good = found >= worst
            if good.any():
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[run][good]])
                best = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[best], ids[best]
                worst = scores[-1] if len(scores) == top else 1
        return scores, ids


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many terms two sorted documents share from the root."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def _branches(shared: np.ndarray, start: int, end: int) -> list[tuple[int, int]]:
    """The runs below a node: documents that share one more term, small neighbours together."""
    if end - start <= LEAF:
        return []
    inner = shared[start + 1 : end]
    cuts = [start, *(start + 1 + np.flatnonzero(inner == inner.min())).tolist(), end]
    runs: list[tuple[int, int]] = []
    for a, b in zip(cuts, cuts[1:]):
        if runs and b - runs[-1][0] <= LEAF:
            runs[-1] = (runs[-1][0], b)
        else:
            runs.append((a, b))
    return runs


def _term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n_terms, terms, counts) of documents with terms; the last two hold those in ``numbers``, four bytes each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(*(batch.slice(at, 500).column(k).to_pylist() for k in range(2))):
                    found = terms(text or b"")
                    if found:
                        held = Counter(map(numbers.get, found))
                        held.pop(None, None)
                        rows.append((doc, len(found), *(np.fromiter(v, "<u4", len(held)).tobytes() for v in (held.keys(), held.values()))))
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n_terms", "terms", "counts"])
        release_memory()

    return docs.mapInArrow(count, "id long, n_terms long, terms binary, counts binary")


def _document_counts(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=n_terms)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "documents"])

    sums = vectors.select("terms").mapInArrow(count, "term long, documents long")
    rows = sums.groupBy("term").agg(F.sum("documents").alias("documents")).toPandas()
    found = np.zeros(n_terms, np.int64)
    found[rows["term"]] = rows["documents"]
    return found


def _search_block(docs: DataFrame, asked: list[tuple[int, bytes]], top: int) -> DataFrame:
    """(row, id, score) of the best documents of every partition for each (row, text) asked."""
    held = [(row, Counter(terms(text))) for row, text in asked]
    numbers = {term: n for n, term in enumerate(sorted({t for _, found in held for t in found}))}
    n_terms = max(len(numbers), 1)
    vectors = stored(_term_vectors(docs, numbers), "search_vectors")
    all_docs, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    in_docs = _document_counts(vectors, n_terms)
    ranks = np.empty(n_terms, np.int64)
    ranks[np.argsort(-in_docs, kind="stable")] = np.arange(n_terms)
    weights = [math.floor(1000 * math.log((2 * all_docs + 2) / (2 * n + 1))) for n in in_docs.tolist()]
    queries = [
        Query(row, ranks[[numbers[t] for t in found]], np.array([weights[numbers[t]] * n for t, n in found.items()], np.int64))
        for row, found in held
        if found
    ]
    size = max(LEAF, CELLS // n_terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                vectors = []
                for found, counts in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    mine = ranks[np.frombuffer(found, "<u4")]
                    order = np.argsort(mine)
                    vectors.append((mine[order], np.frombuffer(counts, "<u4")[order]))
                norms = np.array([75 + 25 * n * all_docs // all_terms for n in part.column(1).to_pylist()], np.int64)
                tree = DocumentTree(part.column(0).to_numpy(), norms, vectors, n_terms)
                best = [tree.search(query, *found, top) for query, found in zip(queries, best)]
                del tree
        rows = np.repeat([q.row for q in queries], [len(scores) for scores, _ in best]).astype(np.int64)
        scores, ids = (np.concatenate([none, *(b[k] for b in best)]) for k in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(ids), pa.array(scores)], ["row", "id", "score"])
        release_memory()

    return vectors.mapInArrow(search, "row long, id long, score long")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(item, rank, document, score): the ``top`` best documents for each row of ``items``, under the names of their id columns.

    A term weighs more the fewer documents hold it, and counts less in long documents. Whole
    texts are read, and counts cover all documents. Documents score above 0 or are left out;
    equal scores are ranked by id, null ids last. Null and empty texts have no terms: such a
    document is never found and such an item finds nothing. Repeated rows are rows of their own.
    Items are searched for in passes of about ``BLOCK_CHARS`` characters, so that any number of
    them fits in memory.
    """
    asked = stored(
        items.select(F.monotonically_increasing_id().alias("row"), F.col(item_column), F.col(item_text_column).cast("binary").alias("text")), "search_items"
    )
    passes = math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    texts = spread(docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).cast("binary").alias("text")))
    found = asked.select("row", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    for n in range(passes):
        some = asked.where(F.pmod("row", F.lit(passes)) == n).select("row", "text").toPandas()
        found = found.unionByName(_search_block(texts, [(row, text or b"") for row, text in zip(some["row"], some["text"])], top))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.drop("text"), "row").select(item_column, F.col("rank").cast("int").alias("rank"), F.nullif("id", F.lit(NO_ID)).alias(id_column), "score")
