"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to segment it into pieces, which a forward pass computes
for many words and all languages at once; a text's is the product over its words. The piece
probabilities are fitted by expectation maximisation on word counts of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rowforge.llm.common import release_memory, stored, with_results

UNDETERMINED = "und"
WORD_START = "▁"
LETTERS = regex.compile(r"\p{L}+")
# Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 40
AT_ONCE = 16  # languages whose word tables are in the driver's memory at once


MIX = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a sentencepiece model, found by the 64-bit hash of their letters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(n) for n in range(model.get_piece_size())]
        self.unknown = len(names)
        self.longest = 16
        hashes = np.zeros(len(names), np.uint64)
        for n, name in enumerate(names):
            value = 0
            for letter in name:
                value = (value * int(MIX) + ord(letter) + 1) % (1 << 64)
            hashes[n] = value
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)  # tells most strings that are no piece at once
        self.maybe[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` belong to a piece, and to which one."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        right = self.hashes[slot] == hashes[at]
        return at[right], self.order[slot[right]]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Pieces:
    return Pieces(path)


def word_parts(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case, long ones in parts."""
    words = LETTERS.findall(text.lower())
    return [w[at : at + LONGEST_WORD] for w in words for at in range(0, len(w), LONGEST_WORD)]


class Lattice:
    """All segmentations of ``words`` into pieces. A letter that is no piece counts as one unknown piece."""

    def __init__(self, words: list[str], pieces: Pieces):
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        text = "".join(WORD_START + w for w in words)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        first = np.cumsum(self.lengths) - self.lengths
        word = np.repeat(np.arange(len(words)), self.lengths)
        start = np.arange(len(letters)) - first[word]
        left = self.lengths[word] - start
        at, hashes, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        for length in range(1, pieces.longest + 1):
            fits = left[at] >= length
            at, hashes = at[fits], hashes[fits]
            hashes = hashes * MIX + letters[at + length - 1]
            place, piece = pieces.find(hashes)
            found.append((at[place], np.full(len(place), length), piece))
            if length == 1:
                lone = np.setdiff1d(at, at[place], assume_unique=True)
                found.append((lone, np.ones(len(lone), np.int64), np.full(len(lone), pieces.unknown)))
        at, length, self.piece = (np.concatenate(x) for x in zip(*found))
        self.word, self.start = word[at], start[at]
        self.end = self.start + length
        self.by_end = _steps(self.end, self.word)

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each word's first letters, by word, length and language."""
        reached = np.zeros((len(self.lengths), self.lengths.max(initial=0) + 1, chances.shape[1]))
        reached[:, 0] = 1
        for edges, firsts in self.by_end:
            steps = reached[self.word[edges], self.start[edges]] * chances[self.piece[edges]]
            reached[self.word[edges[firsts]], self.end[edges[0]]] = np.add.reduceat(steps, firsts)
        return reached

    def totals(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each word in each language."""
        return self.forward(chances)[np.arange(len(self.lengths)), self.lengths]

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected occurrences of every piece in each language, for words that occur ``counts`` times."""
        ahead = self.forward(chances)
        rest = np.zeros_like(ahead)
        rest[np.arange(len(self.lengths)), self.lengths] = 1
        for edges, firsts in reversed(_steps(self.start, self.word)):
            steps = rest[self.word[edges], self.end[edges]] * chances[self.piece[edges]]
            rest[self.word[edges[firsts]], self.start[edges[0]]] = np.add.reduceat(steps, firsts)
        scale = counts / np.maximum(rest[:, 0], 1e-300)
        shares = ahead[self.word, self.start] * chances[self.piece] * rest[self.word, self.end] * scale[self.word]
        return np.stack([np.bincount(self.piece, column, len(chances)) for column in shares.T], axis=1)


def _steps(position: np.ndarray, word: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each position the edges there, in order of their word, and where a word begins among them."""
    order = np.lexsort((word, position))
    found = []
    for edges in np.split(order, np.flatnonzero(np.diff(position[order])) + 1):
        if len(edges):
            found.append((edges, np.flatnonzero(np.diff(word[edges], prepend=-1))))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities (pieces by languages) over the vocabulary in ``vocabulary_file``."""

    vocabulary_file: str
    languages: list[str]
    chances: np.ndarray


def _labelled(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """(id, text, lang) of the rows that have a text and a language."""
    return docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    )


def _drawn(known: DataFrame, sizes: list[Row], documents: int) -> DataFrame:
    """About ``documents`` rows of each language in ``sizes`` (lang, count), by a hash of the id."""
    part = known.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, documents / r["count"])) for r in sizes], "lang string, part double"
    )
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return known.join(F.broadcast(part), "lang").where(draw < F.col("part"))


def fit(
    labelled: DataFrame,
    vocabulary_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_documents: int = 2000,
    passes: int = 3,
) -> LanguageModel:
    """Fit on all words of about ``sample_documents`` labelled texts of each language.

    The sample is drawn by a hash of the id, so it doesn't depend on the partitioning. Its
    words are counted and stay in the cluster: each pass of expectation maximisation is one job,
    which returns a count for each piece and language. Rows without a text or language are no
    examples. Every language is learned, a few at a time.
    """
    known = _labelled(labelled, id_column, text_column, language_column)
    sizes = known.groupBy("lang").count().collect()
    pieces = vocabulary(vocabulary_file)
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel(vocabulary_file, [], np.zeros((pieces.unknown + 1, 0)))
    counts = (
        _drawn(known, sizes, sample_documents)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .count()
    )
    counts = stored(counts.repartition(labelled.sparkSession.sparkContext.defaultParallelism, "word"), "language_words")
    some = [languages[at : at + AT_ONCE] for at in range(0, len(languages), AT_ONCE)]
    chances = [_piece_chances(counts.where(F.col("lang").isin(part)), part, vocabulary_file, passes) for part in some]
    return LanguageModel(vocabulary_file, languages, np.concatenate(chances, axis=1))


def _piece_chances(counts: DataFrame, languages: list[str], vocabulary_file: str, passes: int) -> np.ndarray:
    """Piece probabilities of ``languages``, from rows (lang, word, count)."""
    size = vocabulary(vocabulary_file).unknown + 1
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(passes):
        found = _expected_pieces(counts, languages, chances, vocabulary_file).toPandas()
        expected = np.full(chances.shape, 0.01)
        expected[found["piece"], found["language"]] += found["expected"]
        chances = expected / expected.sum(axis=0)
    return chances


def _expected_pieces(counts: DataFrame, languages: list[str], chances: np.ndarray, vocabulary_file: str) -> DataFrame:
    """(piece, language, expected): how often each piece occurs in the words, over all their segmentations."""
    column = {language: n for n, language in enumerate(languages)}

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, expected = vocabulary(vocabulary_file), np.zeros_like(chances)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                rows = batch.slice(at, 4000)
                parts = [word_parts(word) for word in rows.column(1).to_pylist()]
                distinct = list({w for found in parts for w in found})
                place = {w: n for n, w in enumerate(distinct)}
                seen = np.zeros((len(distinct), len(languages)))
                for found, language, count in zip(parts, rows.column(0).to_pylist(), rows.column(2).to_pylist()):
                    for word in found:
                        seen[place[word], column[language]] += count
                if distinct:
                    expected += Lattice(distinct, pieces).expected(chances, seen)
        piece, language = np.nonzero(expected)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(language), pa.array(expected[piece, language])], ["piece", "language", "expected"]
        )

    found = counts.select("lang", "word", "count").mapInArrow(expect, "piece long, language long, expected double")
    return found.groupBy("piece", "language").agg(F.sum("expected").alias("expected"))


class Scorer:
    """Log probabilities of texts, with a bounded table of the white-space-free runs seen so far."""

    def __init__(self, model: LanguageModel, most: int = 200_000):
        self.model = model
        self.pieces = vocabulary(model.vocabulary_file)
        # With very many languages fewer runs are kept, and learned at once.
        self.most = min(most, 25_000_000 // (len(model.languages) + 1))
        self.step = max(1, min(4000, 400_000 // (len(model.languages) + 1)))
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.model.languages) + 1))  # the last column counts letters

    def _learn(self, runs: Iterable[str]) -> None:
        new = [r for r in runs if r not in self.place]
        for at in range(0, len(new), self.step):
            part = new[at : at + self.step]
            words = [word_parts(run) for run in part]
            distinct = list({w for found in words for w in found})
            number = {w: n for n, w in enumerate(distinct)}
            logs = np.log(np.maximum(Lattice(distinct, self.pieces).totals(self.model.chances), 1e-300))
            logs = np.column_stack([logs, [len(w) for w in distinct]])
            first = len(self.place)
            while first + len(part) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            owner = np.repeat(np.arange(first, first + len(part)), [len(found) for found in words])
            np.add.at(self.table, owner, logs[[number[w] for found in words for w in found]])
            self.place.update(zip(part, range(first, first + len(part))))

    def totals(self, texts: list[str]) -> np.ndarray:
        """For each text its log probability in each language, and last its number of letters."""
        runs = [text.split() for text in texts]
        distinct = set().union(*runs)
        if len(self.place) + len(distinct) > self.most:
            self._clear()
        self._learn(distinct)
        found = np.zeros((len(texts), self.table.shape[1]))
        for n, own in enumerate(runs):
            if own:
                found[n] = self.table[np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))].sum(axis=0)
        return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned.

    ``letter_log`` is the text's log probability in that language for each of its ``n_letters``
    letters; it is low for texts in no learned language. Only the text is looked at, all of it. A null text, one without letters, and every text
    if no language was learned, are ``und`` with
    score 0 and no ``letter_log``. Equal chances go to the language
    that sorts first. Rows and other columns stay; a column named as a result is replaced.
    """

    results = {"lang_pred": StringType(), "score": DoubleType(), "letter_log": DoubleType(), "n_letters": LongType()}

    def judged(scorer: Scorer, texts: list[str | None]) -> pa.StructArray:
        totals = scorer.totals([t or "" for t in texts])
        logs, letters = totals[:, :-1], totals[:, -1]
        spoken = letters > 0
        if model.languages:
            best = logs.argmax(axis=1)
            score = np.where(spoken, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            names = [model.languages[b] if s else UNDETERMINED for b, s in zip(best, spoken)]
            each = pa.array(logs.max(axis=1) / np.maximum(letters, 1), mask=~spoken)
        else:
            score, names = np.zeros(len(totals)), [UNDETERMINED] * len(totals)
            each = pa.nulls(len(totals), pa.float64())
        columns = [pa.array(names, pa.string()), pa.array(score), each, pa.array(letters.astype(np.int64))]
        return pa.StructArray.from_arrays(columns, list(results))

    # Only texts go to Python and only verdicts come back: whole rows would need several times the memory.
    @F.arrow_udf(StructType([StructField(n, kind) for n, kind in results.items()]))
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in batches:
            yield pa.concat_arrays([judged(scorer, batch.slice(at, 200).to_pylist()) for at in range(0, max(1, len(batch)), 200)])
        release_memory()

    rows = docs.select(F.struct("*").alias("row"))
    # Declared as not deterministic, it runs once for each text, also where a filter on its results follows.
    found = rows.select("row", identify.asNondeterministic()(F.col("row")[text_column]).alias("found"))
    return with_results(found, "row", {n: F.col("found")[n] for n in results})


def usual_letter_logs(identified: DataFrame, language_column: str = "lang") -> dict[str, float]:
    """The median ``letter_log`` of each language, from all texts labelled and identified as such.

    ``identified`` comes from ``identify_languages``, and has the labels in ``language_column``.
    """
    known = identified.where(F.col(language_column) == F.col("lang_pred")).groupBy("lang_pred")
    return dict(known.agg(F.percentile_approx("letter_log", 0.5)).collect())
