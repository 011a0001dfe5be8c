"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. A bidirectional LSTM reads, for each block, a
vector of its tag path and one of its hashed words, and so judges every block in the context
of the whole page: article or not. The network is small and written in numpy; it is trained
on layouts that ``html_layouts`` draws, which takes a few seconds and gives the same weights
every time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rowforge.llm import html_layouts
from rowforge.llm.common import Memo, with_results

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 64, 16
STEPS = 2048  # blocks whose vectors are in memory at once

# Elements that begin and end a block of text, elements without an end tag, and elements whose content is not page text.
BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td textarea tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript svg math iframe object canvas audio video".split())
# What may stand in a head; anything else begins the body.
HEAD_PARTS = set("base basefont bgsound link meta noframes noscript script style template title".split())
# What a start tag closes if it is open, up to the nearest element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
UNFINISHED = re.compile("<[A-Za-z/!?]")
P_ENDS = BLOCK - {"body", "html", "button", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "legend", "summary"}


@dataclass
class Block:
    path: int  # a bit for each place that the tokens of the tag path take in the path vector
    text: str


class BlockReader(HTMLParser):
    """Collects the text blocks of a page, each with the tokens of its whole tag path."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, path, unseen
        self.count: dict[str, int] = {}
        self.pieces: list[str] = []
        self.path = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        if UNFINISHED.match(self.rawdata):  # a comment or tag that the page never ends is no text
            self.rawdata = ""
        self.close()
        self._end_block()
        return self.blocks

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip markup like ``<![if !IE]>``: in HTML it is a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(self.path, text))
        self.pieces = []

    def _pop(self) -> None:
        tag = self.open.pop()[0]
        self.count[tag] -= 1

    def _close_open(self, tags: set[str], within: set[str]) -> None:
        if any(self.count.get(tag) for tag in tags):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in tags:
                    while len(self.open) > at:
                        self._pop()
                    return
                if self.open[at][0] in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._leave_head()
        if tag in BLOCK:
            self._end_block()
        if tag in P_ENDS:
            self._close_open({"p"}, {"button", "td", "th", "article", "section", "div"})
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        parent, path, unseen = self.open[-1] if self.open else ("", 0, False)
        for token in (tag, f"{parent}>{tag}", *_names(attrs)):
            path |= _place(token)
        self.open.append((tag, path, unseen or tag in UNSEEN))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # elsewhere a closing slash means nothing in HTML
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        if self.count.get(tag):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        _, path, unseen = self.open[-1] if self.open else ("", 0, False)
        if not unseen:
            if not self.pieces or not "".join(self.pieces[-1:]).strip():
                self.path = path
            self.pieces.append(data)


def _names(attrs: list[tuple[str, str | None]]) -> list[str]:
    """Tokens for what an element is called, and for being hidden."""
    found = []
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            found += [f".{word}" for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())]
        elif name == "hidden" or name == "style" and value and re.search(r"display\s*:\s*none", value):
            found.append("hidden")
    return found


@lru_cache(maxsize=50_000)
def _place(token: str) -> int:
    return 1 << xxhash.xxh32_intdigest(token) % PATH_SIZE


def _path_vector(path: int) -> np.ndarray:
    places = np.frombuffer(path.to_bytes(PATH_SIZE // 8, "little"), np.uint8)
    return np.unpackbits(places, bitorder="little").astype(np.float32)


class Vectors:
    """The input vectors of blocks, with bounded memos for paths and words."""

    def __init__(self):
        self.paths = Memo(_path_vector, 20_000)
        self.words = Memo(lambda word: xxhash.xxh32_intdigest(word.lower()) % (WORD_SIZE - 1), 200_000)

    def of(self, pages: list[list[Block]], start: int, end: int) -> np.ndarray:
        """Blocks ``start`` to ``end`` of every page, by step, page and feature; zeros where a page has ended."""
        found = np.zeros((end - start, len(pages), PATH_SIZE + WORD_SIZE), np.float32)
        for n, blocks in enumerate(pages):
            for step, block in enumerate(blocks[start:end]):
                words = block.text.split()
                found[step, n, :PATH_SIZE] = self.paths[block.path]
                places = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
                counts = np.bincount(places, minlength=WORD_SIZE - 1)
                found[step, n, PATH_SIZE:-1] = counts / np.sqrt((counts**2).sum())
                found[step, n, -1] = np.log1p(len(words)) / 4
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _advance(drive: np.ndarray, recurrent: np.ndarray, alive: np.ndarray, state: tuple, back: bool, trace: list | None = None):
    """Run one direction over ``drive`` (step, page, 4 gates); pages that ended keep their state."""
    hidden, cell = state
    out = np.zeros((*drive.shape[:2], HIDDEN), np.float32)
    for step in range(len(drive))[:: -1 if back else 1]:
        gates = drive[step] + hidden @ recurrent
        i, f, o = (_sigmoid(gates[:, n * HIDDEN : (n + 1) * HIDDEN]) for n in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        on = alive[step][:, None]
        new = np.where(on, f * cell + i * g, cell)
        shown = np.tanh(new)
        if trace is not None:
            trace.append((step, hidden, cell, i, f, o, g, shown))
        hidden, cell = np.where(on, o * shown, hidden), new
        out[step] = hidden
    return out, (hidden, cell)


@dataclass
class Labeller:
    """Weights of the network: for each direction input, recurrent and bias; then the output layer."""

    weights: dict[str, np.ndarray]

    def scores(self, vectors: Vectors, pages: list[list[Block]]) -> np.ndarray:
        """Log odds that a block is article text, by step and page."""
        lengths = np.array([len(p) for p in pages])
        steps = int(lengths.max(initial=0))
        total = np.full((steps, len(pages)), self.weights["out_bias"][0], np.float32)
        for n, way in enumerate(("ahead", "back")):
            state = (np.zeros((len(pages), HIDDEN), np.float32),) * 2
            for at in range(0, steps, STEPS)[:: -1 if way == "back" else 1]:
                end = min(steps, at + STEPS)
                drive = vectors.of(pages, at, end) @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
                alive = np.arange(at, end)[:, None] < lengths
                out, state = _advance(drive, self.weights[f"{way}_recurrent"], alive, state, way == "back")
                total[at:end] += out @ self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
        return total


def _gradients(weights: dict, x: np.ndarray, alive: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over the living blocks of a batch, by back-propagation through time."""
    zero = np.zeros((x.shape[1], HIDDEN), np.float32)
    traces, outs = {}, []
    for way in ("ahead", "back"):
        traces[way] = []
        drive = x @ weights[f"{way}_in"] + weights[f"{way}_bias"]
        outs.append(_advance(drive, weights[f"{way}_recurrent"], alive, (zero, zero), way == "back", traces[way])[0])
    both = np.concatenate(outs, axis=2)
    error = (_sigmoid(both @ weights["out"] + weights["out_bias"][0]) - wanted) * alive / alive.sum()
    found = {"out": np.einsum("tbh,tb->h", both, error), "out_bias": error.sum(keepdims=True)[0]}
    for n, way in enumerate(("ahead", "back")):
        recurrent = weights[f"{way}_recurrent"]
        d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_recurrent, d_hidden, d_cell = np.zeros_like(recurrent), zero, zero
        for step, hidden, cell, i, f, o, g, shown in reversed(traces[way]):
            on = alive[step][:, None]
            d_out = d_hidden + error[step][:, None] * weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            d_new = d_cell + d_out * o * (1 - shown**2)
            gates = np.concatenate(
                [d_new * g * i * (1 - i), d_new * cell * f * (1 - f), d_out * shown * o * (1 - o), d_new * i * (1 - g**2)], axis=1
            )
            d_gates[step] = gates = np.where(on, gates, 0)
            d_recurrent += hidden.T @ gates
            d_hidden = np.where(on, gates @ recurrent.T, d_out)
            d_cell = np.where(on, d_new * f, d_cell)
        found[f"{way}_in"] = np.einsum("tbd,tbg->dg", x, d_gates, optimize=True)
        found[f"{way}_recurrent"] = d_recurrent
        found[f"{way}_bias"] = d_gates.sum(axis=(0, 1))
    return found


@lru_cache(maxsize=1)
def train(rounds: int = 180, pages: int = 32, rate: float = 0.01, seed: int = 11) -> Labeller:
    """Fit the labeller on ``rounds`` batches of drawn layouts, by Adam."""
    random = np.random.default_rng(seed)
    shapes = {"out": (2 * HIDDEN,), "out_bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (PATH_SIZE + WORD_SIZE, 4 * HIDDEN), f"{way}_recurrent": (HIDDEN, 4 * HIDDEN), f"{way}_bias": (4 * HIDDEN,)}
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    spread = {name: np.zeros_like(w) for name, w in weights.items()}
    vectors = Vectors()
    for n in range(1, rounds + 1):
        drawn = [html_layouts.draw_page(random) for _ in range(pages)]
        batch = [BlockReader().read(html) for html in drawn]
        lengths = np.array([len(blocks) for blocks in batch])
        alive = np.arange(lengths.max())[:, None] < lengths
        wanted = np.zeros(alive.shape, np.float32)
        for column, blocks in enumerate(batch):
            for step, block in enumerate(blocks):
                # The drawn pages mark article text with a character that is taken off here.
                wanted[step, column] = html_layouts.MARK in block.text
                block.text = block.text.replace(html_layouts.MARK, "") or "."
        for name, slope in _gradients(weights, vectors.of(batch, 0, len(alive)), alive, wanted).items():
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.001 * (slope**2 - spread[name])
            step = mean[name] / (1 - 0.9**n) / (np.sqrt(spread[name] / (1 - 0.999**n)) + 1e-8)
            weights[name] = weights[name] - rate * min(1, 3 * (1 - n / (rounds + 1))) * step
    return Labeller(weights)


def extract_text(pages: DataFrame, labeller: Labeller, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article's blocks joined by line feeds, and ``n_blocks``, how many blocks the page has.

    Character references are decoded and white space in a block becomes one space. Menus,
    headers, footers, sidebars, notices, adverts, forms and comments go as the labeller
    judges them; scripts, styles and markup always go. A null, empty or wholly rejected page
    gives an empty text. Rows and other columns stay, without the HTML; a column named as a
    result is replaced.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                read = [BlockReader().read(html or "") for html in part.column(1).to_pylist()]
                texts = [""] * len(read)
                order = np.argsort([len(blocks) for blocks in read], kind="stable")
                for some in np.array_split(order, -(-len(order) // 25)):  # pages of like length together
                    scores = labeller.scores(vectors, [read[n] for n in some])
                    for column, n in enumerate(some):
                        texts[n] = "\n".join(b.text for b, s in zip(read[n], scores[:, column]) if s > 0)
                counts = pa.array([len(blocks) for blocks in read], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), counts], ["row", "text", "n_blocks"])

    rest = [c for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*rest).alias("row"), F.col(html_column))
    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_blocks", IntegerType())])
    return with_results(rows.mapInArrow(extract, schema), "row", {n: F.col(n) for n in ("text", "n_blocks")})
