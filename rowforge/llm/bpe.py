"""BPE encoding with forced boundaries, and decoding.

Two neighbouring bytes that stand side by side in no token of the vocabulary can never be
merged, so a cut between them is certain. Words are cut there, each fragment is encoded by
itself, and the ids are joined. Fragments and words recur, so every task keeps what it has
encoded in a memo of bounded size.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import models

from rowforge.llm.common import Memo, with_results
from rowforge.llm.packing import byte_symbols

WORD_END = "</w>"
# The split pattern of the word-end vocabulary.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() takes these four control characters for white space; Unicode and the vocabulary don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class ForcedCutEncoder:
    """Encodes and decodes with a tokenizer file of the word-end kind: lower case, no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        tokens = [token.removesuffix(WORD_END) for token in vocab]
        self.joined = {pair for token in tokens for pair in zip(token, token[1:])}
        self.token_of = {str(n): token for token, n in (vocab | self.special).items()}
        # A fragment ends its word or doesn't; only at a word's end do tokens carry the end mark.
        inner = models.BPE(vocab, merges)
        last = models.BPE(vocab, merges, end_of_word_suffix=WORD_END)
        self.inner = Memo(lambda fragment: " ".join(str(t.id) for t in inner.tokenize(fragment)))
        self.last = Memo(lambda fragment: " ".join(str(t.id) for t in last.tokenize(fragment)))
        self.chunks = Memo(self._encode_chunk, 300_000)
        self.decoded = Memo(lambda ids: " ".join(self.token_of[n] for n in ids.split(" ")), 300_000)

    def fragments(self, word: str) -> list[str]:
        """The word in byte symbols, cut between all bytes that no token joins."""
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        cuts = [n for n, pair in enumerate(zip(symbols, symbols[1:]), 1) if pair not in self.joined]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)])]

    def _encode_chunk(self, chunk: str) -> str:
        found = []
        # Each capital sigma becomes the plain small one; str.lower() would look at its place.
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        for word in SPLIT.findall(chunk):
            *inner, last = self.fragments(word)
            found += [self.inner[f] for f in inner]
            found.append(self.last[last])
        return " ".join(found)

    def _plain(self, text: str) -> list[str]:
        chunks = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return [self.chunks[c] for c in chunks if c]

    def encode(self, text: str) -> list[str]:
        """The ids in decimal, those of a white-space-free run joined by spaces."""
        if not self.special_pattern.search(text):
            return self._plain(text)
        found, end = [], 0
        for match in self.special_pattern.finditer(text):
            found += self._plain(text[end : match.start()])
            found.append(str(self.special[match[0]]))
            end = match.end()
        return found + self._plain(text[end:])

    def decode(self, runs: list[str]) -> str:
        """The tokens of the ids that ``encode`` gives, joined by spaces: the file names no decoder."""
        return " ".join(map(self.decoded.__getitem__, runs))


@lru_cache(maxsize=2)
def encoder(path: str) -> ForcedCutEncoder:
    return ForcedCutEncoder(path)


def _result_fields() -> list[StructField]:
    return [StructField("token_ids", StringType()), StructField("n_tokens", LongType()), StructField("decoded", StringType())]


def encode_documents(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (decimal, joined by one space), ``n_tokens`` and ``decoded`` for the text.

    Ids and decoded text equal what the tokenizers library gives for the whole text without
    adding special tokens; special strings in a text get their ids. A null or empty text has
    no ids. Repeated rows stay. The id column and all others pass through, and a column named
    as a result is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file)
        for batch in batches:
            # Results of a few documents at a time, as texts can be very long.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                runs = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                ids = [" ".join(r) for r in runs]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(ids, pa.large_string()).cast(pa.string()),
                        pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                        pa.array([bpe.decode(r) for r in runs], pa.string()),
                    ],
                    ["row", "token_ids", "n_tokens", "decoded"],
                )

    rest = [c for c in docs.columns if c != text_column]
    row = F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))
    rows = docs.select(row.alias("row"), F.col(text_column))
    schema = StructType([rows.schema["row"], *_result_fields()])
    found = rows.mapInArrow(encode, schema)
    return with_results(found, "row", {n: F.col(n) for n in ("token_ids", "n_tokens", "decoded")})
