"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``, in the same
columns; the last returns the pieces of the sequences. ``run`` writes every stage's result to
the shared checkpoint folder and starts the next one from it, so a failed run loses one stage
at most. The first stage numbers the rows in a column ``row_key``, by which later stages judge
them, since ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm import language_id, line_dedup, ngram_join, packing, quality, queries
from rowforge.llm.common import stored
from rowforge.operators.partitioning import join_dictionary
from rowforge.sources.tables import read_table

# Up to this many keys of rejected documents are copied to every task; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
ROW_KEY = "row_key"
# Times the usual log probability per letter. Long labelled texts, some of mixed language, reach 1.9; random letters lie near 4.
FARTHEST = 2.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the corpus's languages, and number them.

    It must be more likely in that language than in all others, and not far less likely, letter
    by letter, than texts labelled with it usually are. Few letters tell less, so short texts
    may lie further off.
    """
    model = language_id.fit(docs, queries.tokenizer_file(queries.PIECE_VOCABULARY))
    found = language_id.identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    found = stored(found.drop("text"), "corpus_languages")  # read twice: for what is usual, and for the verdicts
    usual = language_id.usual_letter_logs(found, "document.lang")
    decided = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)
    if usual:
        typical = F.create_map(*(F.lit(x) for pair in usual.items() for x in pair))[F.col("lang_pred")]
        least = FARTHEST * typical - 10 / F.sqrt("n_letters")
        decided &= F.coalesce(F.col("letter_log") >= least, F.lit(True))
    return found.where(decided).select("document.*", F.monotonically_increasing_id().alias(ROW_KEY))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    judged = quality.judge_quality(docs.select(ROW_KEY, "doc_id", "text"), queries.trusted_labels(spark, data_dir))
    return _without(docs, judged.where(~F.col("kept")))


def no_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that several documents share in the first of them only; ``n_chars`` follows the text.

    Rows that share an id are one document. So are equal texts without an id, which come after all others.
    """
    rest = [c for c in docs.columns if c != "text"]
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    wrapped = docs.select(F.coalesce("doc_id", unnamed).alias("holder"), "text", F.struct(*rest).alias("document"))
    found = line_dedup.drop_shared_lines(wrapped, "holder")
    columns = {c: F.col("document")[c] for c in rest} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or without an id if none has one."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    linked = ngram_join.link_near_copies(docs.select(key.alias("key"), "text"), "key")
    return _without(docs, linked.where(F.col("key") != F.col("component_id")).select(f"key.{ROW_KEY}"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.BYTE_VOCABULARY))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_dictionary(docs, rejected.select(ROW_KEY), ROW_KEY, "left_anti", BROADCAST_KEYS).select(
        *docs.columns
    )


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("line_dedup", no_shared_lines),
    ("ngram_jaccard_join", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
