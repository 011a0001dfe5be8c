"""Jobs over the standard tables: each applies one operator, with its production settings, to a whole table.

Every job takes ``(spark, data_dir)``. Texts and spans are reduced to digests where a reader
only wants to compare results; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm import (
    bpe,
    embedding_join,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    ngram_join,
    packing,
    passage_quality,
    quality,
    sharding,
    url_rules,
)
from rowforge.sources.tables import read_table

# The files of public vocabularies, in the folder that TOKENIZER_DIR names.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SHARD_BYTES = 64 * 1024 * 1024

URL_POLICY = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, html_text.train())
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 MB shard of every document."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, SHARD_BYTES).select(
        "doc_id", "shard", "shard_depth", "shard_bytes", "shard_rows"
    )


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class, links and component of every document among texts that share most five-word runs."""
    return ngram_join.link_near_copies(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, tokenizer_file(WORD_VOCABULARY))
    return encoded.select(
        "doc_id", "n_tokens", sha256("token_ids").alias("ids_sha256"), sha256("decoded").alias("decoded_sha256")
    )


def in_held_out_quarter(column: str) -> Column:
    """Whether a row is kept from learning, so that models can be tested on it."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_held_out_quarter("doc_id")
    model = language_id.fit(docs.where(~held_out), tokenizer_file(PIECE_VOCABULARY))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, good): good are documents of quality 1, but toxic ones are no example of either kind."""
    good = F.when(F.col("quality") == 0, False).when((F.col("quality") == 1) & (F.col("toxic") == 0), True)
    return read_table(spark, data_dir, "labels").select("doc_id", good.alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, trusted_labels(spark, data_dir))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "quality_score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by the site policy or else by the spam host patterns."""
    rules = [url_rules.path_rule(*rule) for rule in URL_POLICY] + url_rules.spam_host_rules()
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document, and a digest of what stays when shared lines go."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and component of every embedding among those of nearly its direction."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_join.link_near_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, learned from the quality labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = in_held_out_quarter("doc_id")
    model = passage_quality.fit(docs.where(~held_out), labels)
    scored = passage_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
