"""Document operators on small made-up rows, held against plain Python."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowforge.llm import bpe, language_id, line_dedup, ngram_join, packing, quality, sharding

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, n_lines string, score string"


def words(seed, count, letters="abcdefgh"):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list(letters), random.integers(2, 8))) for _ in range(count))


# Made-up texts with odd cases: null, empty, blank, special strings, very long, repeated.
TEXTS = [
    None, "", " \n\t ", "A shared line here\nown one", "own two\n  a SHARED line here ", "x<|endoftext|>y Ὀδυσσεύς ΑΣ ½ 12\x1c3",
    words(1, 30_000), words(2, 200), words(2, 200), words(2, 197) + " some other end", "é" * 3000, "!!! ??? ...", "don't we'LL ’s 日本語 👍🏽",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "x", "y") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


def test_encoding_equals_the_tokenizers_library(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    known = Tokenizer.from_file(path)
    found = {r["doc_id"]: r for r in bpe.encode_documents(docs, path).collect()}
    for n, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[n]["token_ids"] == " ".join(map(str, ids))
        assert found[n]["n_tokens"] == len(ids)
        assert found[n]["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    known = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for n, text in enumerate(TEXTS):
        packed = [i for _, ids in sorted(pieces[n]) for i in ids]
        assert packed == known.encode(text or "", add_special_tokens=False).ids + [0]
    for lengths in sequences.values():
        at = 0
        for offset, length in sorted(lengths):
            assert offset == at
            at += length
        assert at <= 1024


def test_very_long_runs_of_blanks_are_encoded():
    # Made-up texts with over a million blanks in a row: before a word, a special string, and the end.
    path = f"{FOLDER}/byte_bpe_50k.json"
    known = Tokenizer.from_file(path)
    for text in ("x" + " " * 1_100_000 + "word" + "\n\t" * 60_000, "\n" * 1_100_001 + "<|endoftext|> y", "a\u3000" * 60_000 + " " * 100_000 + "!"):
        assert packing.encode(text, path).tolist() == known.encode(text, add_special_tokens=False).ids


def test_windows_are_near_equal_and_within_capacity():
    sizes = np.random.default_rng(3).integers(1, 256, 120).tolist()
    dealt = packing.windows(sizes, 1024)
    assert sorted(n for window in dealt for n in window) == list(range(len(sizes)))
    assert max(sum(sizes[n] for n in w) for w in dealt) <= 1024


def test_last_pool_is_dealt_too():
    packer = packing.Packer(1024, 32, 256, 0)
    lengths = np.random.default_rng(8).integers(50, 900, 12).tolist()
    rows = [row for n, length in enumerate(lengths) for row in packer.add(n, np.arange(length))]
    assert not rows
    rows = list(packer.finish())
    sizes, found = defaultdict(int), defaultdict(list)
    for document, start, ids, sequence, _ in rows:
        sizes[sequence] += len(ids)
        found[document] += ids.tolist()
        assert ids[0] == start
    assert [sorted(found[n]) for n in range(12)] == [list(range(length)) for length in lengths]
    full = sum(lengths) // 1016
    assert sum(list(sizes.values())[:full]) == full * 1016 and max(sizes.values()) <= 1024
    assert all(size & (size - 1) == 0 for size in list(sizes.values())[full:])


def test_lines_of_fewer_documents_than_the_threshold_stay(spark):
    # Made-up lines: one in three documents, one in two, where it is repeated.
    rows = [(1, "in three documents\nin two documents"), (2, "in three documents"), (3, "in three documents\n" + "in two documents\n" * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_shared_lines(df, min_documents=3).collect()}
    assert found == {1: 0, 2: 1, 3: 1}


def test_shared_lines_stay_in_the_first_document_only(docs):
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert found[3]["text"] == TEXTS[3]
    assert (found[4]["text"], found[4]["n_lines"], found[4]["n_dropped"]) == ("own two", 2, 1)
    assert (found[8]["text"], found[8]["n_dropped"]) == ("", 1)
    assert (found[0]["text"], found[0]["n_lines"]) == ("", 1)
    assert found[2]["text"] == TEXTS[2]
    assert found[3]["score"] == "y"


def test_every_shard_fits(docs):
    limit = 4000
    found = sharding.assign_shards(docs, limit).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(TEXTS)))
    held = defaultdict(list)
    for r in found:
        held[r["shard"]].append(len((TEXTS[r["doc_id"]] or "").encode()))
        assert len(r["shard"]) == r["shard_depth"]
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    assert not any(a != b and b.startswith(a) for a in held for b in held)


def test_links_equal_brute_force(spark):
    base = words(5, 120).split()
    texts = [None, "", "", "one", "ONE!", "a b c d e f"]
    for n in range(24):  # near copies that differ in up to eight words
        random = np.random.default_rng(n)
        text = list(base)
        for at in random.integers(0, 120, n % 9):
            text[at] = f"new{n}x{at}"
        texts.append(" ".join(text))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        found = [w for w in (re.sub(r"\W+", "", run.lower()) for run in (text or "").split()) if w]
        return {tuple(found[at : at + 5]) for at in range(max(1, len(found) - 4))} if found else {text or ""}

    sets = [shingles(t) for t in texts]
    links = [sum(a != b and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(sets)) for a, x in enumerate(sets)]
    found = {r["doc_id"]: r for r in ngram_join.link_near_copies(df).collect()}
    assert [found[n]["n_links"] for n in range(len(texts))] == links
    assert found[2]["component_id"] == 0 and found[4]["component_id"] == 3


def test_texts_that_share_an_id_are_linked_by_their_own_words(spark):
    # Made-up texts: two under id 1, each with a near copy, and one of them repeated.
    one, other = words(11, 100), words(12, 100)
    rows = [(1, one), (1, other), (1, other), (2, one + " end"), (3, other + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.link_near_copies(df).collect()
    assert sorted((r["doc_id"], r["n_links"], r["component_id"]) for r in found) == [(1, 1, 1), (1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1)]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdeg", "bb": "ghijka"}
    rows = [(n, words(n, 40, letters[lang]), lang) for n in range(120) for lang in [["aa", "bb"][n % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.where("doc_id < 80"), f"{FOLDER}/piece_bpe_32k.model")
    found = language_id.identify_languages(labelled, model).where("doc_id >= 80").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_only_texts_are_sent_to_the_language_model(spark):
    model = language_id.LanguageModel(f"{FOLDER}/piece_bpe_32k.model", [], np.zeros((32_001, 0)))
    # Python workers can't take an interval, so this fails if whole rows are sent.
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = language_id.identify_languages(docs.selectExpr("*", "make_interval(0, 0, 0, doc_id) AS age"), model)
    assert {(r[0], r[1], r[2]) for r in found.selectExpr("text", "string(age)", "lang_pred").collect()} == {
        ("some words", "1 days", "und"),
        (None, "2 days", "und"),
    }


def test_words_sum_all_their_segmentations():
    path = f"{FOLDER}/piece_bpe_32k.model"
    pieces = language_id.vocabulary(path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = {model.id_to_piece(n): n for n in range(model.get_piece_size())}
    chances = np.random.default_rng(2).random((pieces.unknown + 1, 2))

    def total(text):
        """By brute force: every first piece, times all segmentations of the rest."""
        found = np.ones(2) if not text else np.zeros(2)
        for end in range(1, len(text) + 1):
            piece = known.get(text[:end], pieces.unknown if end == 1 else None)
            if piece is not None:
                found = found + chances[piece] * total(text[end:])
        return found

    some = ["the", "inter", "ändern", "x", "日本", "nation"]
    found = language_id.Lattice(some, pieces).totals(chances)
    assert np.allclose(found, [total("\u2581" + word) for word in some])


def test_all_letters_of_long_words_are_learned(spark):
    # Made-up words that differ only after their fortieth letter.
    rows = [(n, "a" * 40 + end * 20, lang) for n, (end, lang) in enumerate([("bc", "one"), ("de", "two")] * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled, f"{FOLDER}/piece_bpe_32k.model")
    assert all(r["lang"] == r["lang_pred"] for r in language_id.identify_languages(labelled, model).collect())


def test_every_labelled_language_is_learned(spark):
    rows = [(n, "abc def", f"l{n:03}") for n in range(203)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled, f"{FOLDER}/piece_bpe_32k.model", passes=1)
    assert model.languages == [r[2] for r in rows] and model.chances.shape[1] == 203


def test_quality_keeps_good_texts(spark):
    known = words(0, 60).split()
    texts = [np.random.default_rng(n).choice(known, 80).tolist() for n in range(150)]
    rows = [(n, " ".join(text if n % 3 else [f"{w} |" for w in text])) for n, text in enumerate(texts)]
    rows += [(200, None), (201, "too short"), (202, "one two three " * 50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.where("doc_id < 90").select("doc_id", (F.col("doc_id") % 3 != 0).alias("good"))
    found = {r["doc_id"]: r for r in quality.judge_quality(df, labels).collect()}
    assert all(found[n]["kept"] == bool(n % 3) for n in range(150))
    assert all(found[n]["base_failed"] and not found[n]["kept"] for n in (200, 201, 202))
    assert (found[202]["n_words"], found[202]["n_repeat_words"]) == (150, 150)
    assert (found[0]["n_words"], found[0]["n_symbols"]) == (160, 80)


def test_every_quality_label_counts(spark):
    # Made-up texts, bad ones with a bar after each word. Their labels stand among very many others.
    known = words(0, 60).split()
    texts = [np.random.default_rng(n).choice(known, 80).tolist() for n in range(150)]
    rows = [(n, " ".join(text if n % 3 else [f"{w} |" for w in text])) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(90).union(spark.range(1000, 2_000_000)).select("id", (F.col("id") % 3 != 0).alias("good"))
    found = {r["doc_id"]: r["kept"] for r in quality.judge_quality(df, labels).collect()}
    assert found == {n: bool(n % 3) for n in range(150)}
