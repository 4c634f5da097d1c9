"""Tokenisation, packing, web archives, languages and the pipeline."""

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabprep.llm import bpe, language_id, packing, warc
from tabprep.session import scratch_path

PARTS = [" ", "  ", "\n", "\x1c", "\x85", "a", "The", "'s", "É", "日本", "12", "³", "!?", ".", "<|endoftext|>", "😀", "\x00", "İ", "Σ", "'"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library():
    library, own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), bpe.RoundTrip(vocabulary("byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for text in mixed_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own(text) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_packing_loses_nothing_and_leaves_little_room(spark, sf0001):
    path = vocabulary("word_bpe_49k.json")
    texts = [(i, text) for i, text in enumerate([None, "", *mixed_texts(500), "word " * 9000])]
    pieces = packing.pack_texts(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()
    library, joined, sequences = Tokenizer.from_file(path), defaultdict(bytes), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert piece["start"] * 4 == len(joined[piece["doc_id"]]) and piece["ids_crc32"] == zlib.crc32(piece["ids"])
        joined[piece["doc_id"]] += piece["ids"]
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for doc_id, text in texts:
        assert np.frombuffer(joined[doc_id], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    for placed in map(sorted, sequences.values()):
        assert all(at == sum(n for _, n in placed[:i]) for i, (at, _) in enumerate(placed)) and sum(n for _, n in placed) <= 4096
    assert len(sequences) <= -(-sum(p["length"] for p in pieces) // 4096) + 1


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a.example/", "é" * 30_000), (2, None, None), (3, "http://b.example/", ""), (4, "x", "same"), (9, "y", "same")]
    path = scratch_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=1000)
    read = warc.read_pages(spark, path)
    payloads = {r["page_id"]: r["payload"] and r["payload"].decode() for r in read.collect() if r["record_type"] == "response"}
    assert payloads == {1: "é" * 30_000, 3: b"", 9: "same"}
    found = {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in warc.resolve_revisits(read).collect()}
    assert found == {1: (60_000, None), 2: (0, 3), 3: (0, None), 4: (4, 9), 9: (4, None)}


def test_incomplete_archives_are_reported(spark, tmp_path):
    """The archive is made up: its only record lacks a segment."""
    records = list(warc._records_of(0, 5, "u", b"x" * 5000, False, None, "a", "2024-01-01T00:00:00Z", 2000))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join([records[0], records[2], b""])))
    row = warc.read_pages(spark, f"file://{tmp_path}").first()
    assert (row["page_id"], row["complete"], row["payload"]) == (5, False, None)


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null and n_chars >= 100")
    languages, model = language_id.train_trigrams(documents.filter("doc_id % 2 = 0").select("lang", "text"))
    rows = documents.filter("doc_id % 2 = 1").select("doc_id", "lang", "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    found = language_id.identify_languages(rows, languages, model)
    assert found.agg(F.avg((F.col("lang") == F.col("language")).cast("double"))).first()[0] > 0.97


def test_other_evidence_decides_for_empty_texts(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    languages, model = language_id.train_trigrams(documents.select("lang", "text"))
    german = documents.filter("lang = 'de'").select("doc_id", "text", F.lit("de").alias("declared"), F.lit("a.example.de").alias("host"))
    empty = spark.createDataFrame([(-1, None, "de-AT", "a.example.de"), (-2, "", None, None)], "doc_id long, text string, declared string, host string")
    found = {r["doc_id"]: r["language"] for r in language_id.identify_languages(german.union(empty), languages, model).collect()}
    assert found[-1] == "de" and found[-2] in languages


def test_pipeline_stages_keep_their_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= source.count()


def test_rare_languages_are_learnt_beside_many_copies(spark):
    # Made-up texts: one is copied many times, and two labels have a single text each.
    texts = [("en", f"the house number {i}") for i in range(300)] + [("en", "copied text")] * 300 + [("fi", "hyvää päivää"), ("et", "tere päevast")]
    table = spark.createDataFrame(texts, "lang string, text string")
    languages, model = language_id.train_trigrams(table, train_rows=20)
    assert languages == ["en", "et", "fi"]
    once = language_id.train_trigrams(table.distinct(), train_rows=20)
    assert once[0] == languages and (once[1] == model).all()


def test_a_text_scores_the_same_beside_any_other():
    alone = language_id._grams(pa.array(["ab cd"]))[0].tolist()
    grams, starts = language_id._grams(pa.array(["x", "ab cd", None, "", "ab", "ab cd"]))
    assert [part.tolist() for part in np.split(grams, starts[1:])] == [[language_id.GRAMS], alone, [], [], [language_id.GRAMS] * 2, alone]


def test_languages_of_tables_without_labels_or_rows(spark):
    schema = "suffix string, text string, declared string, host string, scores int, joint string, lang string"
    rows = spark.createDataFrame([("s", "the cat", None, "a.b", 4, "j", None), (None, None, None, None, None, None, None)], schema)
    languages, model = language_id.train_trigrams(rows)
    found = language_id.identify_languages(rows, languages, model)
    assert languages == [] and {r["language"] for r in found.collect()} == {None}
    languages, model = language_id.train_trigrams(rows.withColumn("lang", F.lit("en")))
    found = language_id.identify_languages(rows, languages, model)
    assert found.columns == ["suffix", "scores", "joint", "lang", "language", "confidence"]
    assert sorted(map(repr, found.drop("confidence").collect())) == sorted(map(repr, rows.select("suffix", "scores", "joint", "lang", F.lit("en").alias("language")).collect()))
    assert language_id.identify_languages(rows.limit(0), languages, model).count() == 0


def test_two_archives_are_read_together(spark, tmp_path):
    first = [(1, "http://a", "x" * 9000), (2, "http://b", "x" * 9000), (3, "http://c", None), (4, "http://d", "")]
    second = [(11, "http://e", "y" * 9000), (12, "http://f", "z")]
    schema = "page_id long, url string, html string"
    for name, pages in (("one", first), ("two", second)):
        warc.write_archives(spark.createDataFrame(pages, schema), f"{tmp_path}/{name}", segment_bytes=1000)
    read = warc.read_pages(spark, f"{tmp_path}/*")
    assert read.where("complete").count() == 6
    got = {r["page_id"]: r for r in warc.resolve_revisits(read).collect()}
    last = {html or "": page_id for page_id, _, html in first + second}
    for page_id, _, html in first + second:
        data, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if last[html or ""] == page_id else ("revisit", last[html or ""]))
