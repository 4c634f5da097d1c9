"""The language of documents and web pages, from several kinds of evidence.

A naive Bayes model over letter trigrams gives each text a likelihood per language.  Bayes'
rule joins it with what the page's markup declares, with the suffix of its address and with
a prior for its host.  Host priors are smoothed in steps: a host leans on its domain, and a
domain on all rows.  All of these are estimated from the texts by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables
from tabprep.llm.words import slices, words_of

GRAMS = 1 << 16
# The model takes half a megabyte per language on the driver and in every task.
MAX_LANGUAGES = 500
TEXT_WEIGHT = 0.2
SLICE_ROWS = 1000
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
LOWER[9:14] = 32
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of all texts in a row, and the place where each text's begin.

    The last two letters of a text begin no trigram; they have the number ``GRAMS``.
    """
    words = words_of(column)
    data = LOWER[words.data]
    data = np.concatenate([data, np.zeros(2, np.uint32)])
    mixed = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    grams = mixed >> np.uint32(16)
    ends = np.append(words.text_starts[1:], len(grams))
    for back in (1, 2):
        grams[(ends - back)[ends - back >= words.text_starts]] = GRAMS
    return grams, words.text_starts


def train_trigrams(labelled: DataFrame, train_rows: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, from texts with known ``lang``.

    Every language takes part, with at most ``train_rows`` different texts.  They are those
    with the lowest content hashes in slices of up to ``SLICE_ROWS`` texts, which Spark can
    narrow down before it brings a language's hashes together.  Texts are counted on the
    executors; the driver gets one row of counts per language, and more than
    ``MAX_LANGUAGES`` are refused.  Without any labelled text there are no languages.
    """
    slices_each = -(-train_rows // SLICE_ROWS)
    known = labelled.filter("lang is not null and text is not null").withColumn("pick", F.xxhash64("lang", "text"))
    known = known.withColumn("slice", F.pmod("pick", F.lit(slices_each)))
    # The last hashes to be used are found first, so that only texts up to them are brought together.
    order = F.row_number().over(Window.partitionBy("lang", "slice").orderBy("pick"))
    lowest = known.select("lang", "slice", "pick").distinct().withColumn("n", order).filter(F.col("n") <= train_rows // slices_each)
    last = lowest.groupBy("lang", "slice").agg(F.max("pick").alias("last"))
    sample = known.join(F.broadcast(last), ["lang", "slice"]).filter("pick <= last").groupBy("lang", "pick").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for low, high in slices(batch.column(1)):
                grams, starts = _grams(batch.column(1).slice(low, high - low))
                for lang, text in zip(batch.column(0).slice(low, high - low).to_pylist(), np.split(grams, starts[1:])):
                    sums[lang] = sums.get(lang, 0) + np.bincount(text, minlength=GRAMS + 1)[:GRAMS]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))], ["lang", "counts"])

    counted = sample.select("lang", "text").repartition("lang").mapInArrow(count, "lang string, counts array<bigint>")
    totals = {lang: np.array(counts) for lang, counts in counted.limit(MAX_LANGUAGES + 1).collect()}
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    languages = sorted(totals)
    table = np.array([totals[lang] + 0.1 for lang in languages]).reshape(len(languages), GRAMS)
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Weighted log-likelihood of a text under each language; all zero for a null or empty one."""

    @F.arrow_udf("array<double>")
    def score(column: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(model)))]
        for low, high in slices(column):
            grams, starts = _grams(column.slice(low, high - low))
            bounds = [*starts.tolist(), len(grams)]
            sums = np.zeros((high - low, len(model)))
            for lang, table in enumerate(model):
                running = np.concatenate([[0.0], np.cumsum(np.append(table, np.float32(0))[grams], dtype=np.float64)])[bounds]
                sums[:, lang] = np.diff(running)
            parts.append(TEXT_WEIGHT * sums)
        return pa.array(np.concatenate(parts).tolist(), pa.list_(pa.float64()))

    return score.asNondeterministic()(text)


def _shares(scores: str) -> str:
    """SQL for the probabilities that belong to log scores."""
    powers = f"transform({scores}, x -> exp(x - array_max({scores})))"
    return f"transform({powers}, x -> x / aggregate({powers}, 0D, (a, b) -> a + b))"


def identify_languages(rows: DataFrame, languages: list[str], model: np.ndarray, strength: float = 10.0) -> DataFrame:
    """Replace ``text`` by ``language`` and ``confidence``.

    ``rows`` also has ``declared`` (language stated by the markup) and ``host``; each may be
    null and then tells nothing.  ``strength`` is the number of rows that a wider group's
    language mix counts as within a narrower one.  A row's own text is left out of its host's
    mix.  An empty text gets the language that the other evidence favours.  Ties go to the
    first language in alphabetical order.  Without ``languages`` both new columns are NULL.
    All other columns stay as they are, whatever their names.
    """
    kept = [c for c in rows.columns if c not in ("text", "language", "confidence", "declared", "host")]
    if not languages:
        return rows.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    others_of_row = F.struct(F.lit(0).alias("_"), *kept)
    rows = rows.select(others_of_row.alias("row"), "text", "declared", "host")
    work = WorkTables(rows.sparkSession, "languages")
    zeros = f"array_repeat(0D, {len(languages)})"
    named = rows.withColumn("scores", text_evidence(F.col("text"), model)).drop("text")
    named = named.withColumns({
        "declared": F.expr("lower(regexp_extract(declared, '^[A-Za-z]+', 0))"),
        "suffix": F.expr("if(host like '%.%', substring_index(host, '.', -1), null)"),
        "domain": F.expr("substring_index(host, '.', -2)"),
    })
    scored = work.keep(named.withColumn("shares", F.expr(_shares("scores"))), "scores")
    sums = [F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(len(languages))]
    mix = F.array(*(F.col(f"s{i}") for i in range(len(languages))))
    total = scored.agg(*sums).select(mix.alias("all")).first()["all"]
    whole = sum(filter(None, total)) or 1.0
    overall = f"array({', '.join(f'{((x or 0.0) + 1) / (whole + len(languages))!r}D' for x in total)})"
    for column in ("declared", "suffix", "domain", "host"):
        groups = scored.filter(F.col(column).isNotNull()).groupBy(column).agg(*sums).select(column, mix.alias(f"{column}_mix"))
        scored = scored.join(groups, column, "left")
    smoothed = lambda counts, wider: f"zip_with({counts}, {wider}, (x, y) -> (greatest(x, 0D) + {strength} * y) / (aggregate({counts}, 0D, (a, b) -> a + greatest(b, 0D)) + {strength}))"
    others = lambda column: f"coalesce(zip_with({column}_mix, shares, (x, y) -> x - y), {zeros})"
    prior = smoothed(others("host"), smoothed(others("domain"), overall))
    ratio = lambda column: f"zip_with({smoothed(others(column), overall)}, {overall}, (x, y) -> ln(x / y))"
    plus = lambda a, b: f"zip_with({a}, {b}, (x, y) -> x + y)"
    scores = plus(plus("scores", f"transform({prior}, x -> ln(x))"), plus(ratio("declared"), ratio("suffix")))
    names = "array(" + ", ".join(f"'{lang}'" for lang in languages) + ")"
    found = scored.withColumn("joint", F.expr(scores)).withColumn("confidence", F.expr(f"array_max({_shares('joint')})"))
    found = found.withColumn("language", F.expr(f"element_at({names}, cast(array_position(joint, array_max(joint)) as int))"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "language", "confidence")


def corpus_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document (``doc_id``) and every web page (``page_id``).

    Documents state no language in markup, and their source takes the place of a host.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    none = F.lit(None)
    languages, model = train_trigrams(documents.select("lang", "text"))
    texts = documents.select("doc_id", none.cast("bigint").alias("page_id"), "text", none.cast("string").alias("declared"), F.col("source").alias("host"))
    web = pages.select(
        none.cast("bigint").alias("doc_id"), "page_id", F.regexp_replace("html", MARKUP, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)).alias("host"),
    ).replace("", None, ["declared", "host"])
    return identify_languages(texts.union(web), languages, model)
