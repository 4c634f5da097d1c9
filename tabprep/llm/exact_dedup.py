"""Exact duplicate texts by deterministic block naming.

A text is cut into blocks of a fixed size.  Distinct blocks are sorted and numbered, then
distinct adjacent pairs of numbers are sorted and numbered again, until one number is left
for each text.  Two texts have the same number exactly when they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables

BLANK_RUN = r"[ \t\n\x0B\f\r]+"


def one_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; empty for a null."""
    return F.coalesce(F.regexp_replace(text, BLANK_RUN, " "), F.lit(""))


def _blocks(text: Column, block_bytes: int) -> Column:
    """The text's UTF-8 bytes in pieces of ``block_bytes``; one empty piece if it has none."""
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / block_bytes) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda i: F.substring(data, (i * block_bytes + 1).cast("int"), block_bytes))


def _key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _name_pairs(pairs: DataFrame) -> DataFrame:
    """Replace the columns a, b by ``name``: the number of the pair among the sorted distinct pairs."""
    names = (
        pairs.select("a", "b")
        .distinct()
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .withColumn("name", F.monotonically_increasing_id())
    )
    return pairs.join(names, ["a", "b"]).select("row_id", "i", "name")


def name_texts(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", block_bytes: int = 8192) -> DataFrame:
    """One row per text: ``row_id``, ``doc_id``, ``text_sha256`` and ``name``.

    ``name`` is equal for two rows exactly when their texts are equal after each run of
    white space is replaced by one space; a null text counts as empty.

    A block enters the sort as two 64-bit hashes, so texts are not shuffled for every
    step.  One pass compares the blocks themselves, and should two different blocks ever
    agree in both hashes, the hashes are taken anew with another seed.
    """
    spark = texts.sparkSession
    work = WorkTables(spark, "block-names")
    plain = texts.select(F.col(doc_id).alias("doc_id"), one_spaced(F.col(text)).alias("text"))
    for seed in count():
        rows = work.keep(
            plain.select(
                F.monotonically_increasing_id().alias("row_id"),
                "doc_id",
                F.sha2("text", 256).alias("text_sha256"),
                F.transform(_blocks(F.col("text"), block_bytes), lambda x: _key(x, seed)).alias("keys"),
            ),
            "rows",
        )
        blocks = plain.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
        keyed = blocks.select("block", _key(F.col("block"), seed).alias("key")).distinct()
        if keyed.groupBy("key").count().filter("count > 1").isEmpty():
            break
    pairs = rows.select("row_id", F.posexplode("keys").alias("i", "key")).select("row_id", "i", "key.a", "key.b")
    while True:
        names = work.keep(_name_pairs(pairs), "names")
        if not names.agg(F.max("i")).first()[0]:
            break
        even = F.col("i") % 2 == 0
        pairs = (
            names.groupBy("row_id", F.floor(F.col("i") / 2).cast("int").alias("half"))
            .agg(F.max(F.when(even, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b"))
            .withColumnRenamed("half", "i")
        )
    return rows.drop("keys").join(names.drop("i"), "row_id")


def exact_groups(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", block_bytes: int = 8192) -> DataFrame:
    """Groups of equal texts, one row per input row.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group), ``group_size``,
    ``kept`` (true for one row of each group, the one with the smallest ``doc_id``) and
    ``text_sha256`` of the text with single spaces.  Null and empty texts form one group.
    Rows with a null ``doc_id`` stay only where no other row of their group has one.  Of
    repeated rows one stays.  No rows in, no rows out.
    """
    named = name_texts(texts, text, doc_id, block_bytes)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row_id").alias("row_id"))
    groups = named.groupBy("name").agg(F.min(order).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "name").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keeper.row_id")).alias("kept"),
        "text_sha256",
    )


#: The same groups from the texts themselves.
EQUAL_TEXT_GROUPS = r"""
WITH plain AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM plain
WINDOW same AS (PARTITION BY text)
"""


def exact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one that stays of each."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
