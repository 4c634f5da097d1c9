"""Passages that repeat across documents, word for word or nearly, by collinear chaining.

Documents share seeds: runs of a few words, picked the same way in every text.  Seeds that
lie in the same order in two documents are chained, wide gaps costing score, with a
Fenwick tree for the best chain to continue.  The texts under each chain are then aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables
from tabprep.llm.words import mix, slices, words_of

SEED_WORDS = 5
LONG_SEED_WORDS = 20
WINDOW = 16
GAP_COST = 0.05
WORDS_BEFORE = 48
WORDS_AFTER = 80
MISMATCH = 4
DROP = 40
NONE = np.uint64(2**64 - 1)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of the ``width`` values from each place on; a power of two."""
    step = 1
    while step < width:
        values = np.concatenate([best(values[:-step], values[step:]), values[-step:]])
        step *= 2
    return values


def seeds_of(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Seeds of each text: row, hash, first word, the byte position and size of the text around
    it that is to be aligned, and how often the text had this hash before.

    Of every ``WINDOW`` successive word runs the one with the smallest hash is a seed, so
    texts that share ``WINDOW + SEED_WORDS - 1`` words in a row share a seed.  Each seed comes
    a second time with the hash of the ``LONG_SEED_WORDS`` words from its first one on, if the
    text has as many: a common phrase may stand in any document, a long run hardly does.
    """
    words = words_of(column)
    hashes = words.hashes()
    runs = max(len(hashes) - SEED_WORDS + 1, 0)
    values = np.zeros(runs, np.uint64)
    for i in range(SEED_WORDS):
        values = mix(values + hashes[i : i + runs] * np.uint64(2 * i + 3))
    places = np.flatnonzero(words.rows[:runs] == words.rows[SEED_WORDS - 1 :]) if runs else np.zeros(0, np.int64)
    spread = np.full(len(words.starts) + WINDOW * (len(column) + 2), NONE)
    at = places + WINDOW * (words.rows[places] + 1)
    spread[at] = values[places]
    lowest = _sliding(np.minimum, spread, WINDOW)
    highest = _sliding(np.maximum, lowest[::-1], WINDOW)[::-1]
    chosen = (highest[at] == spread[at]) & (spread[at - 1] != spread[at])
    places = places[chosen]
    long = places[places + LONG_SEED_WORDS <= words.first[words.rows[places] + 1]]
    runs = np.full(len(long), LONG_SEED_WORDS, np.uint64)
    for i in range(LONG_SEED_WORDS):
        runs = mix(runs + hashes[long + i])
    found, places = np.concatenate([values[places], runs]), np.concatenate([places, long])
    rows = words.rows[places]
    order = np.lexsort((places, found, rows))
    first = np.ones(len(order), bool)
    first[1:] = (rows[order][1:] != rows[order][:-1]) | (found[order][1:] != found[order][:-1])
    here, before = np.arange(len(order)), np.empty(len(order), np.int64)
    before[order] = here - np.maximum.accumulate(np.where(first, here, 0))
    start = words.starts[np.maximum(places - WORDS_BEFORE, words.first[rows])]
    end = words.ends[np.minimum(places + WORDS_AFTER, words.first[rows + 1] - 1)]
    return rows, found.view(np.int64), places - words.first[rows], start - words.text_starts[rows], end - start, before


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column(1)):
            rows, hashes, words, places, sizes, before = seeds_of(batch.column(1).slice(low, high - low))
            ids = batch.column(0).slice(low, high - low).take(pa.array(rows))
            columns = [ids, pa.array(hashes), pa.array(words.astype(np.int32)), pa.array(places), pa.array(sizes.astype(np.int32)), pa.array(before.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "seed", "word", "place", "size", "nth"])


def chains(anchors: list[tuple[int, int]]) -> list[list[int]]:
    """Chains of anchors (word here, word there), as lists of indexes into ``anchors``.

    The anchors must be sorted.  A chain grows in both texts.  It gains ``SEED_WORDS`` for
    each anchor and pays ``GAP_COST`` for each word between two.
    """
    others = {there: i for i, there in enumerate(sorted({there for _, there in anchors}), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(others) + 1)
    scores, before = [0.0] * len(anchors), [-1] * len(anchors)
    for _, same in groupby(range(len(anchors)), key=lambda i: anchors[i][0]):
        same = list(same)
        for i in same:
            here, there = anchors[i]
            best, at = (0.0, -1), others[there] - 1
            while at:
                best = max(best, tree[at])
                at &= at - 1
            gain = best[0] - GAP_COST * (here + there)
            scores[i] = SEED_WORDS
            if best[1] >= 0 and gain > 0:
                scores[i], before[i] = SEED_WORDS + gain, best[1]
        for i in same:
            entry, at = (scores[i] + GAP_COST * sum(anchors[i]), i), others[anchors[i][1]]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
    free, found = [True] * len(anchors), []
    for i in sorted(range(len(anchors)), key=lambda i: (-scores[i], i)):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges in both texts for each chain; long chains in parts of some thousand bytes."""
    for batch in batches:
        rows = []
        for doc_id, matches in zip(batch.column(0).to_pylist(), batch.column(1)):
            matches = sorted({tuple(match.values()) for match in matches.as_py()})
            for source, group in groupby(matches, key=lambda match: match[0]):
                group = list(group)
                for chain in chains([(match[1], match[2]) for match in group]):
                    at = 0
                    while at < len(chain):
                        start, end = group[chain[at]], at
                        while end + 1 < len(chain) and group[chain[end + 1]][3] - start[3] < 8192:
                            end += 1
                        stop = group[chain[min(end + 1, len(chain) - 1)]]
                        rows.append((doc_id, source, start[3], stop[3] + stop[5], start[4], stop[4] + stop[6]))
                        at = end + 1
        columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [()] * 6)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_id", "here", "here_end", "there", "there_end"])


def aligned(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int]]:
    """Word pairs (here, there) of a longest common subsequence of two texts' word hashes.

    A row of the length table is one integer whose zero bits mark where the length grows.
    """
    places: dict[int, int] = {}
    for j, word in enumerate(there.tolist()):
        places[word] = places.get(word, 0) | 1 << j
    full = (1 << len(there)) - 1
    row, rows = full, []
    for word in here.tolist():
        if same := row & places.get(word, 0):
            row = ((row + same) | (row - same)) & full
        rows.append(row)
    pairs, i, j = [], len(here) - 1, len(there) - 1
    while i >= 0 and (grown := ~rows[i] & ((1 << (j + 1)) - 1)):
        j = grown.bit_length() - 1
        while i and ~rows[i - 1] >> j & 1:
            i -= 1
        pairs.append((i, j))
        i, j = i - 1, j - 1
    return pairs[::-1]


def similar_runs(pairs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Runs (first word, last word, equal words) in which about four of five words agree.

    An equal word scores one, a skipped or changed one costs ``MISMATCH``.  A run ends where
    its score has fallen by ``DROP`` or to nothing, and is cut back to its best score.
    """
    runs, run = [], None
    for i, j in pairs:
        if run:
            skipped = max(i - run["i"], j - run["j"]) - 1
            run["score"] -= MISMATCH * skipped
            if run["score"] <= 0 or run["score"] < run["best"] - DROP:
                runs.append((run["first"], run["last"], run["equal"]))
                run = None
        if not run:
            run = {"first": i, "score": 0, "best": 0, "n": 0}
        run["score"] += 1
        run["n"] += 1
        run["i"], run["j"] = i, j
        if run["score"] >= run["best"]:
            run |= {"best": run["score"], "last": i, "equal": run["n"]}
    return runs + ([(run["first"], run["last"], run["equal"])] if run else [])


RUNS = "array<struct<start:bigint,end:bigint,words:double,equal_words:double,source_ids:array<bigint>>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.float64()), ("equal_words", pa.float64()), ("source_ids", pa.list_(pa.int64()))]))


def united(runs: list[tuple]) -> list[tuple]:
    """Runs of one text with those that overlap or nearly touch as one, in order."""
    found: list[list] = []
    for start, end, words, equal, sources in sorted(runs):
        if found and start <= found[-1][1] + 16:
            last = found[-1]
            new = max(0, end - max(start, last[1])) / max(end - start, 1)
            last[1:] = max(last[1], end), last[2] + words * new, last[3] + equal * new, last[4] | set(sources)
        else:
            found.append([start, end, words, equal, set(sources)])
    return [(*run[:4], sorted(run[4])) for run in found]


def _runs_as_arrow(runs: dict[int, list[tuple]]) -> pa.RecordBatch:
    names = ["start", "end", "words", "equal_words", "source_ids"]
    values = [[dict(zip(names, run)) for run in united(found)] for found in runs.values()]
    return pa.RecordBatch.from_arrays([pa.array(runs.keys(), pa.int64()), pa.array(values, RUN_TYPE)], ["doc_id", "runs"])


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs: dict[int, list[tuple]] = {}
        starts = batch.column("from_byte").to_pylist()
        for low in range(0, len(batch), 64):
            part = batch.slice(low, 64)
            sides = [words_of(part.column(name).cast(pa.large_binary()).view(pa.large_string())) for name in ("here_text", "there_text")]
            hashes = [side.hashes() for side in sides]
            ids = list(zip(part.column("doc_id").to_pylist(), part.column("source_id").to_pylist()))
            for row, (doc_id, source) in enumerate(ids):
                here, there = (hashes[s][sides[s].first[row] : sides[s].first[row + 1]] for s in (0, 1))
                first = sides[0].first[row]
                for start, end, equal in similar_runs(aligned(here, there)):
                    if equal >= 2 * SEED_WORDS:
                        offset = starts[low + row] - sides[0].text_starts[row]
                        span = (sides[0].starts[first + start] + offset, sides[0].ends[first + end] + offset)
                        runs.setdefault(doc_id, []).append((int(span[0]), int(span[1]), end - start + 1.0, float(equal), [source]))
        yield _runs_as_arrow(runs)


def shared_passages(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller ``doc_id`` has too.

    Returns ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text), ``words``,
    ``similarity`` (share of words found in the same order elsewhere) and ``source_ids``.
    A passage may be put together from neighbouring pieces with several sources.

    Every occurrence of a seed is matched with the smallest ``doc_id`` that has its few words
    and with the smallest that has the long run of words from there on.  So the work grows
    with the number of occurrences however many documents share a passage, and documents that
    only have the same common phrases do not hide the one that has the passage.  If that
    document repeats the seed, the first occurrence is matched with its first, the second with
    its second and so on, over again after its last: copies of a text that repeats itself give
    one long chain instead of one for each occurrence.
    Null and empty texts have no passages, and rows with a null ``doc_id`` are left out.
    Rows that share a ``doc_id`` are not compared with each other.
    """
    work = WorkTables(texts.sparkSession, "passages")
    plain = texts.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    seeds = work.keep(plain.mapInArrow(_seed_batches, "doc_id bigint, seed bigint, word int, place bigint, size int, nth int"), "seeds")
    # Most seeds occur in one document only, so the places are fetched for the others alone.
    sources = seeds.groupBy("seed").agg(F.expr("min(struct(doc_id, -nth as nth)) as source"), F.max("doc_id").alias("last"))
    sources = sources.filter("source.doc_id < last").selectExpr("seed", "source.doc_id as source", "1 - source.nth as times")
    hits = work.keep(seeds.join(sources, "seed").withColumn("nth", F.expr("nth % times")).drop("times"), "hits")
    origins = hits.filter("doc_id = source").dropDuplicates(["seed", "nth"])
    origins = origins.selectExpr("seed", "nth", "word as source_word", "place as source_place", "size as source_size")
    matches = hits.filter("doc_id > source").join(origins, ["seed", "nth"])
    per_text = matches.groupBy("doc_id").agg(F.collect_list(F.struct("source", "word", "source_word", "place", "source_place", "size", "source_size")).alias("matches"))
    spans = work.keep(
        per_text.mapInArrow(_chain_batches, "doc_id bigint, source_id bigint, here bigint, here_end bigint, there bigint, there_end bigint"), "chains"
    )
    cut = lambda side: F.expr(f"substring(cast(text as binary), cast({side} + 1 as int), cast({side}_end - {side} as int))")
    # Both joins take the texts under the same names, so Spark shuffles them once and reads that twice.
    turned = spans.withColumnsRenamed({"doc_id": "here_id", "source_id": "doc_id"})
    there = turned.join(plain, "doc_id").withColumn("there_text", cut("there")).drop("text")
    both = there.withColumnsRenamed({"doc_id": "source_id", "here_id": "doc_id"}).join(plain, "doc_id").select(
        "doc_id", "source_id", F.col("here").alias("from_byte"), cut("here").alias("here_text"), "there_text"
    )
    runs = both.mapInArrow(_align_batches, f"doc_id bigint, runs {RUNS}")
    runs = runs.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column(0).to_pylist(), batch.column(1))
            yield _runs_as_arrow({key: [tuple(run.values()) for run in runs.as_py()] for key, runs in found})

    passages = runs.mapInArrow(unite, f"doc_id bigint, runs {RUNS}").select("doc_id", F.explode("runs").alias("run")).select("doc_id", "run.*")
    return passages.select(
        "doc_id", "start", "end", F.round("words").cast("bigint").alias("words"), F.least(F.lit(1.0), F.col("equal_words") / F.col("words")).alias("similarity"), "source_ids"
    ).filter(F.col("words") >= min_words)


def drop_shared_passages(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """The texts without the passages that an earlier document has; every row stays.

    A column ``n_chars`` is brought up to date.
    """
    found = shared_passages(texts, text, doc_id, min_words)
    spans = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    spans = WorkTables(texts.sparkSession, "shared-passages").keep(spans, "spans")
    bounds = "concat(array(0L), _spans.end)", f"concat(_spans.start, array(cast(octet_length(`{text}`) as bigint)))"
    piece = f"substring(cast(`{text}` as binary), cast(a + 1 as int), cast(greatest(b - a, 0) as int))"
    rest = F.expr(f"cast(array_join(zip_with({bounds[0]}, {bounds[1]}, (a, b) -> cast({piece} as string)), '') as string)")
    joined = texts.join(spans, F.col(doc_id) == F.col("_doc"), "left").withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(rest))
    if "n_chars" in texts.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length(text).cast("bigint")))
    return joined.select(texts.columns)


def shared_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier document."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
