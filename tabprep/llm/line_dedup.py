"""Repeated and nearly repeated lines by a segment-partition edit join.

Of two lines within k edits, cut the shorter into k + 1 segments: one of them occurs
unchanged in the other, shifted by k places at most.  Lines are indexed by their segments
and probed, for each length that a partner may have, with the substrings that could match.
Candidates are verified with a bit-parallel edit distance on the band of 2k + 1 diagonals.
The same search runs over characters and over words, where a changed word is one edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.tables import WorkTables

POWERS = ",".join(str(1 << i) for i in range(20, -1, -1))


def _pieces(edits: int, delta: str = "delta", placed: bool = True) -> str:
    """SQL for the substrings of ``rest`` to probe with for a partner that is ``delta``
    characters shorter, as structs of key, place, size and ``indexed``.

    For partners of equal length, the unshifted substrings are the segments of ``rest``
    itself.  They are marked as ``indexed`` and serve as index entries and as probes.
    Without ``placed`` the structs have only ``key`` and ``indexed``.
    """
    parts, which = edits + 1, delta

    def pieces(delta: int, places: list[tuple[int, int]]) -> str:
        size = f"(chars - {delta})" if delta else "chars"
        made = []
        for i, shift in places:
            length = f"(({size} + {i}) div {parts})"
            start = "(" + " + ".join([str(shift), *(f"(({size} + {j}) div {parts})" for j in range(i))]) + ")"
            part = f"substring(rest, {start} + 1, {length})"
            indexed = str(delta == 0 and shift == 0).lower()
            place = f"{start} as at, {length} as size, " if placed else ""
            made.append(f"struct(xxhash64(scope, {size}, {i}, {part}) as key, {place}{indexed} as indexed)")
        return f"array({', '.join(made)})"

    cases = []
    for delta in range(parts):
        shifts = {i: range(max(-i, delta - (edits - i)), min(i, delta + edits - i) + 1) for i in range(parts)}
        cases.append(f"when {delta} then {pieces(delta, [(i, shift) for i in shifts for shift in shifts[i]])}")
    return f"case {which} {' '.join(cases)} end"


def banded_distance(a: str, b: str, edits: int) -> Column:
    """Whether the strings in columns ``a`` and ``b`` are within ``edits`` edits.

    What both begin and end with is cut off first, by halving steps.  For the rest, the
    differences between vertical neighbours in a band of the distance table are held as
    bits, and a column of the table is a handful of integer operations.
    """
    k, band = edits, (1 << (2 * edits + 1)) - 1
    cut = lambda side, rest: (
        f"(s, n) -> if(char_length(s.p) >= n and char_length(s.t) >= n and {side}(s.p, n) = {side}(s.t, n), "
        f"named_struct('p', {rest.format('s.p')}, 't', {rest.format('s.t')}), s)"
    )
    ordered = f"if(char_length({a}) <= char_length({b}), named_struct('p', {a}, 't', {b}), named_struct('p', {b}, 't', {a}))"
    headless = f"aggregate(array({POWERS}), {ordered}, {cut('left', 'substring({}, n + 1)')})"
    core = f"aggregate(array({POWERS}), {headless}, {cut('right', 'left({0}, char_length({0}) - n)')})"
    let = lambda name, value, body: f"get(transform(array({value}), {name} -> {body}), 0)"
    same = " + ".join(f"if(get(p, j - {k} + {bit} - 1) <=> get(t, j - 1), {1 << bit}, 0)" for bit in range(2 * k + 1))
    diagonal = f"s.d + if((d0 & {1 << (2 * k)}) = 0, 1, 0)"
    along = f"s.d + (shiftright(hp, size(p) - j + {k}) & 1) - (shiftright(s.vp & d0, size(p) - j + {k}) & 1)"
    column = f"""named_struct(
        'vp', ((s.vp & d0) | ~(shiftright(d0, 1) | hp)) & {band}, 'vn', shiftright(d0, 1) & hp & {band},
        'd', if(j <= size(p) - {k}, {diagonal}, {along}))"""
    column = let("hp", f"(s.vn | ~(d0 | s.vp)) & {band}", column)
    column = let("d0", f"((((x & s.vp) + s.vp) ^ s.vp) | x | s.vn) & {band}", column)
    column = let("x", same, column)
    start = f"named_struct('vp', {band & ~((1 << k) - 1)}, 'vn', 0, 'd', least({k}, size(p)))"
    # The distance falls by 2k at most on the last columns, so a pair beyond 3k needs no more.
    column = f"if(s.d > {3 * k}, s, {column})"
    table = f"aggregate(sequence(1, size(t)), {start}, (s, j) -> {column}, s -> s.d)"
    letters = lambda side: f"if(c.{side} = '', cast(array() as array<string>), split(c.{side}, ''))"
    distance = let("p", letters("p"), let("t", letters("t"), f"if(size(t) = 0, 0, {table})"))
    return F.expr(let("c", core, f"char_length(c.t) - char_length(c.p) <= {k} and {distance} <= {k}"))


def words_as_characters(line: str) -> str:
    """SQL for a string with one character for each word of ``line``, picked by the word's hash.

    About one in a million pairs of different words shares its character.
    """
    code = "lpad(hex(65536 + pmod(xxhash64(word), 1048576)), 8, '0')"
    words = f"filter(split({line}, '[ \\\\t\\\\x0B\\\\f\\\\r]+'), word -> word != '')"
    return f"decode(unhex(array_join(transform({words}, word -> {code}), '')), 'UTF-32')"


def words_in(line: str) -> Column:
    """The words of the string column ``line``."""
    return F.array_remove(F.split(line, r"[ \t\x0B\f\r]+"), "")


def _half_keys(min_words: int) -> str:
    """SQL for the hashes of both halves of ``words``, at their own number and for a line one
    word shorter.  Lines that are one word apart have one of these in common."""
    keys = []
    for size, indexed in (("size(words)", "true"), ("(size(words) - 1)", "false")):
        rest = f"({size} - {size} div 2)"
        for half, words in enumerate((f"slice(words, 1, {size} div 2)", f"slice(words, 1 + size(words) - {rest}, {rest})")):
            keys.append(f"struct(xxhash64({size}, {half}, {words}) as key, {indexed} as indexed)")
    return f"if(size(words) >= {min_words}, array({', '.join(keys)}), array())"


def _having(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` whose hash in ``column`` is among ``values``, which has each once.

    A table of bits, never larger than a million rows, goes to every executor and leaves out
    most other rows before the join, so that few rows are shuffled.
    """
    word, bit = f"{column} & 1048575", f"shiftleft(1L, cast(shiftright({column}, 20) & 63 as int))"
    bits = values.selectExpr(f"{word} as _word", f"{bit} as _bit").groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    likely = rows.join(F.broadcast(bits), F.expr(word) == F.col("_word")).filter(f"(_bits & {bit}) != 0").drop("_word", "_bits")
    # Not a semi join: Spark would move that before the other one.
    return likely.join(values, column)


def _lines_sharing_segments(keyed: DataFrame, long: DataFrame, work: WorkTables) -> DataFrame:
    """Each line of ``long`` (``id``, ``line``) once that shares one of its ``keys`` in
    ``keyed`` with another line; no other lines can be similar."""
    found = keyed.selectExpr("id", "inline(keys)")
    shared = found.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("indexed").alias("indexed"))
    shared = work.keep(shared.filter("low < high and indexed").select("key"), "shared")
    ids = work.keep(_having(found.select("id", "key"), "key", shared).select("id").distinct(), "sharing")
    return work.keep(_having(long, "id", ids).dropDuplicates(["id"]), "long")


def _word_gaps(lines: DataFrame) -> DataFrame:
    """Keys of each line (``id``, ``line``): of its words but for the one in each place (kind 0),
    of its words with one left out and the others moved up (1), and of all its words (2).

    A key is the exclusive or of the hashes of words with their places, so running totals
    give all keys of a line in one pass over its words.
    """
    # Of equal words in a row, any one left out gives the same line.
    hashes = "struct(xxhash64(word, i) as here, xxhash64(word, i - 1) as moved, word <=> get(words, i - 1) as again)"
    words = lines.select("id", words_in("line").alias("words")).selectExpr("id", f"posexplode(transform(words, (word, i) -> {hashes})) as (at, word)")
    sums = words.selectExpr(
        "id", "at", "word.*", "bit_xor(word.here) over (partition by id) as whole", "bit_xor(word.moved) over (partition by id) as shifted",
        "bit_xor(word.here ^ word.moved) over (partition by id order by at rows unbounded preceding) as so_far",
    )
    keys = "struct(xxhash64(whole ^ here, at) as key, 0 as kind)", "if(again, null, struct(so_far ^ here ^ shifted as key, 1 as kind))", "if(at = 0, struct(whole as key, 2 as kind), null)"
    return sums.selectExpr("id", f"inline(array({', '.join(keys)}))").filter("key is not null")


def count_lines_a_word_apart(lines: DataFrame, work: WorkTables) -> DataFrame:
    """``links`` of each line (``id``, ``line``): the number of others with the same words but
    for one that is changed, added or missing.

    The lines are counted by what they have in common, not in pairs, so a large group of
    similar lines costs no more than its words.
    """
    keys = work.keep(_word_gaps(lines), "gaps")
    counts = keys.groupBy("key").agg(F.count("id").alias("n"), F.count_if(F.col("kind") == 2).alias("whole")).filter("n > 1")
    # Lines with the very same words meet in every place, and count once.
    per_line = keys.join(counts, "key").groupBy("id").agg(
        F.expr("sum(case kind when 0 then n when 1 then whole else n - 1 end) as n"),
        F.expr("count_if(kind = 0) as places"), F.expr("max(if(kind = 2, whole, 1)) as same"),
    )
    return per_line.selectExpr("id", "n - places * same as links")


def _a_word_apart(a: str, b: str) -> str:
    """SQL for whether the arrays ``a`` and ``b`` differ by one word at most."""
    differ = f"cast(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false) as int)"
    tail = lambda one, other: f"slice({one}, {differ} + if(size({one}) >= size({other}), 1, 0), size({one}) + 1)"
    return f"({differ} = 0 or {tail(a, b)} = {tail(b, a)})"


def _one_place_apart(hits: DataFrame, rests: DataFrame, work: WorkTables, stars: bool) -> DataFrame:
    """Groups (``key``) of lines that share a segment and differ by one edit in the rest, with
    ``id``, ``delta`` and ``indexed`` as in ``hits``.

    Each rest of n characters is cut into blocks of about the root of n.  Lines one edit apart
    agree outside one block, and in it once a character is left out, each in turn.  With
    ``stars`` only the smallest id of a group is ``indexed``.
    """
    rests = hits.join(rests, "row").selectExpr(
        "key", "id", "delta", "indexed", "concat(left(rest, at), substring(rest, at + size + 1)) as rest", "left", "cast(ceil(sqrt(greatest(left, 1))) as int) as step"
    )
    blocks = rests.selectExpr("*", "explode(sequence(0, greatest(left - 1, 0) div step)) as block").selectExpr(
        "id", "delta", "indexed", "substring(rest, block * step + 1, step + delta) as inner",
        "xxhash64(key, block, left(rest, block * step), substring(rest, (block + 1) * step + delta + 1)) as outer",
    )
    blocks = work.keep(blocks, "blocks")
    outer = blocks.groupBy("outer").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("indexed").alias("any"))
    blocks = blocks.join(outer.filter("low < high and any").select("outer"), "outer")
    # Place 0 leaves nothing out: so a line meets those that are one character longer.
    gaps = blocks.selectExpr("*", "explode(sequence(0, char_length(inner))) as at").filter("indexed or at > 0")
    gaps = gaps.selectExpr("xxhash64(outer, if(indexed, at, 0), concat(left(inner, at - 1), substring(inner, at + 1))) as key", "id", "delta", "indexed")
    gaps = work.keep(gaps, "places")
    shared = gaps.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.expr("min(if(indexed, id, null)) as first"))
    found = gaps.join(shared.filter("low < high and first is not null"), "key")
    return found.selectExpr("key", "id", "delta", "id = first as indexed" if stars else "indexed")


def similar_lines(lines: DataFrame, edits: int, work: WorkTables, bucket: int = 16, stars: bool = False) -> DataFrame:
    """Pairs (u, v) of ids of different lines (``id``, ``line``) within ``edits`` edits.

    Each id stands in one row.  A segment shared by more than ``bucket`` lines is not paired
    up.  For one edit, these lines are compared by what is left of them when one place is left
    out, which takes the same few steps for lines of any length.  For more edits, what is left
    of them without the segment must itself be within ``edits`` edits, so the same split is
    applied to it, until few lines share all those segments or no more than ``edits``
    characters are left.  The last groups are as large as the alphabet.  Where that has no
    bound, ``stars`` (for one edit) links their lines through one of them instead of in pairs.
    """
    pieces, probes = _pieces(edits), ", ".join(map(str, range(edits + 1)))
    rows = lines.selectExpr("id", "id as row", "line as rest", "char_length(line) as chars", "0L as scope", f"explode(array({probes})) as delta")
    rests, pairs = lines.selectExpr("id as row", "line as rest"), None
    crowd = f"n > {bucket}" if edits == 1 else f"n > {bucket} and left > {edits}"
    while True:
        found = rows.selectExpr("id", "row", "delta", "chars - delta as length", f"explode({pieces}) as piece")
        found = found.selectExpr("id", "row", "delta", "length - piece.size as left", "piece.*")
        shared = found.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count_if("indexed").alias("n"))
        hits = work.keep(found.join(shared.filter("low < high and n > 0").select("key", "n"), "key"), "hits")
        crowded, groups = hits.filter(crowd), hits.filter(f"not ({crowd})").select("key", "id", "delta", "indexed")
        if edits == 1:
            groups = groups.union(_one_place_apart(crowded, rests, work, stars))
        index = groups.filter("indexed").select("key", F.col("id").alias("u"))
        probe = groups.select("key", F.col("id").alias("v"), "delta")
        new = work.keep(index.join(probe, "key").filter("u < v or (delta > 0 and u != v)").select("u", "v").distinct(), "pairs")
        pairs = new if pairs is None else pairs.union(new).distinct()
        if edits == 1 or crowded.isEmpty():
            break
        rest = "concat(left(rest, at), substring(rest, at + size + 1)) as rest"
        rows = crowded.join(rests, "row").selectExpr("id", "monotonically_increasing_id() as row", rest, "key as scope", "delta")
        rows = work.keep(rows.withColumn("chars", F.char_length("rest")), "rests")
        rests = rows.select("row", "rest")
    sides = pairs.join(lines.select("id", "line").toDF("u", "a"), "u").join(lines.select("id", "line").toDF("v", "b"), "v")
    return sides.filter(banded_distance("a", "b", edits)).select("u", "v")


def line_classes(
    texts: DataFrame, text: str = "text", doc_id: str = "doc_id", edits: int = 1, min_chars: int = 20, min_words: int = 5
) -> DataFrame:
    """Lines that have an equal or similar one, as ``repeated_lines`` describes them, with
    ``repeats``: false for the first line of each class."""
    work = WorkTables(texts.sparkSession, "lines")
    split = texts.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "content"))
    filled = split.filter(F.col("content").rlike(r"[^ \t\n\x0B\f\r]")).withColumn("id", F.xxhash64("content"))
    long = F.char_length("content") >= min_chars
    pieces = [_pieces(edits, str(delta), placed=False) for delta in range(edits + 1)]
    keyed = filled.select("*", F.col("content").alias("rest"), F.char_length("content").alias("chars"), F.lit(0).cast("bigint").alias("scope"), words_in("content").alias("words"))
    keyed = keyed.withColumn("keys", F.when(long, F.expr(f"concat({', '.join(pieces)}, {_half_keys(min_words)})")))
    keyed = work.keep(keyed.select("doc_id", "text_hash", "line", "id", "keys"), "places")
    lines = _lines_sharing_segments(keyed, filled.filter(long).select("id", F.col("content").alias("line")), work)
    by_letter = work.keep(similar_lines(lines, edits, work), "by-letter")
    worded = lines.filter(F.size(words_in("line")) >= min_words)
    by_word = work.keep(similar_lines(work.keep(worded.selectExpr("id", f"{words_as_characters('line')} as line"), "worded"), 1, work, stars=True), "by-word")
    # Lines are linked by a word through one of them.  How many are linked is counted in full.
    linked = worded.join(by_word.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "id", "left_semi")
    words = lines.select("id", words_in("line").alias("words"))
    sides = by_letter.join(words.toDF("u", "a"), "u").join(words.toDF("v", "b"), "v")
    only = sides.filter(f"size(a) < {min_words} or size(b) < {min_words} or not {_a_word_apart('a', 'b')}")
    degrees = count_lines_a_word_apart(linked, work).union(only.select(F.explode(F.array("u", "v")), F.lit(1).cast("bigint")))
    degrees = degrees.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(by_letter.union(by_word), work).toDF("id", "class_id").join(degrees, "id")
    places = keyed.drop("keys").join(classes, "id", "left")
    places = work.keep(places.withColumn("class_id", F.coalesce("class_id", "id")).fillna(0, ["links"]), "classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "line")
    first = places.groupBy("class_id").agg(F.min(order).alias("first"), F.count("id").alias("n")).filter("n > 1").drop("n")
    return places.join(first, "class_id").select("doc_id", "text_hash", "line", "class_id", "links", (order != F.col("first")).alias("repeats")).distinct()


def repeated_lines(
    texts: DataFrame, text: str = "text", doc_id: str = "doc_id", edits: int = 1, min_chars: int = 20, min_words: int = 5
) -> DataFrame:
    """Lines that repeat an earlier line, exactly or nearly.

    Two lines of at least ``min_chars`` characters are linked if they are within ``edits``
    edits, or if both have at least ``min_words`` words and differ by one word that is changed,
    added or left out.  Lines that are linked, directly or over others, form a class, and so do
    equal lines of any length.  The first line of a class by ``doc_id`` and position stays.
    For every other one the result has ``doc_id``, ``text_hash``, ``line`` (from 0),
    ``class_id`` and ``links``, the number of different lines that it is linked with.

    Blank lines separate paragraphs and never count as repeats.  Null and empty texts and empty
    tables have no repeats.  Rows with equal ``doc_id`` and text are treated as one document.
    Lines are told apart by 64-bit hashes.
    """
    return line_classes(texts, text, doc_id, edits, min_chars, min_words).filter("repeats").drop("repeats")


def drop_repeated_lines(
    texts: DataFrame, text: str = "text", doc_id: str = "doc_id", edits: int = 1, min_chars: int = 20, min_words: int = 5
) -> DataFrame:
    """The texts without the lines that ``repeated_lines`` finds; every row stays.

    A text whose lines all repeat earlier ones becomes empty.  A column ``n_chars`` is
    brought up to date.
    """
    found = repeated_lines(texts, text, doc_id, edits, min_chars, min_words)
    gone = found.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
    gone = WorkTables(texts.sparkSession, "repeated-lines").keep(gone, "gone").alias("gone")
    own = lambda column: F.col(f"own.`{column}`")
    same = own(doc_id).eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64(own(text)) == F.col("gone.text_hash"))
    kept = F.array_join(F.filter(F.split(own(text), "\n"), lambda line, i: ~F.array_contains("gone.lines", i)), "\n")
    columns = {column: own(column) for column in texts.columns}
    columns[text] = F.when(F.col("gone.lines").isNull(), own(text)).otherwise(kept)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("gone.lines").isNull(), own("n_chars")).otherwise(F.char_length(kept).cast("bigint"))
    joined = texts.alias("own").join(gone, same, "left")
    return joined.select(*(value.alias(column) for column, value in columns.items()))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the lines that repeat earlier ones, with their numbers and classes,
    and with how many different lines its lines are linked, first ones of a class included."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    repeat = F.when(F.col("repeats"), F.struct("line", "class_id", "links"))
    found = line_classes(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list(repeat)).alias("repeats"), F.sum("links").alias("links"))
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return lines.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeated"), F.coalesce("links", F.lit(0)).alias("links"),
        F.when(F.size("repeats") > 0, F.col("repeats")).alias("repeats"),
    )
