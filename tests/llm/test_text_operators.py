"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tabprep.llm import exact_dedup, line_dedup, quality_rules, sharding, simhash, substring_dedup
from tabprep.llm.tables import WorkTables

ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "a  b"), (5, "a b"), (5, "a b"), (None, "a\nb"), (6, "x" * 50_000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, 7, "row") for i, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, name int, measures string")


def test_repetition_counts_match_word_windows():
    rng = random.Random(1)
    texts = [None, "", " \n"] + [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 50))) for _ in range(200)]
    words = quality_rules.words_of(pa.array(texts))
    longest = quality_rules.repeat_lengths(words)
    covered = quality_rules.covered_words(np.where(longest >= 5, longest, 0), 5)
    for row, text in enumerate(texts):
        tokens = (text or "").split()
        windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        seen = Counter(windows)
        want = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
        assert set(np.flatnonzero(covered[words.first[row] : words.first[row + 1]])) == want


def test_repetition_rules_on_odd_rows(odd):
    rows = quality_rules.judge_repetition(odd).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r["kept"] for r in rows)
    assert quality_rules.keep_clean(odd).columns == odd.columns
    assert quality_rules.keep_clean(odd.limit(0)).count() == 0


def test_every_count_and_both_verdicts_match_plain_python(spark):
    rng = random.Random(5)
    own = [f"w{i}" for i in range(1200)]
    texts = {"clean": " ".join(own[:40]), "100 repeated": " ".join(own + own[:100]), "101 repeated": " ".join(own + own[:101])}
    for i in range(60):
        texts[f"made up {i}"] = "".join(rng.choice(["é#", "<b>", "c|", "$d", *own[:30]]) + rng.choice(" \t\n\n") for _ in range(rng.randint(0, 60)))
    got = quality_rules.judge_repetition(spark.createDataFrame(list(texts.items()), "name string, text string"))
    rows = {r.name: r for r in got.select("name", "measures.*", "base_failed", "kept").collect()}
    for name, text in texts.items():
        words, row = text.split(), rows[name]
        lines = [line for line in text.split("\n") if line.split()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)})
        counts = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert row.kept == (not row.base_failed and name != "101 repeated")
    assert rows["clean"].kept and rows["100 repeated"].kept and not rows["101 repeated"].base_failed


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_join_finds_every_pair(spark, edits):
    rng = random.Random(edits)
    lines = set()
    for _ in range(8):
        base = "".join(rng.choice("abé") for _ in range(22))
        for _ in range(25):
            line = list(base)
            for _ in range(rng.randint(0, 2)):
                i = rng.randrange(len(line))
                line[i : i + 1] = rng.choice([["x"], [], [line[i], "z"]])
            lines.add("".join(line))
    table = spark.createDataFrame(list(enumerate(sorted(lines))), "id long, line string")
    found = line_dedup.similar_lines(table, edits, WorkTables(spark, "test"), bucket=6).collect()
    pairs = table.toDF("i", "a").crossJoin(table.toDF("j", "b")).filter("i < j").filter(F.levenshtein("a", "b") <= edits)
    assert {tuple(sorted(p)) for p in found} == {(r["i"], r["j"]) for r in pairs.collect()}


def test_repeated_lines_leave_one_of_each(spark, odd):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line + "\nfirst"), (2, "own\n" + line), (3, line + "s")], "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert cleaned == {1: line + "\nfirst", 2: "own", 3: ""}
    assert line_dedup.drop_repeated_lines(odd).count() == len(ODD_TEXTS)
    assert line_dedup.repeated_lines(odd.limit(0)).count() == 0


def test_short_lines_repeat_only_when_equal(spark):
    docs = spark.createDataFrame([(1, "Home\n\nfirst"), (2, "Home\n\nHomes"), (3, "own\nHome\n\nHome")], "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert cleaned == {1: "Home\n\nfirst", 2: "\nHomes", 3: "own\n"}


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (np.array([rng.randint(0, 4) for _ in range(rng.randint(0, 14))]) for _ in range(2))
        lengths = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            lengths[i + 1, j + 1] = lengths[i, j] + 1 if a[i] == b[j] else max(lengths[i, j + 1], lengths[i + 1, j])
        pairs = substring_dedup.aligned(a, b)
        assert len(pairs) == lengths[-1, -1] and all(a[i] == b[j] for i, j in pairs)


def test_planted_passages_are_found_and_nothing_else(spark, odd):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, docs = words(80), []
    for i in range(60):
        text = words(rng.randint(20, 200))
        if i % 3 == 0:
            changed = [w if k % 17 or i % 2 else f"é{i}" for k, w in enumerate(passage)]
            text[10:10] = changed
        docs.append((i, " ".join(text)))
    found = substring_dedup.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(1, 60) if i % 3 == 0}
    assert all(r["words"] >= 70 and 0 in r["source_ids"] for r in found)
    assert substring_dedup.drop_shared_passages(odd).count() == len(ODD_TEXTS)


def test_common_phrases_do_not_hide_a_shared_passage(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    passage = words(60)
    phrases = [" ".join(words(30) + passage[i : i + 5] + words(30)) for i in range(56)]
    docs = [*enumerate(phrases), (100, " ".join(words(40) + passage + words(40))), (101, " ".join(words(40) + passage + words(40)))]
    found = substring_dedup.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["words"], r["source_ids"]) for r in found] == [(101, 60, [100])]


def test_passages_of_long_words_are_found_whole(spark):
    rng = random.Random(7)
    words = lambda n: [f"{rng.randint(0, 10**6):0>60}" for _ in range(n)]
    docs = []
    for i in range(0, 40, 2):
        passage = words(51)
        docs += [(i + k, " ".join(words(30) + passage + words(30))) for k in (0, 1)]
    found = substring_dedup.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["words"], r["start"], r["end"]) for r in found) == [(i, 51, 30 * 61, 81 * 61 - 1) for i in range(1, 40, 2)]


def test_copies_of_a_text_that_repeats_itself_share_one_passage(spark, monkeypatch):
    # Made-up text: one sentence over and over.
    text = " ".join(" ".join(f"w{i}" for i in range(30)) for _ in range(60))
    stored, keep = {}, WorkTables.keep
    monkeypatch.setattr(WorkTables, "keep", lambda self, df, name: stored.setdefault(name, keep(self, df, name)))
    found = substring_dedup.shared_passages(spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["start"], r["end"], r["source_ids"]) for r in found) == [(i, 0, len(text), [0]) for i in range(1, 8)]
    assert stored["chains"].count() <= 4 * 7


def test_block_names_tell_texts_apart(spark, odd):
    docs = spark.createDataFrame([(1, "ab" * 30), (2, "ab" * 30), (3, "ab" * 29 + "ac"), (4, "ab")], "doc_id long, text string")
    groups = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.exact_groups(docs, block_bytes=4).collect()}
    assert groups == {1: (1, True), 2: (1, False), 3: (3, True), 4: (4, True)}
    kept = [r["keep_id"] for r in exact_dedup.exact_groups(odd).collect() if r["kept"]]
    assert sorted(kept) == [1, 3, 4, 6]


def test_shards_are_balanced_and_gapless(spark, odd):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id")
    shards = sharding.assign_shards(docs).groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
    assert {r["n"] for r in shards} == {125, 126} and all(r[2:] == (0, r["n"] - 1, r["n"]) for r in shards)
    assert sharding.assign_shards(odd).count() == len(ODD_TEXTS)
    assert sharding.assign_shards(odd.limit(0)).count() == 0


def test_few_rows_move_to_a_new_shard(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    place = lambda n: {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, n, slack=0.25).collect()}
    before, after = place(8), place(9)
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)


def test_fingerprints_and_groups_match_brute_force(spark, odd):
    rng = random.Random(6)
    docs = []
    for i in range(120):
        text = [f"W{rng.randint(0, 900)}" for _ in range(80)] if i % 3 == 0 else docs[-1][1].split()
        text[rng.randrange(80)] = "new"
        docs.append((i, " ".join(text)))
    prints = {}
    for i, text in docs:
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for row in simhash.near_groups(table).collect():
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (prints[row["doc_id"]], group[row["doc_id"]])
    assert simhash.near_groups(odd).count() == len(ODD_TEXTS)


def test_equal_groups_match_reference_sql(spark, sf0001):
    import duckdb

    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
        want = con.execute(exact_dedup.EQUAL_TEXT_GROUPS).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_groups_job(spark, sf0001).collect())) == sorted(want)



def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def classes_of(n, pairs):
    """The smallest member of each member's class."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for u, v in pairs:
            root[u] = root[v] = min(root[u], root[v])
        if root == before:
            break
    return root


def test_lines_one_word_apart_form_the_classes_of_a_full_comparison(spark):
    rng = random.Random(11)
    lines = [f"the parcel number {i} left harbour today" for i in range(30)]  # more than fit a bucket
    lines += [f"the parcel number {i} {i + 1} left harbour today" for i in range(0, 40, 3)]
    lines += [f"row {i}" for i in range(12)] + ["", "the parcel number left harbour today", "the  parcel number left harbour today"]
    for _ in range(60):
        words = [rng.choice("abcd") for _ in range(rng.randint(3, 7))]
        lines.append(" ".join(words))
    lines = sorted(set(lines))
    table = spark.createDataFrame(list(enumerate(lines)), "id bigint, line string").selectExpr("id", f"{line_dedup.words_as_characters('line')} as line")
    assert [len(r.line) for r in table.sort("id").collect()] == [len(line.split()) for line in lines]
    found = [tuple(r) for r in line_dedup.similar_lines(table, 1, WorkTables(spark, "test"), bucket=6, stars=True).collect()]
    near = [(i, j) for i in range(len(lines)) for j in range(i) if word_edits(lines[i].split(), lines[j].split()) <= 1]
    assert {(max(pair), min(pair)) for pair in found} <= set(near)
    assert classes_of(len(lines), found) == classes_of(len(lines), near)


def test_a_line_with_one_changed_word_is_a_repeat(spark):
    # Made-up texts; the extra columns have names that the operator uses itself.
    rows = [(1, "Our shop opens at nine on weekdays\nfirst", 5, "a"), (2, "Our shop opens at half-past-seven on weekdays\nsecond", 6, None), (3, None, 7, "c"), (4, "", 8, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_hash int, lines string")
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect())) == [rows[0], (2, "second", 6, None), rows[2], rows[3]]


def test_crowded_lines_one_edit_apart_form_the_classes_of_brute_force(spark):
    # Made-up lines: three originals, each with many variants that share most segments.
    draw = random.Random(3)
    lines = set()
    for base in ("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJ", "mnbvcxzlkj", "qwertyuiopasd"):
        for _ in range(90):
            letters = list(base)
            for _ in range(draw.choice((1, 1, 2))):
                at = draw.randrange(len(letters))
                letters[at : at + draw.choice((0, 1, 1))] = draw.choice(("", "X", "Y", "Z"))
            lines.add("".join(letters))
    lines = sorted(lines)

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :])

    def classes(pairs: set[tuple[int, int]]) -> list[int]:
        found = list(range(len(lines)))
        for u, v in pairs:
            found = [min(found[u], found[v]) if c in (found[u], found[v]) else c for c in found]
        return found

    expected = {(i, j) for j in range(len(lines)) for i in range(j) if near(lines[i], lines[j])}
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    links = line_dedup.similar_lines(table, 1, WorkTables(spark, "lines"), bucket=2, stars=True).collect()
    links = {tuple(sorted(link)) for link in links}
    assert links <= expected
    assert classes(links) == classes(expected)


def test_links_count_every_similar_line(spark):
    # Made-up lines: many that differ in the same word, which are never paired up.
    draw = random.Random(7)
    lines = {f"the parcel number {'x' * i} left the old harbour today" for i in range(1, 40)}
    lines |= {f"the parcel number {'x' * i} y left the old harbour today" for i in range(1, 12)}
    lines |= {"the parcel number left the old harbour today", "the parcel  number x left the old harbour today", "theparcel number x left the old harbour today"}
    lines |= {" ".join(draw.choice(("lorem", "ipsum")) for _ in range(draw.randint(4, 7))) for _ in range(60)}
    lines = sorted(line for line in lines if len(line) >= 20)

    def near(a, b):
        words = a.split(), b.split()
        return word_edits(a, b) <= 1 or (min(map(len, words)) >= 5 and word_edits(*words) <= 1)

    expected = {i: sum(near(a, b) for b in lines if b != a) for i, a in enumerate(lines)}
    found = line_dedup.line_classes(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()
    assert {i: n for i, n in expected.items() if n} == {r.doc_id: r.links for r in found}


def test_lines_are_joined_without_python_workers(spark, monkeypatch):
    lines = [f"the parcel number {i} left harbour today" for i in range(20)]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id bigint, text string").localCheckpoint()
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert {r.links for r in line_dedup.line_classes(docs).collect()} == {19}


def test_crowded_long_lines_take_as_few_steps_as_short_ones(spark, monkeypatch):
    # Made-up lines that differ in one letter.
    steps, keep = [], WorkTables.keep
    monkeypatch.setattr(WorkTables, "keep", lambda self, df, name: steps.append(name) or keep(self, df, name))
    for size in (30, 3000):
        base = "".join(random.Random(size).choices("abcdefgh ", k=size))
        lines = [base[:-5] + letter + base[-4:] for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] + [base[:-5] + base[-4:]]
        table = spark.createDataFrame(list(enumerate(lines)), "id bigint, line string")
        found = line_dedup.similar_lines(table, 1, WorkTables(spark, "test"))
        assert found.count() == 27 * 26 // 2
        steps.append(size)
    assert steps.index(30) == steps.index(3000) - steps.index(30) - 1 <= 4
