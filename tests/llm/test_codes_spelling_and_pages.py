"""Vector codes, spelling variants and page text against plain versions, on input made up for the tests."""

import random

import pytest

from tabprep.llm import main_text, spelling, vector_codes


def plain_codes(vectors, size, rounds, parts=4):
    """Lloyd's rounds with a full scan of every codebook, in Python integers."""
    cut = [[v[p * len(v) // parts : (p + 1) * len(v) // parts] for p in range(parts)] for v in vectors]
    books = [[cut[i][p] for i in range(min(size, len(cut)))] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for row in cut:
                groups.setdefault(nearest(row[p], book)[1], []).append(row[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    return [[nearest(row[p], books[p]) for p in range(parts)] for row in cut], books


@pytest.mark.parametrize("spread", [2, 400, 10**9])
def test_codes_match_full_scans(spark, spread):
    rng = random.Random(spread)
    # Few distinct values make many ties; repeated rows and ids are allowed.
    rows = [(i // 2 if i < 6 else i, [rng.randint(-spread, spread) / 4 for _ in range(8)], rng.choice([1, 2, None]), "x") for i in range(150)]
    rows += [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [], 1, "x"), (904, [float("inf")] * 8, 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, entries string").repartition(5)
    codes, books = vector_codes.train_codes(df, size=16, scale=4)
    kept = sorted((i, [int(x * 4) for x in v]) for i, v, _, _ in rows[:150])
    want, entries = plain_codes([v for _, v in kept], 16, 4)
    assert books.entries.tolist() == entries
    found = sorted((r["vec_id"], r["vector"], r["entries"], r["distances"]) for r in codes.collect())
    assert found == [(i, v, [n for _, n in w], [d for d, _ in w]) for (i, v), w in zip(kept, want)]


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.train_codes(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.digest() == vector_codes.hashlib.sha256(b"").hexdigest()
    with pytest.raises(ValueError, match="components"):
        vector_codes.train_codes(spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], schema))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_every_pair_one_edit_apart_is_found(spark):
    rng = random.Random(4)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "ßéßéßé", "ßéßéßéÉ"}
    while len(words) < 700:
        word = [rng.choice("abcé") for _ in range(rng.randint(6, 9))]
        words.add("".join(word))
        word[rng.randrange(len(word))] = rng.choice(["x", "", "ab"])
        if len("".join(word)) >= 6:
            words.add("".join(word))
    counts = {w: rng.choice([5, 6, 30, 31, 200, 5000]) for w in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = {r["word"]: r for r in spelling.group_variants(df).collect()}
    assert rows.keys() == counts.keys()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    for w, row in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        form = forms[w]
        assert (row["n_near"], row["form"], row["root"], row["form_n"]) == (len(near[w]), form, root, form and counts[form]), w
    assert spelling.group_variants(df.limit(0)).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Naïve naïve NAÏVE Éclair9éclair ×÷×÷×÷ abcde"] + ["Letters-LETTERS letters_x"] * 3
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    assert dict(spelling.word_counts(df, min_length=6, min_count=1).collect()) == {"letters": 9, "Éclair": 1, "éclair": 1, "×÷×÷×÷": 1}
    assert dict(spelling.word_counts(df, min_length=5, min_count=2).collect()) == {"letters": 9, "naïve": 2}


PARAGRAPHS = ["The first paragraph is long enough to be text.", "The second one &amp; its <b>bold</b> words\n go on.", "A third, <a href='/x'>with a link</a> in it."]
TEXT = "Title\nThe first paragraph is long enough to be text.\nThe second one & its bold words go on.\nA third, with a link in it."
BODY = "<h1>Title</h1>" + "".join(f"<p>{p}" for p in PARAGRAPHS)
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a>" for i in range(9)) + "</ul>"


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<head><title>No</title><script>if (a < b) '</p>'</script></head><nav>{MENU}</nav><article>{BODY}</article><footer>No</footer>", TEXT),
        # No element says what it is: only densities tell the menu from the text.
        (f"<div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div></div>", TEXT),
        (f"<div><div>{MENU}</div><div><div>{BODY}</div><div><p>A fourth one in a block of its own, as long.</div></div></div>", TEXT + "\nA fourth one in a block of its own, as long."),
        (f"<main>{BODY}<div class='post-comments'><p>{'A long comment. ' * 50}</div><form><p>Name</form></main><div id=cookie-notice>{'We use. ' * 90}</div>", TEXT),
        (f"<article>Short.</article><div class=text><p>{'A long notice. ' * 50}</p></div>", "Short."),
        ("<p>a&nbsp;b<br>c &amp;lt; 1 < 2<table><tr><td>x<td>y<tr><td>z</table>", "a b c &lt; 1 < 2\nx y\nz"),
        (None, ""), ("", ""), ("<p class='x", ""), ("<!-- <p>no</p>", ""), ("plain", "plain"), ("</p></div>x</b>", "x"),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_deep_and_long_pages():
    assert main_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text.main_text("<a '" * 20_000) == ""
    assert len(main_text.main_text("<p>word " * 50_000).split("\n")) == 50_000


def test_extraction_keeps_every_row_and_column(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, "<p>x", None), (1, "<p>x", None)], "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text", "main_text"]
    assert sorted(r["main_text"] for r in found.collect()) == ["", "x", "x"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
