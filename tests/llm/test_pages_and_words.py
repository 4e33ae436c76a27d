"""Main texts, spelling variants and fill-in-the-middle texts, on pages and texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cartlake.llm import fill_in_middle, main_text, spelling
from cartlake.llm.page_tree import parse_page
from cartlake.llm.workspace import Workspace

PAGES = "page_id long, url string, html string, site string, text string, id int"
DOCS = "doc_id long, text string, word string, n int, id int"
LAYOUTS = {
    "named.example": "<html><head><title>T</title><script>var a='</p>'</script></head><body class='with-sidebar'><nav>Menu {i}</nav>"
                     "<div class=ad>Buy {i}</div><article><header><h1>Title {i}</h1></header>{body}<p>Follow us everywhere</p></article>"
                     "<aside>Also {i}</aside><form>Search <input></form><div id='comments'>Nice {i}</div><footer>&copy; {i}</footer>",
    "plain.example": "<body><div>Start | News | Sport</div><div><h2>Title {i}</h2>{body}</div><div>All rights reserved, see our terms</div></body>",
}


def body(i):
    rng = random.Random(i)
    return [" ".join(rng.choices("rain falls on old & new <roofs>".split(), k=rng.randint(3, 40))) + f" {i}" for _ in range(1 + i % 4)]


def marked(lines):
    return "".join("<p>" + t.replace("&", "&amp;").replace("<", "&lt;").replace(" ", "\n ", 1) for t in lines)


@pytest.fixture(scope="module")
def read(spark):
    def run(rows, **options):
        df = spark.createDataFrame([(i, u, h, "x", "y", 1) for i, (u, h) in enumerate(rows)], PAGES)
        return {r["page_id"]: r["text"] for r in main_text.main_texts(df, Workspace(spark), **options).collect()}
    return run


def test_main_text_of_different_layouts(read):
    rows = [(f"https://{site}/{i}", page.format(i=i, body=marked(body(i)))) for site, page in LAYOUTS.items() for i in range(20)]
    rows.append(rows[3])  # a copy
    got = read(rows)
    for at in range(len(rows)):
        i = at % 20 if at < 40 else 3
        assert got[at] == "\n".join([f"Title {i}", *body(i)])


def test_odd_pages(read):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after"
    rows = [("http://one.example/", None), ("http://one.example/", ""), (None, "<p>no host</p>"), ("no url", "just &amp text &lt"),
            ("http://deep.example", deep), ("http://long.example", "<p>" + "word " * 300_000), ("http://cut.example", "<p>cut<br>off</p><foot"),
            ("http://head.example", "<head><title>x</title><p>open head")]
    got = read(rows)
    assert [got[0], got[1], got[2], got[3]] == ["", "", "no host", "just & text <"]
    assert got[4] == "deep\nafter" and len(got[5]) == 1_499_999
    assert got[6] == "cut off" and got[7] == "open head"
    assert read([]) == {}


def test_few_pages_lose_no_text(read):
    """A text that two pages share isn't taken for the template yet."""
    page = "<article><h1>{}</h1><p>the same words in both</p></article>"
    assert set(read([("http://a.example/", page.format(t)) for t in "xy"]).values()) == {"x\nthe same words in both", "y\nthe same words in both"}


def test_implied_end_tags():
    tree = parse_page("<ul><li>a<li>b<ul><li>c</ul></ul><p>d<div>e</div>")
    assert [i.tag for i in tree.items] == ["ul", "p", "div"]
    assert [i.blocks() for i in tree.items[0].items] == [["a"], ["b"]]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


@pytest.mark.parametrize("group_words", [3, 10_000])
def test_spelling_variants(spark, group_words):
    rng = random.Random(7)
    words = {"".join(rng.choices("abÉé", k=rng.randint(4, 8))) for _ in range(150)} | {"aaaaa", "aaaaaa", "bbbbbaaaa"}
    texts = [" ".join([w] * rng.choice([1, 2, 5, 60, 700])) for w in sorted(words)] + [None, "", "12 !?", "Aaaaa-AAAAA", "wwwwww " * 3, "wwwwwv " * 60, "wwwwvv " * 700]
    docs = spark.createDataFrame([(i, t, "w", 1, 1) for i, t in enumerate(texts)], DOCS)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, Workspace(spark), least_length=5, group_words=group_words).collect()}

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}
    assert root("wwwwww") == "wwwwvv"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS), Workspace(spark)).count() == 0


def test_fill_in_middle(spark):
    rng = random.Random(2)
    texts = [None, "", "a", " ", "has <S> inside", "naïve Ünï 中文!", "x" * 200_000, "".join(rng.choices("ab é中\n", k=150_000))]
    texts += ["".join(rng.choices(["word", " ", "é", "<", "P>", "9"], k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "w", 1, 1) for i, t in enumerate(texts)] + [(None, "no id", "w", 1, 1)], DOCS)
    arranged = fill_in_middle.rearranged_texts(fill_in_middle.framed_texts(docs))
    digests = {r["doc_id"]: r for r in fill_in_middle.text_digests(arranged).collect()}
    forms = Counter()
    for row in arranged.where("doc_id is not null").collect():
        text = texts[row["doc_id"]] or ""
        output = b"".join(fill_in_middle.read_frames(row["output"])).decode()
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(h[i] % (len(units) + 1) for i in (0, 1))
        prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        expected = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert (output, row["n"]) == (expected[row["form"]], len(units))
        if row["form"] == "plain":
            assert row["prefix_chars"] is None and row["middle_chars"] is None
        else:
            assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle)) and not re.search("<[PSM]>", text)
        assert digests[row["doc_id"]]["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert digests[row["doc_id"]]["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        forms[row["form"]] += 1
    assert len(digests) == len(texts) + 1 and min(forms.values()) > 20
    assert fill_in_middle.text_digests(arranged.limit(0)).count() == 0
