"""Pages, addresses, chats and vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsanalytics.llm import articles, chats, filters, neighbors, urls

LONG = "A sentence of the article that is long enough to be taken for its text, with a few commas, and more. "

# Made-up pages; what stands around the article must go.
PAGES = {
    "marked up": ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
                  "<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy &amp; save now, " + LONG + "</div>"
                  "<article><h1>Head&shy;line</h1><p>" + LONG + "<br>A  &lt;b&gt;\n&eacute;.<p><b>" + LONG + "</article>"
                  "<section id=comments><p>" + LONG + "</section><footer>&copy; 2020</footer>",
                  ["Head\xadline", LONG + "A <b> é.", LONG]),
    "plain boxes": ("<body><div id=menu><a href=1>One</a><a href=2>Two</a></div><div class=content><h2>Title</h2><div>" + LONG
                    + "</div><div>" + LONG + LONG + "</div></div><div class=sidebar>" + LONG + "</div><form>Search <input></form>",
                    ["Title", LONG, LONG + LONG]),
    "one block": ("<p>Short.</p>", ["Short."]),
    "no markup": ("just text", ["just text"]),
    "cut off": ("<article><p>" + LONG + "<p>Then <a hre", [LONG, "Then"]),
    "split over boxes": ("<body><div id=menu><a href=1>One</a></div><div><div><p>" + LONG * 3 + "<p>" + LONG * 3 + "</div><div><p>" + LONG
                         + "</div></div><footer>End</footer>", [LONG * 3, LONG * 3, LONG]),
    "two articles": ("<main><article><h1>A</h1><p>" + LONG * 9 + "</article><article><h1>B</h1><p>" + LONG + "</article></main>",
                     ["A", LONG * 9, "B", LONG]),
    "promotion after the article": ("<body><article><h1>A</h1><p>" + LONG * 2 + "</article><div><p>" + LONG * 3 + "</div>", ["A", LONG * 2]),
    "telling names": ("<article><p>" + LONG + "<div class='notice-of-meeting'>" + LONG + "</div><div class='social-history'>Then.</div>"
                      "<div class='share-buttons'>" + LONG + "</div><div class='ad ad-slot-2'>" + LONG + "</div></article>", [LONG, LONG, "Then."]),
    "menu only": ("<nav>Home</nav>", []),
}


def test_articles_come_without_what_stands_around_them(spark):
    rows = [(k, html) for k, (html, _) in PAGES.items()] + [("null", None), ("empty", "")]
    found = articles.extract_articles(spark.createDataFrame(rows, "page_id string, html string")).collect()
    want = {k: "\n\n".join(b.strip() for b in blocks) for k, (_, blocks) in PAGES.items()} | {"null": "", "empty": ""}
    assert {r.page_id: r.text for r in found} == want
    assert all(r.n_chars == len(r.text) for r in found)


def test_addresses_are_judged_by_rules_then_by_the_list(spark):
    want = {
        "http://a.example.net/en/x": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://EXAMPLE.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.example.com/de/1?q#f": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "https://site.org/fr/a": ("site.org", "/fr/a", "org/fr/", "allow"),
        "https://www.listed.io/a/?utm_source=x&b=2&a=1#top": ("www.listed.io", "/a/", None, "block"),
        "http://listed.io/a?a=1": ("listed.io", "/a", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in want] * 2, "url string, verdict string")
    listed = spark.createDataFrame([("http://listed.io/a?a=1&b=2",), ("http://listed.io/a?a=1&b=2",), (None,)], "url string")
    found = urls.judge_urls(pages, listed).collect()
    assert len(found) == 2 * len(want)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == want


def test_a_full_filter_still_gives_exact_verdicts(spark, monkeypatch):
    monkeypatch.setattr(filters, "MOST_BLOCKS", 2)
    pages = spark.range(400).select(F.concat(F.lit("http://h.io/"), "id").alias("url"), "id")
    listed = pages.where("id % 3 = 0").select("url")
    found = urls.judge_urls(pages, listed).collect()
    assert len(found) == 400 and all((r.verdict == "block") == (r.id % 3 == 0) for r in found)


def test_layouts_become_the_same_turns(spark):
    # Made-up chats in the layouts that public data sets use.
    schema = ("id int, prompt string, completion string, response string, instruction string, input string, output string, "
              "messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>")
    q, a = "ask", "answer"
    rows = [
        (0, q, a, None, None, None, None, None, None), (1, q, None, a, None, None, None, None, None),
        (2, None, None, None, q, None, a, None, None), (3, None, None, None, q, "more", a, None, None),
        (4, None, None, None, None, None, None, [("user", q), ("assistant", a)], None),
        (5, None, None, None, None, None, None, None, [("human", q), ("gpt", a)]),
        (6, q, None, None, None, None, None, None, None), (7, None, None, None, None, None, None, [(None, None)], None),
    ]
    found = {r.id: (r.layout, [tuple(t) for t in r.turns]) for r in chats.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    plain = [("user", q), ("assistant", a)]
    assert [found[i][1] for i in (0, 1, 2, 4, 5)] == [plain] * 5
    assert found[3][1] == [("user", "ask\n\nmore"), ("assistant", a)]
    assert found[6] == (None, []) and found[7] == ("messages", [("", "")])


def test_formatted_chats_read_back_exactly(spark):
    # Made-up texts that hold control strings, escaped ones and bare backslashes.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>", r"<\/s> <\\/s> [\INST]", "", None, "a\nb\\", "<<s>>SYS>>", "<<SYS>>"]
    rows = [(k, i, role, t) for k in (1, None) for i, t in enumerate(texts) for role in ["assistant" if i % 2 else "user"]]
    df = chats.gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    formatted = chats.format_chats(chats.canonical_turns(df)).select(
        "formatted", chats.read_turns(F.col("formatted")).alias("back"), chats.learned_text(F.col("segments")).alias("learned")).collect()
    assert len(formatted) == 2
    for r in formatted:
        assert [t.text for t in r.back] == [t or "" for t in texts]
        assert r.learned == "".join(t or "" for t in texts[1::2])
        assert r.formatted.count(chats.END) == len(texts) and "</s>" not in r.formatted


def test_neighbours_match_a_full_search(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, 3000)[:, None]
    vectors[100:160] = vectors[0]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, vectors[3].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbors.nearest(df, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20)) and all(len(v) == 20 for v in got.values())
    hits = 0
    for q, own in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        hits += len(set(best) & {i for i, _ in own})
        assert [s for _, s in own] == pytest.approx([scores[i] for i, _ in own])
    assert hits >= 0.95 * 20 * len(got)
    assert [i for i, _ in got[0]][:5] == [i for i in np.lexsort((np.arange(3000), -np.round(vectors @ vectors[0], 9))) if i][:5]


def test_neighbours_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbors.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]
    assert neighbors.nearest(df.limit(0), F.lit(True)).count() == 0
    assert neighbors.nearest(df, F.lit(False)).count() == 0
