"""Main text of small invented pages."""

from __future__ import annotations

import random
from itertools import combinations

from runscope.llm.page_text import extract_main_text, page_lines, shared_lines

PAGE = "<html><head><title>T</title><style>p{}</style></head><body>%s</body></html>"
MENU = "<div><p>Home</p><p>All news</p></div>"


def texts(spark, rows) -> dict:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as part", "'x' as host")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_an_article_stays_whole_without_what_surrounds_it(spark):
    html = PAGE % (
        "<nav><a href=/a>Menu</a></nav><!-- <p>no</p> --><header>Site</header><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Fish &amp;\n chips</h1><p><b>One<br>two<p>thr<i>ee</i> 1 < 2 &amp;lt; <script>if (a<b) '</p>'</script></p>"
        "<div class=ad>Buy</div><form>Name</form><ul><li>x<li>y</ul><section id=comments><article class=comment>First!</article></section></article>"
        "<aside>More</aside><footer>&copy; me</footer>"
    )
    assert texts(spark, [(1, "http://a.example/1", html)]) == {1: "Fish & chips One two three 1 < 2 &lt; x y"}


def test_pages_without_an_article_lose_what_they_share_with_their_neighbour(spark):
    rows = [(i, f"https://h.example/news/{i}", PAGE % f"{MENU}<p>Story {i}</p><p>Told by all</p>") for i in range(40)]
    rows += [(50, "https://other.example/news/1", PAGE % f"{MENU}<p>Alone</p>"), (51, None, None), (52, "", ""), (53, None, PAGE % MENU)]
    found = texts(spark, rows)
    assert [found[i] for i in range(40)] == [f"Story {i}" for i in range(40)]
    assert [found[i] for i in (50, 51, 52, 53)] == ["Home All news Alone", "", "", "Home All news"]


def test_copies_and_repeated_rows_keep_their_text(spark):
    html = PAGE % "<p>Same text</p>"
    assert texts(spark, [(1, "http://a.example/x", html)] * 3 + [(2, "http://a.example/y", html)]) == {1: "Same text", 2: "Same text"}
    assert texts(spark, [(1, "u", "x")][:0]) == {}


def test_cut_off_markup_is_no_text():
    assert [x.text for x in page_lines("<p>a</p><p clas")] == ["a"]
    assert [x.text for x in page_lines('a<script>x')] == ["a"]
    assert [x.text for x in page_lines('a</div></p> b <!-- c')] == ["a", "b"]
    assert [x.text for x in page_lines('<a title="x>y">a</a> &eacute;&#33;<p title="never closed>b</p>')] == ["a é!", "b"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(100):
        own, other = ([c for c in rng.sample("abcdefgh", rng.randint(0, 8))] for _ in range(2))
        shared = sorted(shared_lines(own, other))

        def common(places) -> bool:
            rest = iter(other)
            return all(own[i] in rest for i in places)

        longest = max(n for n in range(len(own) + 1) if any(common(p) for p in combinations(range(len(own)), n)))
        assert common(shared) and len(shared) == longest
