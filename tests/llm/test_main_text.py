"""Main text of pages: site trees on made-up sites, and odd markup."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from hammerprice.llm import jobs, main_text
from hammerprice.llm.main_text import Page

SCHEMA = "page_id bigint, url string, html string, text string, site string"


def site(n, host="news.example.org"):
    """Pages whose template has no telling names: only repetition gives it away."""
    rnd = random.Random(host)
    words = "amber birch cedar delta ember fjord grove heron inlet jetty".split()
    say = lambda k: " ".join(rnd.choice(words) for _ in range(k))
    pages = []
    for i in range(n):
        own = [say(rnd.randint(5, 30)) for _ in range(rnd.randint(1, 6))]
        html = (f"<html><body><div class=x1><a href=/>Home</a> <a href=/a>News {i % 2}</a></div><div class=x2><h2>{say(3)} {i}</h2>"
                + "".join(f"<p>{t}" for t in own) + "</div><div class=x3>All rights are ours.</div></body></html>")
        pages.append((i, f"https://{host}/{i}", html, html[html.index("<h2>") + 4:html.index("</h2>")] + " " + " ".join(own)))
    return pages


def test_repeated_branches_go_and_copies_of_an_article_stay(spark):
    pages = site(30)
    copies = [(100 + i, pages[3][1], *pages[3][2:]) for i in range(60)]
    rows = [(i, u, h, "x", "y") for i, u, h, _ in pages + copies]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert found == {i: t for i, _, _, t in pages + copies}


def test_importance_matches_its_definition(spark):
    pages = site(12) + site(3, "b.example.org")
    seen = defaultdict(lambda: defaultdict(set))
    for i, url, html, _ in pages:
        for branch, is_form, feature in Page(html).features():
            seen[url.split("/")[2], branch][is_form, feature].add(i)
    expected = {}
    for key, features in seen.items():
        forms = [len(p) for (is_form, _), p in features.items() if is_form]
        texts = [len(p) for (is_form, _), p in features.items() if not is_form]
        m = sum(forms)
        form = -sum(n / m * math.log(n / m) for n in forms) / math.log(m)
        text = sum(1 - math.log(n) / math.log(m) for n in texts) / len(texts)
        expected[key] = 1 - (1 - 0.25 * form - 0.75 * text) * m / (m + 4)
    found = main_text.branch_importance(spark.createDataFrame([(*p[:3], "", "") for p in pages], SCHEMA)).collect()
    assert {(r.site, r.branch): r.importance for r in found} == pytest.approx(expected)


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain", "plain"), ("<p>a<p>b<li>c", "a b c"), ("H<sub>2</sub>O &amp;amp;\n &nbsp;x", "H2O &amp; x"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>d", "a b c d"), ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2 3"),
    ("<header>site</header><main><header><h1>T</h1></header><p>x<br>y</main><footer>f</footer>", "T x y"),
    ("<article><p><b>open<br><p>next</article><div class='ad-box'>buy</div>", "open next"),
    ("<section id=comments><p>nice</p></section><div class='entry-content comments-open'>z</div>", "z"),
    ("<aside><article>only this</article></aside>", "only this"), ("<![foo[ x]]>a<? b ?>c", "ac"), ("a<script>b", "a"),
    ("<form><label>q</label><input></form><h1>k</h1><div role=navigation>m</div>", "k"), ("<div>" * 3000 + "deep", "deep")])
def test_odd_markup(html, text):
    assert Page(html).text(set()) == text


def test_null_pages_and_no_pages(spark):
    rows = [(1, None, None, "", ""), (1, None, None, "", ""), (None, "x", "<p>a", "", ""), (2, "https://h/", "", "", "")]
    found = main_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id or 0, r.url, r.text) for r in found if r.url) == [(0, "x", "a"), (2, "https://h/", "")]
    assert [r.text for r in found if r.url is None] == ["", ""]
    assert main_text.main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_pages_keep_only_their_article(spark, small):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(small, "pages.parquet")).collect()}
    rows = jobs.page_texts(spark, small).collect()
    assert {r.page_id for r in rows} == pages.keys()
    for r in rows:
        html = pages[r.page_id]
        article = Page(html[html.index("<article>"):html.index("</article>")]).text(set())
        assert (r.text, r.n_chars) == (article, len(article))
