"""The main text of web pages, found with a style tree of each site.

All pages of a host are merged into one tree of branches: containers and elements with a
class, id or role, told apart by their place and look. A branch matters if its pages fill it
differently. Its importance is the mean of two entropies over the pages that have it: of its
presentation (the row of its children), and of its content (each distinct text; one that
every page repeats says nothing). Branches of low importance are the site's template, and go
from every page. A branch on few pages keeps most of its importance, as little is known of it.

What a tree can't see is told by names: reader comments differ from page to page, but their
branch is called so. ``NOISE_TAGS`` and ``NOISE_WORDS`` list such names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hammerprice.llm.batches import smaller
from hammerprice.session import materialize

# Branches of less importance are template.
LEAST_IMPORTANCE = 0.5
# Pages at which half of what speaks against a branch counts.
FEW_PAGES = 4
# Weight of the presentation in a branch's importance; the rest is its content's. Large sites repeat
# every layout, so a greater weight would turn their articles into template.
PRESENTATION = 0.25
# Branches within branches; deeper elements belong to the last.
DEEPEST = 12

# Elements that hold no text to read, that hold parts of a page, and all others that start a new line.
HIDDEN = set("script style noscript template head title svg math iframe object canvas audio video select textarea button".split())
CONTAINERS = set("article main section div nav aside header footer form table ul ol dl menu figure fieldset details dialog".split())
LINES = CONTAINERS | set("body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot blockquote pre address figcaption summary legend".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where another starts, unless one of the second kind lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}

NOISE_TAGS = set("nav footer aside form menu dialog".split())
NOISE_WORDS = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar search
    sidebar aside complementary widget footer contentinfo copyright disclaimer
    cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe signup login
    share sharing social comment comments reply replies disqus discussion related recommended
""".split())
# Above the page these are its head, within an article they are the article's.
HEAD_WORDS = {"header", "masthead"}
CONTENT_TAGS = {"article", "main"}
CONTENT_WORDS = set("article post entry story content".split())


@lru_cache(maxsize=20_000)
def _look(tag: str, names: str) -> tuple[str, str]:
    """How an element looks, without long numbers, and what its names say: content, noise, head or nothing."""
    classes = [re.findall(r"[a-z]+|(?<!\d)\d{1,2}(?!\d)", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()) for name in names.split()]
    look = " ".join([tag, *sorted("-".join(c) for c in classes if c)])
    noisy = [c for c in classes if not NOISE_WORDS.isdisjoint(c)]
    if tag in NOISE_TAGS:
        return look, "noise"
    if any(not CONTENT_WORDS.isdisjoint(c) for c in classes if c not in noisy):
        return look, "content"
    if noisy:
        return look, "noise"
    if tag in HEAD_WORDS or any(not HEAD_WORDS.isdisjoint(c) for c in classes):
        return look, "head"
    return look, "content" if tag in CONTENT_TAGS else ""


class Page(HTMLParser):
    """A page's branches, parents first, and its text in pieces that each name their branch."""

    def __init__(self, html: str):
        super().__init__()
        self.keys, self.parents, self.kinds, self.forms = [0], [0], [""], [[]]
        self.pieces: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int, bool]] = []
        self.open: Counter[str] = Counter()
        self.alike: Counter[tuple[int, str]] = Counter()
        self.depth = [0]
        self.branch, self.hidden = 0, False
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append((self.branch, data))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append((-1, " "))
            return
        if tag in LINES:
            self.pieces.append((-1, " "))
            if self.open["p"]:
                self._end("p")
            if tag in ENDS:
                closed, between = (x.split() for x in ENDS[tag])
                top = next((t for t, _, _ in reversed(self.stack) if t in closed or t in between), None)
                if top in closed:
                    self._end(top)
        self.stack.append((tag, self.branch, self.hidden))
        self.open[tag] += 1
        self.hidden = self.hidden or tag in HIDDEN
        if self.hidden or tag in ("html", "body"):
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        look, kind = _look(tag, names)
        self.forms[self.branch].append(look)
        if (names or tag in CONTAINERS) and self.depth[self.branch] < DEEPEST:
            if kind == "head":
                kind = "" if self._within_content() else "noise"
            if look == tag:
                self.alike[self.branch, tag] += 1
                look = f"{tag} {self.alike[self.branch, tag]}"
            self.keys.append(_hash(f"{self.keys[self.branch]} {look}"))
            self.parents.append(self.branch)
            self.kinds.append(kind)
            self.forms.append([])
            self.depth.append(self.depth[self.branch] + 1)
            self.branch = len(self.keys) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in LINES:
            self.pieces.append((-1, " "))
        if self.open[tag]:
            self._end(tag)

    def _end(self, tag: str) -> None:
        top = None
        while top != tag:
            top, self.branch, self.hidden = self.stack.pop()
            self.open[top] -= 1

    def _within_content(self) -> bool:
        at = self.branch
        while at and self.kinds[at] != "content":
            at = self.parents[at]
        return at > 0

    def text(self, template: set[int]) -> str:
        """The text outside of noise and of template branches; if there is none, that of content within them."""
        for inner in (False, True):
            gone = [False]
            for i in range(1, len(self.keys)):
                kind = self.kinds[i]
                gone.append(kind == "noise" or kind != "content" and self.keys[i] in template
                            or gone[self.parents[i]] and not (inner and kind == "content"))
            text = " ".join("".join([t for b, t in self.pieces if b < 0 or not gone[b]]).split())
            if text or "content" not in self.kinds:
                break
        return text

    def features(self) -> set[tuple[int, bool, int]]:
        """(branch key, is presentation, feature): each branch's form, and the texts in it and below."""
        found = {(key, True, _hash(">".join(form))) for key, form in zip(self.keys[1:], self.forms[1:])}
        before, line = 0, []
        for branch, piece in [*self.pieces, (-1, "")]:
            if branch != before:
                if text := " ".join("".join(line).split()):
                    feature, at = _hash(text), before
                    while at > 0:
                        found.add((self.keys[at], False, feature))
                        at = self.parents[at]
                before, line = branch, []
            line.append(piece)
        return found


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "replace")) - 2 ** 63


def site_of(url: F.Column) -> F.Column:
    """The host of an address in lower case; NULL without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def branch_importance(pages: DataFrame) -> DataFrame:
    """(site, branch, pages, importance) over the merged pages of each host.

    Pages of one host with equal html count once, so that copies of an article don't look like template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, 500):
            sites, branches, forms, features, digests = columns = [], [], [], [], []
            for site, html in zip(*[c.to_pylist() for c in batch.columns]):
                digest = _hash(html)
                for branch, is_form, feature in Page(html).features():
                    sites.append(site)
                    branches.append(branch)
                    forms.append(is_form)
                    features.append(feature)
                    digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                ["site", "branch", "is_form", "feature", "page"])

    merged = pages.select(site_of(F.col("url")).alias("site"), "html").where("site IS NOT NULL AND html IS NOT NULL").mapInArrow(
        run, "site string, branch bigint, is_form boolean, feature bigint, page bigint")
    n = merged.distinct().groupBy("site", "branch", "is_form", "feature").agg(F.count(F.lit(1)).alias("n"))
    form = F.col("is_form")
    sums = n.groupBy("site", "branch").agg(
        F.sum(F.when(form, F.col("n"))).alias("pages"),
        F.sum(F.when(form, F.col("n") * F.log("n"))).alias("spread"), F.avg(F.when(~form, F.log("n"))).alias("repeated"))
    # Both entropies are relative to the greatest possible: a form or text of its own on each page.
    most = F.log("pages")
    presentation = 1 - F.col("spread") / F.col("pages") / most
    content = 1 - F.coalesce("repeated", F.lit(0.0)) / most
    entropy = F.when(F.col("pages") > 1, PRESENTATION * presentation + (1 - PRESENTATION) * content).otherwise(1.0)
    return sums.select("site", "branch", "pages", (1 - (1 - entropy) * F.col("pages") / (F.col("pages") + FEW_PAGES)).alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row: the article of each page, in one line.

    Character references are decoded, white space becomes one space, and blocks are joined in page order. NULL and
    empty pages have an empty text. Pages without a host are judged by names alone. Repeated rows give the same text.
    Columns other than page_id, url and html are not read.
    """
    # Only branches that several pages share can be template, so a site's list stays as small as its layouts.
    template = materialize(branch_importance(pages).where(F.col("importance") < LEAST_IMPORTANCE).groupBy("site").agg(
        F.collect_list("branch").alias("template")), "template")
    marked = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site")).join(template, "site", "left")
    kind = lambda c: pages.schema[c].dataType.simpleString()
    return marked.select("page_id", "url", "html", "template").mapInArrow(_extract, f"page_id {kind('page_id')}, url {kind('url')}, text string")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in smaller(batches, 500):
        texts = [Page(html.as_py() or "").text(set(template.as_py() or ())) for html, template in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
