"""Cut the five listing fragments out of whole auction pages at fixed element paths.

Spark has no HTML parser (its XPath functions need well-formed XML), so each
page is parsed by the standard library's ``html.parser`` inside an
Arrow-batched pandas UDF. The UDF only locates element boundaries; the field
extraction that follows stays in native expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hammerprice.operators.extract import listing_fields
from hammerprice.schemas import FRAGMENT_COLUMNS
from hammerprice.session import materialize

# Element paths of the fragments below the page's content root, /html/body/div/div[2].
ROOT_PATH = "html/body/div/div[2]"
FRAGMENT_PATHS = {
    "details": "div[5]/div[1]/div[2]",
    "price_html": "div[3]/div[1]/div/div",
    "notes_html": "div[5]/div[1]/div[3]/div[1]/div",
    "title_html": "div[1]/div/div[1]",
    "date_text": "div[5]/div[1]/div[6]/div/ul/li[2]/div[2]",
}

# Elements that never have an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

FRAGMENT_STRUCT = T.StructType([T.StructField(c, T.StringType()) for c in FRAGMENT_COLUMNS])


def _steps(path: str) -> tuple[tuple[str, int], ...]:
    found = (re.fullmatch(r"(\w+)(?:\[(\d+)\])?", step) for step in path.split("/"))
    return tuple((m[1], int(m[2] or 1)) for m in found)


# Each fragment's path from the top of the page, and every path on the way to one.
_WANTED = {_steps(f"{ROOT_PATH}/{path}"): name for name, path in FRAGMENT_PATHS.items()}
_ON_THE_WAY = {path[:n] for path in _WANTED for n in range(len(path) + 1)}


_PLAIN_TAG = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)(?:\s+[a-zA-Z-]+="[^"]*")*(/?)>')


class _Complete(Exception):
    """All fragments are found; the rest of the page needn't be read."""


class _Cutter(HTMLParser):
    """Follows the open elements through a page and notes where the wanted ones begin and end.

    Children are only counted along the wanted paths. An element that another's end tag closes has no end of its own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=False)
        self.html, self.found = html, {}
        self._shift = self._at = 0
        # Open elements: tag, path if it leads to a fragment, number of children by tag, start of the inner markup.
        self._open: list[tuple[str, tuple | None, dict[str, int], int]] = [("", (), {}, 0)]
        try:
            self.feed(html)
            # What is left is parsed anew from its own start.
            self._shift = len(html) - len(self.rawdata)
            self.close()
        except _Complete:
            pass

    def updatepos(self, i: int, j: int) -> int:
        return j

    def parse_starttag(self, i: int) -> int:
        plain = _PLAIN_TAG.match(self.rawdata, i)
        if plain is None or (tag := plain[1].lower()) in self.CDATA_CONTENT_ELEMENTS:
            self._at = self._shift + i
            return super().parse_starttag(i)
        # Most tags are written plainly. Their attributes don't matter here, so they needn't be parsed.
        self._enter(tag, not plain[2] and tag not in VOID_TAGS, self._shift + plain.end())
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        self._at = self._shift + i
        return super().parse_endtag(i)

    def _enter(self, tag: str, has_end: bool, start: int) -> None:
        _, path, children, _ = self._open[-1]
        own = None
        if path is not None:
            children[tag] = number = children.get(tag, 0) + 1
            own = (*path, (tag, number))
            own = own if own in _ON_THE_WAY else None
        if has_end:
            self._open.append((tag, own, {}, start))
        elif own in _WANTED:
            self._keep(own, start, start)

    def _keep(self, path: tuple, start: int, end: int) -> None:
        self.found[_WANTED[path]] = self.html[start:end]
        if len(self.found) == len(_WANTED):
            raise _Complete

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._enter(tag, tag not in VOID_TAGS, self._at + len(self.get_starttag_text() or ""))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._enter(tag, False, self._at + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                _, path, _, start = self._open[depth]
                del self._open[depth:]
                if path in _WANTED:
                    self._keep(path, start, self._at)
                return


def cut_fragments(html: str | None) -> dict[str, str | None]:
    """The five fragments of one page; NULL for a missing path or an unclosed element."""
    try:
        found = _Cutter(html).found if html is not None else {}
    except AssertionError:  # the parser's answer to a broken declaration
        found = {}
    return {name: found.get(name) for name in FRAGMENT_COLUMNS}


def _cut_batch(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_fragments(h) for h in html], columns=FRAGMENT_COLUMNS)


# Marked non-deterministic only so that the optimizer neither evaluates the parse
# twice (once for a filter pushed below a repartition, once for the projection)
# nor moves it; the parse itself is deterministic.
_fragments_udf = F.pandas_udf(_cut_batch, FRAGMENT_STRUCT).asNondeterministic()


def extract_page_fragments(pages: DataFrame) -> DataFrame:
    """One row per page with its five fragments and whether all were found."""
    cut = pages.select("fetch_id", "url", "fetched_at", _fragments_udf(F.col("html")).alias("f"))
    complete = F.lit(True)
    for name in FRAGMENT_COLUMNS:
        complete = complete & F.col(f"f.{name}").isNotNull()
    return cut.select("fetch_id", "url", "fetched_at",
                      *[F.col(f"f.{name}").alias(name) for name in FRAGMENT_COLUMNS],
                      complete.alias("complete"))


def first_missing_fragment():
    """Name of the first NULL fragment, in fetch order, or NULL when all are present."""
    return F.coalesce(*[F.when(F.col(name).isNull(), F.lit(name)) for name in FRAGMENT_COLUMNS])


def listings_from_pages(pages: DataFrame, legacy: bool = False,
                        write_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """(listing rows of complete pages, rejects naming the first missing fragment).

    With ``write_once`` the fragment table is written once to the shared
    folder first, so the Python parse runs once when both outputs are used.
    """
    cut = extract_page_fragments(pages)
    if write_once:
        cut = materialize(cut, "page-fragments")
    accepted = cut.where(F.col("complete")).select("fetch_id", "url", *listing_fields(cut, legacy))
    rejected = cut.where(~F.col("complete")).select(
        F.lit("page").alias("stage"), F.col("url").alias("item"), first_missing_fragment().alias("reason"),
        "fetch_id")
    return accepted, rejected
