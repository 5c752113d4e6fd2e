"""Archives, URL verdicts and vector search on small tables; all pages are made up."""

from __future__ import annotations

import gzip
from pathlib import Path

import numpy as np
import pytest

from hammerprice.llm import nearest, urls, warc


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(5, "http://a.example/x", "<p>Grüße</p>"), (2, "http://b.example/\r\ny", "<p>Grüße</p>"), (3, None, None), (9, "x", ""),
            (7, "https://c.example", "z" * 200_000), (8, "https://c.example", "line\r\n\r\nline"), (None, "lost", "lost")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id bigint, url string, html string, payload string").repartition(3)


def test_archive_round_trip(spark, pages):
    path = warc.archive(warc.page_records(pages))
    found = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    name = "<urn:page:{}>".format
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        name(2): ("response", None), name(5): ("revisit", name(2)), name(3): ("response", None), name(9): ("revisit", name(3)),
        name(7): ("response", None), name(8): ("response", None)}
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    for i in (2, 3, 5, 7, 8, 9):
        assert found[name(i)].payload_digest == warc.payload_digest(html[i])
        assert found[name(i)].payload_bytes == len(html[i])
        assert found[name(i)].payload == (html[i] if found[name(i)].record_type == "response" else None)


def test_archive_filters_and_columns(spark, pages):
    path = warc.archive(warc.page_records(pages, least_bytes=1))
    records = warc.read_archive(spark, path, "record_id string, record_type string, payload_bytes bigint")
    assert [tuple(r) for r in records.where("record_type = 'revisit'").collect()] == [("<urn:page:5>", "revisit", 14)]
    assert records.where("record_type = 'revisit' AND payload_bytes > 20").count() == 0
    assert records.where("record_id IN ('<urn:page:7>', '<urn:page:1>')").count() == 1
    reader = warc.WarcReader(path, ["record_id"])
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 1)])) == [
        warc.EqualTo(("payload_bytes",), 1)]


def test_archives_are_ordinary_gzip_files(spark, pages):
    path = warc.archive(warc.page_records(pages))
    plain = b"".join(gzip.decompress(file.read_bytes()) for file in Path(path).glob("*.warc.gz"))
    assert plain.count(b"WARC/1.1\r\nWARC-Type: ") == 6
    assert b"\r\n\r\n" + b"z" * 200_000 + b"\r\n\r\n" in plain


def test_no_pages(spark, pages):
    assert warc.read_archive(spark, warc.archive(warc.page_records(pages.limit(0)))).count() == 0
    assert urls.judge(pages.limit(0)).count() == 0


def test_url_verdicts(spark):
    addresses = {
        1: ("http://WWW.Example.net/en/1?q", "www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        3: ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        4: ("https://a.org/fr/#x", "a.org", "/fr/", "org/fr/", "allow"),
        5: ("https://casinobets.example.com/en/", "casinobets.example.com", "/en/", None, "block"),
        6: ("https://schoolmuseum.example.com/en/", "schoolmuseum.example.com", "/en/", None, "allow"),
        7: ("no address", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("https://net", "net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, a[0], "<b>school museum and other words</b>" * 100) for i, a in addresses.items()], "page_id int, url string, html string")
    found = {r.page_id: r for r in urls.judge(pages).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == {i: a[1:] for i, a in addresses.items()}
    assert found[5].words == "casino bets example com" and found[6].words == "school museum example com"


def test_unlisted_words_are_learnt_from_pages(spark):
    # Sites and texts are made up: unwanted sites with known names use words that name another site.
    rows = [(f"http://{name}{i}.example.com/a", "zakłady ruletka stavki teraz") for i in range(10) for name in ("casino-bets", "poker-slots")]
    rows += [(f"http://garden{i}.example.com/a", "tomato seeds and ruletka teraz" if i == 0 else "tomato seeds teraz") for i in range(100)]
    rows += [("http://ruletkastavki.example.com/a", "hello"), ("http://tomatoseeds.example.com/a", "hello"), ("http://neverseen.example.com/b", "hello")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    found = {r.host.split(".")[0]: r for r in urls.judge(pages, rules=[]).collect()}
    assert found["ruletkastavki"].words == "ruletka stavki example com"
    assert {k: found[k].verdict for k in ("ruletkastavki", "tomatoseeds", "neverseen", "casino-bets1", "garden1")} == {
        "ruletkastavki": "block", "tomatoseeds": "allow", "neverseen": "allow", "casino-bets1": "block", "garden1": "allow"}


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    rng = np.random.default_rng(5)
    vectors = {i: rng.integers(-3, 4, 4).astype(float) for i in range(1000)}
    vectors |= {i: vectors[1] for i in range(1000, 1100)}  # many ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(5000, None), (5001, [1.0, 2.0]), (5010, [1e300, 1.0])]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id int, vector array<double>"), "vec_id % 10 = 0", 7)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 1100, 10):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in scores]
    assert got[5010] == [(5001, 2 ** 63 - 1)]
    assert set(got) == {*range(0, 1100, 10), 5010}


def test_vector_search_broadcasts_no_queries(spark):
    """A small table of query blocks becomes a large one when every shard gets its own copy."""
    rows = [(i, [float(i % 7), float(i % 11)]) for i in range(200)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id int, vector array<double>"), "vec_id % 10 = 0", 7)
    assert found.count() == 140
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
