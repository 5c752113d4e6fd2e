"""Allows or blocks URLs by rules, and by what the words of host and path suggest.

Hosts often run words together, so each host label is segmented: Viterbi search finds the
words with the highest product of unigram probabilities. Word counts come from the text of
all pages. A naive Bayes model then weighs the words of host and path. It learns from the
pages themselves: a few known words label their urls, and every word of the urls and texts
is counted on unwanted and on ordinary pages. So sites are also recognised by words that
aren't on any list, if unwanted pages use them.

Every distinct host looks up only the words that it could contain, by a join, so the word
list may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize

# Host, path and verdict; the longest rule that fits decides.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Words in names of unwanted sites, and words that ordinary sites share with them or often have. They label the pages to learn from.
UNWANTED = ("adult xxx porn sex cam escort dating casino poker slots roulette jackpot bet bets betting gambling win free "
            "cheap pills viagra cialis pharmacy meds loans payday credit crypto replica spam farm link seo ads ad track "
            "tracker click banner popup malware phishing warez torrent crack keygen").split()
ORDINARY = ("blog news shop mail docs wiki forum support help home info free library museum school university city "
            "track field farm health sports travel weather music books art science garden kitchen credit union link "
            "photo video games store press media research open source").split()
LONGEST_WORD = 20
# Share of unwanted sites before any word is seen, and how much of each site's words are everyday ones.
PRIOR = 0.05
PRIOR_ODDS = float(np.log(PRIOR / (1 - PRIOR)))
EVERYDAY = 0.5
_ADDRESS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, words, log_odds) for every row of ``pages`` (page_id, url, html).

    A rule fits its host and the host's subdomains if the path begins with the rule's path. ``verdict`` is the rule's,
    else that of the words: block if ``log_odds``, the logarithm of how much likelier an unwanted site is, is positive.
    A NULL url, or one without ``://``, has an empty host and path; it has no words and is allowed. Repeated rows are
    judged alike. Extra columns are not read.
    """
    parts = pages.select("page_id", *_address())
    counts = materialize(word_counts(pages), "page-words")
    hosts = segment(parts.select("host").distinct(), counts)
    odds_of = materialize(learn(pages.select("html", *_address()), hosts, counts), "word-odds")
    # Written first: a join with rows fresh from their aggregation couldn't split the pages of a very common host or path.
    host_odds = materialize(word_odds(hosts, "host", F.split("words", " "), odds_of).join(hosts, "host"), "host-odds")
    path_odds = materialize(word_odds(parts.select("path_words").distinct(), "path_words", F.split("path_words", " "), odds_of), "path-odds")
    rule, verdict = _ruling(rules)
    odds = F.coalesce("host_log_odds", F.lit(0.0)) + F.coalesce("path_words_log_odds", F.lit(0.0)) + PRIOR_ODDS
    return parts.join(host_odds, "host", "left").join(path_odds, "path_words", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(odds > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("words", F.lit("")).alias("words"), odds.alias("log_odds"))


def _address() -> list[Column]:
    """host, path and path_words of the column url."""
    url = F.coalesce("url", F.lit(""))
    path = F.regexp_extract(url, _ADDRESS, 2)
    return [F.translate(F.regexp_extract(url, _ADDRESS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
            path.alias("path"), F.array_join(F.regexp_extract_all(F.lower(path), F.lit("[a-z]+"), F.lit(0)), " ").alias("path_words")]


def _ruling(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or NULL."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _text_words() -> Column:
    """The runs of a-z in the text of the column html, without overlong ones."""
    text = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    return F.filter(F.split(text, "[^a-z]+"), lambda w: F.length(w).between(1, LONGEST_WORD))


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n, pages): how often each run of a-z occurs in the text of all pages and in the names above, and on how many pages."""
    lists = pages.select(_text_words().alias("words")).select(F.posexplode(F.array("words", F.array_distinct("words"))).alias("once", "words"))
    names = pages.sparkSession.createDataFrame([(0, w) for w in [*UNWANTED, *ORDINARY]], "once int, word string")
    return lists.select("once", F.explode("words").alias("word")).unionByName(names).groupBy("word").agg(
        F.count_if(F.col("once") == 0).alias("n"), F.count_if(F.col("once") == 1).alias("pages"))


def segment(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words): the likeliest words of each host, separated by spaces; other characters part words."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    labels = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("label", "name"))
    spans = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda a: F.transform(
        F.sequence(F.lit(1), F.least(F.length("name") - a + 1, F.lit(LONGEST_WORD))), lambda n: F.struct(
            a.alias("at"), F.substring(F.col("name"), a, n).alias("word")))))
    parts = labels.select("host", "label", "name", F.explode(spans).alias("s")).select("host", "label", "name", "s.*")
    known = parts.join(counts, "word").groupBy("host", "label", "name").agg(F.collect_list(F.struct("at", "word", "n")).alias("known"))
    rows = labels.join(known, ["host", "label", "name"], "left").select("host", "label", "name", "known")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_viterbi(r["name"], {(k["at"] - 1, k["word"]): k["n"] for k in r["known"] or []}, total) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.string())], ["host", "label", "words"])

    split = rows.mapInArrow(run, "host string, label int, words string").groupBy("host").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("label", "words"))), lambda x: x["words"]), " ").alias("words"))
    return materialize(split, "host-words")


def _viterbi(name: str, known: dict[tuple[int, str], int], total: int) -> str:
    """The split of a name with the highest product of word probabilities.

    An unknown word of n letters counts as 10 ** -n occurrences, so a long one is likelier than its pieces only if those
    are rare too.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[a][0] + np.log10(known.get((a, name[a:end]), 10.0 ** (a - end)) / total), a)
                        for a in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return " ".join(reversed(words))


def known_odds(counts: DataFrame) -> dict[str, float]:
    """How much likelier unwanted sites have each of the known words, as a logarithm, before any page is labelled.

    Both kinds of site mix the words of their examples with everyday words, whose probabilities are those of the pages.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    everyday = {r.word: EVERYDAY * (r.n + 1) / total for r in counts.where(F.col("word").isin(*UNWANTED, *ORDINARY)).collect()}
    mixed = lambda examples, w: (1 - EVERYDAY) * examples.count(w) / len(examples) + everyday[w]
    return {w: float(np.log(mixed(UNWANTED, w) / mixed(ORDINARY, w))) for w in everyday}


def learn(pages: DataFrame, hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(word, log_odds): how much likelier each word is on unwanted pages, from ``pages`` (html, host, path, path_words).

    Pages count as unwanted if the known words in their urls say so, and else as ordinary. A word counts once for each
    url and once for each text that has it. Its count on unwanted pages is compared with the one expected if it were as
    common there as on ordinary pages. One page is added to both, divided unevenly for known words, so that their own odds
    hold until pages show others.
    """
    known = known_odds(counts)
    known_map = F.create_map(*[F.lit(x) for item in known.items() for x in item])
    urls = materialize(pages.groupBy("host", "path_words").agg(F.count(F.lit(1)).alias("pages")), "urls").join(hosts, "host", "left")
    urls = urls.withColumn("url_words", F.filter(F.split(F.concat_ws(" ", "words", "path_words"), " "), lambda w: w != ""))
    says = F.aggregate("url_words", F.lit(PRIOR_ODDS), lambda total, w: total + F.coalesce(F.try_element_at(known_map, w), F.lit(0.0)))
    urls = materialize(urls.select("host", "path_words", "url_words", "pages", (says > 0).alias("unwanted")), "labelled-urls")
    # Written first, so that Spark knows their size and broadcasts them only if they are few.
    unwanted = materialize(urls.where("unwanted").select("host", "path_words"), "unwanted-urls")

    in_urls = urls.select(F.explode(F.array_distinct("url_words")).alias("word"), "pages", F.when(F.col("unwanted"), F.col("pages")).otherwise(0).alias("unwanted"))
    in_texts = pages.select("host", "path_words", F.array_distinct(_text_words()).alias("words")).join(unwanted, ["host", "path_words"]).select(
        F.explode("words").alias("word"), F.lit(0).alias("pages"), F.lit(1).alias("unwanted"))
    seen = materialize(in_urls.unionByName(in_texts).unionByName(counts.select("word", "pages", F.lit(0).alias("unwanted"))).groupBy("word").agg(
        F.sum("unwanted").alias("unwanted"), F.sum(F.col("pages")).alias("pages")), "seen-words")
    bad, every = seen.agg(F.coalesce(F.sum("unwanted"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    expected = (F.col("pages") - F.col("unwanted")) * F.lit(bad / max(every - bad, 1))
    lean = F.exp(F.coalesce(F.try_element_at(known_map, F.col("word")), F.lit(0.0)) / 2)
    return seen.select("word", F.log((F.col("unwanted") + lean) / (expected + 1 / lean)).alias("log_odds"))


def word_odds(rows: DataFrame, key: str, words: Column, odds: DataFrame) -> DataFrame:
    """(key, <key>_log_odds): sum over a row's words of how much likelier unwanted pages have them."""
    each = rows.select(key, F.explode(words).alias("word")).where("word != ''").join(odds, "word", "left")
    return each.groupBy(key).agg(F.sum(F.coalesce("log_odds", F.lit(0.0))).alias(f"{key}_log_odds"))
