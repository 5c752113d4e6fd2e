"""Deletes later copies of line runs that repeat anywhere in the corpus.

Texts are sequences of lines, and repeated lines are numbered in a fixed order.
Prefix doubling then ranks the suffixes of all sequences by their first 1, 2, 4, ...
lines: two ranks, the second one ``n`` lines further on, give the rank by ``2n`` lines.
Suffixes with equal ranks form an interval of the suffix array whose common prefix
has at least that many lines; a prefix of any other length is a pair of overlapping
ranks. Only suffixes with a repeated prefix go on to the next round, and the rounds
end once a prefix is sure to have ``min_words`` words.

Every interval keeps its first member in the order of doc_id and line. In the others,
the common lines are deleted; together these deletions are the maximal repeated runs
of at least ``min_words`` words. No interval is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.ids import consecutive_ids
from hammerprice.session import materialize

MIN_WORDS = 10
_DOC = ["doc_id", "text_code"]


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_code, lines): numbers of the lines to delete in each text that has some.

    Lines are compared without the white space around them; blank lines are skipped,
    neither compared nor deleted. ``text_code`` is ``xxhash64`` of the text: rows equal in
    doc_id and text are one document. Rows with a NULL doc_id or text take no part.
    """
    lines = materialize(_lines(docs), "lines")
    code = ["code_a", "code_b"]
    # A row that occurs twice has its lines in the same places, which count once.
    place = F.xxhash64(*_DOC, "at")
    repeated = lines.groupBy(*code).agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other")
    numbers = consecutive_ids(repeated.select(*code), code, F.lit(0), "rank0")
    ranked = materialize(lines.join(numbers, code).drop(*code).dropDuplicates([*_DOC, "at"]), "ranked-lines")
    levels = min_words.bit_length()
    for level in range(1, levels):
        ranked = materialize(_double(ranked, level), "ranked-lines")

    runs = materialize(_shortest_runs(ranked, levels, min_words), "line-runs")
    interval = ["size", "head", "tail"]
    first = runs.groupBy(*interval).agg(F.min(F.struct(*_DOC, "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first: a join with rows fresh from their aggregation couldn't split the runs of a very common interval.
    first = materialize(first.select(*interval, "first"), "first-runs")
    later = runs.join(first, interval).where(F.struct(*_DOC, "at") != F.col("first"))
    return later.groupBy(*_DOC).agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines"))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_code, at, line, words, code_a, code_b) for every line that isn't blank."""
    numbered = F.filter(F.transform(F.split("text", "\n", -1), lambda s, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(s, r"\s+", " ")).alias("s"))),
                        lambda x: x["s"] != "")
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_code"), F.posexplode(numbered).alias("at", "x"))
    text = F.col("x.s")
    return rows.select(*_DOC, "at", "x.line", F.size(F.split(text, " ")).alias("words"),
                       F.xxhash64(text).alias("code_a"), F.xxhash64(F.lit(1), text).alias("code_b"))


def _double(ranked: DataFrame, level: int) -> DataFrame:
    """Adds the rank by the first 2 ** level lines; NULL if no other suffix begins with the same ones."""
    old, new, step = f"rank{level - 1}", f"rank{level}", 2 ** (level - 1)
    further = Window.partitionBy(*_DOC).orderBy("at").rangeBetween(step, step)
    pairs = ranked.withColumn("next", F.first(old).over(further))
    numbers = consecutive_ids(pairs.where(F.col(old).isNotNull() & F.col("next").isNotNull()).groupBy(old, "next").count()
                              .where("count > 1").select(old, "next"), [old, "next"], F.lit(0), new)
    return pairs.join(numbers, [old, "next"], "left").drop("next")


def _shortest_runs(ranked: DataFrame, levels: int, min_words: int) -> DataFrame:
    """Runs of repeated lines that have ``min_words`` words, but not without their first or their last line.

    Any repeated run with enough words is a union of such runs. ``head`` and ``tail`` are the ranks, by the largest
    power of two of lines, of the run's start and of the suffix that ends with the run: equal for equal runs only.
    """
    ranks = [f"rank{k}" for k in range(levels)]
    ahead = Window.partitionBy(*_DOC).orderBy("at").rangeBetween(0, min_words - 1)
    rows = ranked.select(*_DOC, "at", F.collect_list(F.struct("at", "line", "words", *ranks)).over(ahead).alias("next"))
    words = lambda n, skip: F.aggregate(F.slice("next", skip + 1, n - skip), F.lit(0), lambda total, x: total + x["words"])

    def run(n: Column) -> Column:
        level = F.floor(F.log2(n.cast("double"))).cast("int")
        tail = n - F.pow(F.lit(2), level).cast("int")
        rank = lambda at: F.element_at(F.array(*[F.get("next", at)[r] for r in ranks]), level + 1)
        return F.struct(n.alias("size"), rank(F.lit(0)).alias("head"), rank(tail).alias("tail"),
                        F.transform(F.slice("next", F.lit(1), n), lambda x: x["line"]).alias("lines"))

    # Lines in a row only, with enough words, and too few without the last or the first.
    sizes = F.filter(F.sequence(F.lit(1), F.size("next")), lambda n: (
        (F.get("next", n - 1)["at"] == F.col("at") + n - 1) & (words(n, 0) >= min_words)
        & ((words(n - 1, 0) < min_words) | (words(n, 1) < min_words))))
    return rows.select(*_DOC, "at", F.explode(F.transform(sizes, run)).alias("run")).select(*_DOC, "at", "run.*").where(
        F.col("head").isNotNull() & F.col("tail").isNotNull())


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, text, n_removed) for every row of ``docs``: the row as a struct, and its text without repeated runs of lines.

    The first copy of a run stays, in the order of doc_id and line. Texts without repeated runs, NULL and empty ones
    stay as they are; a text that only repeats earlier ones becomes empty. Extra columns stay in ``doc``, whatever
    their names.
    """
    found = repeated_lines(docs, min_words)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_code")).join(found, _DOC, "left")
    rows = rows.withColumn("all", F.when(F.col("lines").isNotNull(), F.split("doc.text", "\n", -1)))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines"))
    rest = F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n")
    return rows.select("doc", F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(rest).alias("text"),
                       F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"))
