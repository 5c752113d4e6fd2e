"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ``window_words`` consecutive words
of a benchmark item (all words of a shorter item). Instead of comparing every
such window, both sides keep fingerprints: of each run of consecutive k-gram
hashes that a window holds, the smallest. A window shared by a document and an
item keeps the same k-gram on both sides, so the join on fingerprints finds
every shared window. Only documents with such a hit are read again: the words around
each hit are compared, which drops hash collisions and extends the hit to all
windows through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Between words: everything in ASCII but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, ASCII digits and all non-ASCII characters, A-Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, GAP), "")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, item_ids (sorted as text), contaminated.

    ``n_hit`` counts the document's words inside any shared window, ``item_ids``
    names the items with such windows. NULL and empty texts have no words and are
    clean. Items without words, or with NULL item_id, match nothing. Rows of
    ``docs`` that share a doc_id share the union of their hits; repeated items
    count once. Columns other than doc_id, item_id and text are not read.
    """
    sized = items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    lengths = [r[0] for r in sized.select(F.least(F.size("words"), F.lit(window_words))).distinct().collect()]
    sizes = sorted({n for n in lengths if n and n > 0} | {window_words})
    # Items of fewer words than a window are one window of their own size.
    of_size = {n: sized.where(F.size("words") >= n if n == window_words else F.size("words") == n) for n in sizes}

    # Fingerprints of every document, without their places, tell which documents to look at closely.
    hashed = docs.select("doc_id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("codes"))
    marked = hashed.select("doc_id", F.coalesce(F.size("codes"), F.lit(0)).cast("bigint").alias("n_words"),
                           *[_grams("codes", n).alias(f"grams{n}") for n in sizes])
    marked = materialize(marked.select("doc_id", "n_words", *[
        F.array_distinct(_lowest(f"grams{n}", n)).alias(f"marks{n}") for n in sizes]), "fingerprints")
    suspects = []
    for n in sizes:
        wanted = of_size[n].select(F.transform("words", lambda w: F.xxhash64(w)).alias("codes")).select(_grams("codes", n).alias("grams"))
        wanted = wanted.select(F.explode(_lowest("grams", n)).alias("mark")).distinct()
        suspects.append(marked.select("doc_id", F.explode(f"marks{n}").alias("mark")).join(wanted, "mark", "left_semi").select("doc_id"))
    # Written first, so that Spark knows their size: few ids are broadcast, and no text is shuffled for them.
    suspects = materialize(reduce(DataFrame.unionByName, suspects).distinct(), "suspects")

    near = docs.join(suspects, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
    spans = reduce(DataFrame.unionByName, [_shared_spans(near, of_size[n], n) for n in sizes])
    hits = spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"),
                                       F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    hits = hits.select("doc_id", "item_ids", F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["end"]))))).cast("bigint").alias("n_hit"))
    return marked.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def gram_words(size: int) -> int:
    """Words of a k-gram for windows of ``size`` words; short windows are one k-gram."""
    return GRAM_WORDS if size >= 2 * GRAM_WORDS else size


def _grams(codes: str, size: int) -> Column:
    """The hash of each k-gram, from the hashes of single words."""
    k = gram_words(size)
    return _over(F.size(codes) - k + 1, lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(k)]))


def _lowest(grams: str, size: int) -> Column:
    """The smallest k-gram hash of each window."""
    span = size - gram_words(size) + 1  # k-grams in a window
    if span == 1:
        return F.col(grams)
    return _over(F.size(grams) - span + 1, lambda i: F.least(*[F.get(grams, i + j) for j in range(span)]))


def _shared_spans(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """(doc_id, item_id, span): word ranges of documents that repeat windows of an item."""
    at = ["hash", "at", "first", "near"]
    found = _placed(docs, "doc_id", size).join(_placed(items, "item_id", size).distinct().select(
        "item_id", "hash", *[F.col(c).alias(f"item_{c}") for c in at[1:]]), "hash")
    window = lambda side, o: F.slice(F.split(f"{side}near", " "), F.col(f"{side}at") + o - F.col(f"{side}first") + 1, size)
    # Offsets of the windows through the k-gram whose words are the same on both sides.
    equal = F.filter(F.sequence(F.lit(gram_words(size) - size), F.lit(0)), lambda o: (
        (F.col("at") + o >= 0) & (F.col("item_at") + o >= 0)
        & (F.size(window("", o)) == size) & (window("", o) == window("item_", o))))
    return found.select("doc_id", "item_id", "at", equal.alias("equal")).where(F.size("equal") > 0).select(
        "doc_id", "item_id", F.struct((F.col("at") + F.array_min("equal")).alias("start"),
                                      (F.col("at") + F.array_max("equal") + size - 1).alias("end")).alias("span"))


def _placed(rows: DataFrame, key: str, size: int) -> DataFrame:
    """(key, hash, at, first, near): the fingerprints of each row with their places.

    ``at`` is the k-gram's word index; ``near`` holds the words of all windows
    through it, separated by spaces, from word ``first`` on.
    """
    span = size - gram_words(size) + 1
    grams = rows.select(key, "words", F.transform("words", lambda w: F.xxhash64(w)).alias("codes")).select(
        key, "words", _grams("codes", size).alias("grams"))
    lowest = grams.withColumn("lowest", _lowest("grams", size))
    # A k-gram is kept if it is the smallest of any window that holds it.
    kept = lowest.withColumn("kept", F.filter(_over(F.size("grams"), lambda i: i), lambda i: F.get("grams", i) == F.greatest(
        *[F.get("lowest", i - j) for j in range(span)], F.get("lowest", i))))
    first = lambda i: F.greatest(i - (span - 1), F.lit(0))
    return kept.select(key, F.explode(F.transform("kept", lambda i: F.struct(
        F.get("grams", i).alias("hash"), i.alias("at"), first(i).alias("first"),
        F.array_join(F.slice("words", first(i) + 1, i - first(i) + size), " ").alias("near")))).alias("f")).select(key, "f.*")


def _over(n: Column, f) -> Column:
    """An array of f(0), ..., f(n - 1); empty if n is not positive, NULL if n is NULL."""
    return F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).when(n <= 0, F.array().cast("array<int>")), f)
