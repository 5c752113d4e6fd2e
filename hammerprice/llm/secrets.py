"""Secret scan: known key shapes, and strings whose characters look random.

Known shapes are key assignments, access keys and long hexadecimal runs. Other
candidates are long strings with letters: a window slides over each, and the
string is reported if the Shannon entropy of some window reaches the limit of
the string's character class. The limits are so low that hardly any random string
misses them; names, words and paths are told apart by their shape. When the window moves, only the counts of
the character that enters and of the one that leaves change the entropy's sum.

Everything is one projection of native expressions: no shuffle, no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind: pattern, group whose length counts, least length of that group. A run that is too short never
# holds a longer one, so the last two patterns ask for the length themselves.
SHAPES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# The letter that stands for a count of 0; those after it stand for 1, 2 and so on.
_ZERO = 65
# Character class of a whole candidate: pattern, least entropy of a window in bits. The first that fits counts.
# 99% of windows of uniformly random characters reach these limits: of 16, 32 (base32) and 62 different ones.
CLASSES = [(r"^[0-9A-Fa-f-]+$", 2.9), (r"^[a-z0-9_/-]+$", 3.34), (r"^[A-Z0-9_/-]+$", 3.34), (r"^", 3.64)]
# A word or a name in camel case, with a number after it. Repeated groups are possessive: others need a deep stack on long strings.
_NAME = r"[A-Z]{0,15}+[a-z]*+(?:[A-Z][a-z]++)*+[0-9]*+"
# Strings that are never secrets: UUIDs, paths, names and words, stand-ins for real values, runs of the alphabet or of digits.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^/?([a-z0-9_-]++/)++[a-z0-9_-]*+$",
    rf"^{_NAME}(?:[+/_-]++{_NAME})*+$",
    r"(?i)example|sample|placeholder|dummy|changeme|your[_-]",
    r"(?i)abcdefgh|01234567|12345678",
]


def scan_secrets(docs: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs``, each an array of spans.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    the kind's ``rank``. ``base`` holds the known shapes: leftmost matches that do
    not overlap others of their kind, in order of start, then kind. ``added`` holds
    strings of kind ``entropy``, without those that overlap a base span or match a
    pattern of ``allowed``. NULL and empty texts have no spans. Repeated rows are
    scanned alike; columns other than doc_id and text are not read.
    """
    allowed = ALLOWED if allowed is None else allowed
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = list(SHAPES)
    found = text
    for rank, kind in enumerate(kinds):
        found = _with_spans(found, kind, rank, *SHAPES[kind])
    found = _with_spans(found, "entropy", len(kinds), CANDIDATE, 0, WINDOW, keep=lambda s: (
        s.rlike("[A-Za-z]") & _looks_random(s, allowed)))
    based = found.select("doc_id", "entropy", F.array_sort(F.concat(*kinds)).alias("base"))
    return based.select("doc_id", "base", F.filter("entropy", lambda e: ~F.exists(
        "base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"]))).alias("added"))


def _with_spans(rows: DataFrame, kind: str, rank: int, pattern: str, group: int, least: int, keep=None) -> DataFrame:
    """Adds the array ``kind`` of the pattern's spans.

    The pieces between matches give their places: a match starts after all
    pieces and matches before it.
    """
    others = rows.columns
    rows = rows.withColumn("_match", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    some = F.size("_match") > 0
    value = F.when(some, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))) if group else F.when(some, F.col("_match"))
    rows = rows.withColumn("_value", value).withColumn("_piece", F.when(some, F.split("text", pattern, -1)))
    kept = lambda v: (F.char_length(v) >= least) if keep is None else (F.char_length(v) >= least) & keep(v)
    parts = F.transform(F.arrays_zip("_match", "_value", "_piece"), lambda x: F.struct(
        F.char_length(x["_piece"]).alias("gap"), F.coalesce(F.char_length(x["_match"]), F.lit(0)).alias("size"),
        F.coalesce(kept(x["_value"]), F.lit(False)).alias("kept")))
    span = lambda start, end: F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"),
                                       F.lit(kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + x["size"]).alias("at"),
        F.when(x["kept"], F.concat(acc["spans"], F.array(span(acc["at"] + x["gap"], acc["at"] + x["gap"] + x["size"]))))
        .otherwise(acc["spans"]).alias("spans")), lambda acc: acc["spans"])
    return rows.select(*others, F.when(some, walked).otherwise(none).alias(kind))


def _looks_random(s: Column, allowed: list[str]) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(s.rlike(pattern), F.lit(bits)).otherwise(limit)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | s.rlike(pattern)
    return ~suppressed & (highest_entropy(s) >= limit)


def highest_entropy(s: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` consecutive characters of ASCII text; 0 for shorter strings.

    One walk over the characters. The state holds the last ``window`` characters, and how often each ASCII
    character occurs among them, as a text with one letter per count: a step changes two of its letters.
    """
    place = lambda char: F.ascii(char) + 1
    count = lambda counts, char: F.ascii(F.substr(counts, place(char), F.lit(1))) - _ZERO
    put = lambda counts, char, n: F.overlay(counts, F.char(n + _ZERO), place(char), F.lit(1))
    # What the n-th occurrence of a character adds to the sum of n * log2(n).
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    adds = F.array(*[F.lit(b - a) for a, b in zip(terms, terms[1:])])

    def step(acc: Column, enters: Column) -> Column:
        full = F.char_length(acc["last"]) == window
        leaves = F.substr(acc["last"], F.lit(1), F.lit(1))
        gone = count(acc["counts"], leaves)
        rest = F.when(full, put(acc["counts"], leaves, gone - 1)).otherwise(acc["counts"])
        here = count(rest, enters)
        return F.struct(
            F.concat(F.when(full, F.substr(acc["last"], F.lit(2))).otherwise(acc["last"]), enters).alias("last"),
            put(rest, enters, here + 1).alias("counts"),
            (acc["total"] - F.when(full, F.get(adds, gone - 1)).otherwise(F.lit(0.0)) + F.get(adds, here)).alias("total"),
            # The sum before this step; the last one is added at the end.
            F.when(full, F.least(acc["least"], acc["total"])).otherwise(acc["least"]).alias("least"))

    start = F.struct(F.lit("").alias("last"), F.lit(chr(_ZERO) * 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(terms[-1]).alias("least"))
    return F.when(F.char_length(s) >= window, F.aggregate(F.split(s, ""), start, step, lambda acc: F.lit(
        math.log2(window)) - F.least(acc["least"], acc["total"]) / window)).otherwise(F.lit(0.0))
