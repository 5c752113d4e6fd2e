"""SimHash near-duplicates through an inverted index of byte positions.

Every document gets a 64-bit fingerprint: each shingle of words is hashed, and
a bit is set if more than half of the hashes have it. Two documents are linked
if their fingerprints differ in at most ``max_bits`` bits.

Such fingerprints differ in at most ``max_bits`` of their eight bytes, so they
share at least ``8 - max_bits`` bytes at the same positions. The index lists
distinct fingerprints by four positional bytes at a time. Its fourteen choices
of four positions are those whose numbers have exclusive-or zero: they leave
out every choice of three positions once, so a pair that differs in up to three
bytes meets in a list. Within a list, the shared positional bytes of a pair are
tallied, pairs below the guaranteed minimum are dropped, and the others are
verified on their bits.

A list emits links that connect its members, not all pairs, and copies count as
one fingerprint, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hammerprice.llm.components import component_roots
from hammerprice.session import materialize

SEED = 42
MAX_BITS = 3
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
# Lists up to this length are compared at once with all others of a batch; longer ones on their own.
SHORT_LIST = 16
# Hashes whose bits are counted at a time.
_BLOCK = 1 << 15


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each row's whole text as a signed 64-bit integer.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    text of fewer words than a shingle has one shingle, all its words; a text
    without words, or NULL, has fingerprint zero.
    """
    rows = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return rows.mapInArrow(run, f"doc_id {id_type}, bits bigint")


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        block = hashes[at:at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    row's own included; ``fingerprint`` has 16 lower-case hex digits. Documents
    without words share fingerprint zero and are linked like any others. Rows
    with a NULL doc_id take part; a component of such rows alone has NULL as its
    id. Columns other than doc_id and text are not read. An empty table gives
    an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}, not {max_bits}")
    prints = materialize(simhash_fingerprints(docs, shingle_words), "fingerprints")
    classes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = component_roots(fingerprint_links(classes.select("bits"), max_bits))
    rooted = classes.join(roots, classes.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other."""
    entries = [F.struct(F.lit(i).cast("int").alias("slot"), F.col("bits").bitwiseAND(F.lit(_mask(p))).alias("part"))
               for i, p in enumerate(POSITIONS)]
    index = distinct_bits.select("bits", F.explode(F.array(*entries)).alias("e")).select("e.slot", "e.part", "bits")
    lists = index.repartition("slot", "part").sortWithinPartitions("slot", "part")
    return lists.mapInArrow(partial(_links_of_lists, max_bits=max_bits), "a bigint, b bigint").distinct()


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _links_of_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Reads lists one after the other; the last list of a batch may go on in the next."""
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
        if not rows.shape[1]:
            continue
        open_list = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
        yield _link_batch(rows[:, ~open_list], max_bits)
        rest = rows[:, open_list]
    yield _link_batch(rest, max_bits)


def _link_batch(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    slot, part, bits = rows
    n = len(bits)
    starts = np.flatnonzero(np.r_[True, (slot[1:] != slot[:-1]) | (part[1:] != part[:-1])]) if n else np.empty(0, int)
    sizes = np.diff(np.r_[starts, n])
    of_list = np.repeat(np.arange(len(starts)), sizes)
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    left, right = [], []
    for gap in range(1, SHORT_LIST):
        i = np.flatnonzero(short[:n - gap] & (of_list[gap:] == of_list[:n - gap])) if n > gap else np.empty(0, int)
        if not len(i):
            break
        i = i[near(bits[i], bits[i + gap], max_bits)]
        left.append(bits[i])
        right.append(bits[i + gap])
    for k in np.flatnonzero(sizes > SHORT_LIST):
        a, b = connect(bits[starts[k]:starts[k] + sizes[k]], max_bits)
        left.append(a)
        right.append(b)
    columns = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (left, right)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Count filter on shared positional bytes, then the bits of the pairs that pass."""
    differ = np.atleast_1d(np.bitwise_xor(a, b))
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    found = shared >= 8 - max_bits
    found[found] = np.bitwise_count(differ[found].view(np.uint64)) <= max_bits
    return found


def connect(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a long list: each member is reached once, from a member near it."""
    unseen, left, right = bits, [], []
    while len(unseen):
        waiting, unseen = [unseen[:1]], unseen[1:]
        while waiting and len(unseen):
            group = waiting.pop()
            for x in group:
                found = near(unseen, x, max_bits)
                if found.any():
                    left.append(np.full(found.sum(), x))
                    right.append(unseen[found])
                    waiting.append(unseen[found])
                    unseen = unseen[~found]
                if not len(unseen):
                    break
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)
