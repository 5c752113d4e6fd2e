"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers' tokens are rows of sparse matrices over the bytes of a text. The product
of one with the other's transpose links all tokens that overlap. Where no link crosses a
byte, both tokenizers end a token there, which cuts the text into groups; the product of the
two group matrices links all tokens that share a group. The matrices are plain compressed
sparse rows, multiplied row by row (Gustavson).

Neither tokenizer merges across a single space between two words, so each distinct word of
a batch is aligned once, and a text's links are those of its words. How many documents hold
a pair of ids linked is counted over the corpus by joins on the pair; no task and no
broadcast ever holds the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize

# Bytes of text that are aligned together. Their distinct words are aligned once.
BATCH_BYTES = 4 << 20
# Words that are encoded in one call.
BLOCK_WORDS = 4000
# Products added up at once.
PRODUCTS = 1 << 20
# How a byte-level BPE of this kind cuts texts before merging.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"
_LONG_GAP = re.compile(r"\s{5000}")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Rows(NamedTuple):
    """A sparse matrix: row i holds values[starts[i]:starts[i + 1]] in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
        """From (row, column, value) entries; equal places are added up."""
        place = rows * (1 + columns.max(initial=0)) + columns
        if (steps := np.diff(place)).min(initial=0) < 0:
            order = np.argsort(place)
            rows, columns, values, steps = rows[order], columns[order], values[order], np.diff(place[order])
        first = np.flatnonzero(np.r_[True, steps != 0][:len(rows)])
        values = np.add.reduceat(values, first) if len(first) else values
        return Rows(np.searchsorted(rows[first], np.arange(n_rows + 1)), columns[first], values)

    def times(self, other: Rows) -> Rows:
        """The matrix product: each row is the sum of the other's rows that it names."""
        widths = np.diff(other.starts)[self.columns]
        ends = np.r_[0, np.cumsum(widths)]
        cost = ends[self.starts]
        parts, at, n = [], 0, len(self.starts) - 1
        while at < n:
            to = max(at + 1, int(np.searchsorted(cost, cost[at] + PRODUCTS, "right")) - 1)
            a, b = self.starts[at], self.starts[to]
            width = widths[a:b]
            entry = np.repeat(np.arange(a, b), width)
            there = np.arange(ends[a], ends[b]) - ends[entry] + other.starts[self.columns[entry]]
            row = np.repeat(np.arange(to - at), cost[at + 1:to + 1] - cost[at:to])
            parts.append(Rows.of(row, other.columns[there], self.values[entry] * other.values[there], to - at))
            at = to
        if not parts:
            return Rows(np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        sizes = np.concatenate([np.diff(p.starts) for p in parts])
        return Rows(np.r_[0, np.cumsum(sizes)], np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]))

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """The product with one column of weights."""
        sums = np.r_[0, np.cumsum(self.values * weights[self.columns])]
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def _row_numbers(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


class Aligned(NamedTuple):
    """Tokens a and b of consecutive texts, the group of each token, and the text of each group."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    text_of_group: np.ndarray


def align(a: np.ndarray, b: np.ndarray, bytes_a: np.ndarray, bytes_b: np.ndarray, text_a: np.ndarray) -> Aligned:
    """Groups of tokens that cover the same bytes; ``bytes_*`` are the tokens' lengths, which add up alike for each text."""
    n = int(bytes_a.sum())
    ones = np.ones(n, np.int64)
    tokens = Rows(np.r_[0, np.cumsum(bytes_a)], np.arange(n), ones)
    covering = Rows(np.arange(n + 1), _row_numbers(bytes_b), ones)
    overlap = tokens.times(covering)
    first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    # A group ends where the next token shares no partner with this one.
    opens = np.r_[True, first[1:] > last[:-1]][:len(a)]
    group_a = np.cumsum(opens) - 1
    group_b = np.empty(len(b), np.int64)
    group_b[overlap.columns] = group_a[_row_numbers(np.diff(overlap.starts))]
    return Aligned(a, b, group_a, group_b, text_a[opens])


class Tokenizers:
    """A byte-level BPE (in the tokenizers library's format) and a SentencePiece model, with the bytes of each token."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.first = first
        spec = json.loads(first)
        vocabulary, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        # The character that stands for each byte: printable ones for themselves, others from 256 on.
        shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [x for x in range(256) if x not in shown]
        byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        self.bytes_a = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes_a[i] = bytes(byte_of[c] for c in token)
        # Ids of such a vocabulary are in the order of its merges. Special tokens' strings are plain text.
        self.a = Encoding("first", pat_str=_PARTS, mergeable_ranks={b: i for i, b in enumerate(self.bytes_a) if b}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=second)
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = [piece(i) for i in range(len(self.b))]
        self.size_a, self.size_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))

    def _encode_gaps(self, text: str) -> list[int]:
        """The same ids from the slower library, which bears white space of any length."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.first)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids a and b of a space and each word, one after the other, how many each word has, and whether both give back its bytes.

        Words are encoded in one text, as no token reaches over the space before a word. Where a text doesn't come back
        whole, its halves are tried.
        """
        text = " " + " ".join(words.to_pylist())
        a = np.array(self._encode_gaps(text) if _LONG_GAP.search(text) else self.a.encode_ordinary(text), np.int64)
        b = np.array(self.b.encode(text[1:]), np.int64)
        ends = np.cumsum(1 + pc.binary_length(words).to_numpy().astype(np.int64))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        at_a, at_b = (np.searchsorted(x, ends) for x in (ends_a, ends_b))
        # The first vocabulary has every byte, so its tokens always give back the text.
        if b"".join([self.bytes_b[i] for i in b.tolist()]) == text.encode() and (ends_a[at_a] == ends).all() and (ends_b[at_b] == ends).all():
            return a, b, np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1), np.ones(len(words), bool)
        if len(words) == 1:
            none = np.zeros(1, np.int64)
            return none[:0], none[:0], none, none, np.zeros(1, bool)
        half = len(words) // 2
        return tuple(map(np.concatenate, zip(self.encode(words[:half]), self.encode(words[half:]))))


@lru_cache(maxsize=1)
def _tokenizers(first: str, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


def read_models(first: str, second: str) -> tuple[str, bytes]:
    """The contents of both tokenizers' files, read on the machine that plans the job."""
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        return a.read(), b.read()


def align_corpus(docs: DataFrame, models: tuple[str, bytes]) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    ``models`` holds a byte-level BPE file (a) and a SentencePiece model (b). Both encode a space and the text.
    n_links counts all pairs of an a and a b token in one group. The count of a pair of ids is the number of rows
    that hold it linked; count_sum adds it over a text's links, n_best counts the links whose count is the highest of
    their a id. groups_sha256 is the digest of the ids in groups, as ``a1,a2|b1;a3|b2``. Texts that are NULL or empty,
    or whose bytes either tokenizer changes, have no tokens: zeros and an empty digest. Repeated rows count each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packs = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(_align_batches, models=models),
        f"batch bigint, doc_ids array<{id_type}>, digests array<string>, words binary, links binary, pairs array<bigint>, n_docs array<int>"), "aligned")

    found = packs.select("batch", F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).select("batch", "p.*")
    counts = materialize(found.groupBy("pairs").agg(F.sum("n_docs").alias("count")), "pair-counts")
    first_id = F.shiftright("pairs", 32)
    # One row for each id of the first vocabulary, so it can be sent to all.
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), first_id == F.col("first_id")).select(
        "pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = found.select(F.col("batch").alias("of"), "pairs").join(judged, "pairs")
    return packs.drop("pairs", "n_docs").groupBy("batch").cogroup(back.groupBy("of")).applyInArrow(
        _add_up, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def _align_batches(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
            part = batch.slice(at, to - at)
            digests, words, links, pairs, n_docs = _align_texts(part.column(1), _tokenizers(*models))
            column = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0)),
                column(digests, pa.string()), pa.array([words], pa.binary()), pa.array([links], pa.binary()),
                column(pairs, pa.int64()), column(n_docs, pa.int32())],
                ["batch", "doc_ids", "digests", "words", "links", "pairs", "n_docs"])
            number += 1
            at = to


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at the single spaces between other characters; NULL and empty texts have no words."""
    texts = pc.fill_null(texts, "")
    odd = pc.or_(pc.match_substring_regex(texts, f"^{_SPACE}|{_SPACE}$|{_SPACE} | {_SPACE}"), pc.equal(texts, ""))
    plain = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
    rest = pa.array([_WORD_GAP.split(t) if t else [] for t in texts.filter(odd).to_pylist()], plain.type)
    order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([plain, rest]).take(pa.array(np.argsort(order)))


def _align_texts(texts: pa.Array, tokenizers: Tokenizers) -> tuple[list[str], bytes, bytes, np.ndarray, np.ndarray]:
    """Digests, the words of each text, the links of each word, and how many texts hold each linked pair."""
    lists = split_words(texts)
    lengths, coded = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().dictionary_encode()
    # Words with white space at an end stand alone, so that it never meets the space of the next.
    alone = pc.match_substring_regex(coded.dictionary, f"^{_SPACE}|{_SPACE}$").to_numpy(zero_copy_only=False)
    order = np.argsort(alone, kind="stable")
    known, joined = coded.dictionary.take(pa.array(order)), len(order) - int(alone.sum())
    cuts = [*range(0, joined, BLOCK_WORDS), *range(joined, len(order) + 1)]
    parts = [tokenizers.encode(known.slice(i, j - i)) for i, j in zip(cuts, cuts[1:])]
    nothing = (np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)
    a, b, sizes_a, sizes_b, sound = map(np.concatenate, zip(nothing, *parts))
    all_words = np.argsort(order)[coded.indices.to_numpy()] if len(order) else np.empty(0, np.int64)
    del lists, coded, known
    groups = align(a, b, tokenizers.size_a[a], tokenizers.size_b[b], _row_numbers(sizes_a))
    words = len(sound)

    # Word by pair of ids: each word's tokens a by group, times each group's tokens b.
    word_a = groups.text_of_group[groups.group_a]
    keys, row_of = np.unique(word_a << 32 | a, return_inverse=True)
    n_groups = len(groups.text_of_group)
    links = Rows.of(row_of, groups.group_a, np.ones(len(a), np.int64), len(keys)).times(
        Rows.of(groups.group_b, b, np.ones(len(b), np.int64), n_groups))
    row = _row_numbers(np.diff(links.starts))
    pairs, pair_of = np.unique((keys[row] & 0xFFFFFFFF) << 32 | links.columns, return_inverse=True)
    by_word = Rows.of(keys[row] >> 32, pair_of, links.values, words)

    # Texts with a word that doesn't come back whole have no tokens.
    ends = np.r_[0, np.cumsum(lengths)]
    whole = (lengths > 0) & (np.diff(np.r_[0, np.cumsum(~sound[all_words])][ends]) == 0)
    all_words, lengths = all_words[np.repeat(whole, lengths)], lengths * whole
    ends = np.r_[0, np.cumsum(lengths)]
    shown = np.array([*_group_texts(groups, words), ""], object)
    digests = [hashlib.sha256(";".join(shown[all_words[x:y]]).encode()).hexdigest() if y > x else ""
               for x, y in zip(ends, ends[1:])]
    del shown
    in_text = Rows.of(_row_numbers(lengths), all_words, np.ones(len(all_words), np.int64), len(lengths))
    n_docs = np.zeros(len(pairs), np.int64)
    step = 256
    for at in range(0, len(lengths), step):
        starts = in_text.starts[at:at + step + 1]
        part = Rows(starts - starts[0], in_text.columns[starts[0]:starts[-1]], in_text.values[starts[0]:starts[-1]])
        n_docs += np.bincount(part.times(by_word).columns, minlength=len(pairs))
    used = n_docs > 0
    renumbered = np.cumsum(used) - 1
    keep = used[by_word.columns]
    by_word = Rows.of(_row_numbers(np.diff(by_word.starts))[keep], renumbered[by_word.columns[keep]], by_word.values[keep], words)
    per_word = [np.bincount(x, minlength=words) for x in (word_a, groups.text_of_group[groups.group_b], groups.text_of_group)]
    return (digests, _store(lengths, all_words), _store(*per_word, np.diff(by_word.starts), by_word.columns, by_word.values),
            pairs[used], n_docs[used])


def _group_texts(groups: Aligned, words: int) -> list[str]:
    """Each word's ids in groups, as ``a1,a2|b1;a3|b2``."""
    names = np.array(list(map(str, range(1 + max(groups.a.max(initial=0), groups.b.max(initial=0))))), object)
    parts = []
    for ids, group in ((groups.a, groups.group_a), (groups.b, groups.group_b)):
        texts, ends = names[ids].tolist(), np.searchsorted(group, np.arange(len(groups.text_of_group) + 1)).tolist()
        parts.append([texts[i] if j - i == 1 else ",".join(texts[i:j]) for i, j in zip(ends, ends[1:])])
    both = [f"{x}|{y}" for x, y in zip(*parts)]
    ends = np.searchsorted(groups.text_of_group, np.arange(words + 1)).tolist()
    return [both[i] if j - i == 1 else ";".join(both[i:j]) for i, j in zip(ends, ends[1:])]


def _store(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, compressed; the low and the high bytes lie apart."""
    parts = []
    for x in arrays:
        wide = len(x) > 0 and x.max() >= 2 ** 32
        data = x.astype("<u8" if wide else "<u4")
        parts.append(np.array([len(x), data.itemsize], "<u8").tobytes() + data.view(np.uint8).reshape(-1, data.itemsize).T.tobytes())
    return zlib.compress(b"".join(parts), 1)


def _load(data: bytes) -> list[np.ndarray]:
    data, arrays, at = zlib.decompress(data), [], 0
    while at < len(data):
        n, size = np.frombuffer(data, "<u8", 2, at).tolist()
        at += 16
        plain = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n).T.copy()
        arrays.append(plain.view(f"<u{size}").reshape(n).astype(np.int64))
        at += n * size
    return arrays


def _add_up(packs: pa.Table, counts: pa.Table) -> pa.Table:
    """The sums of each text of one batch, with the corpus-wide counts of its pairs."""
    pack = {c: packs.column(c).combine_chunks() for c in packs.column_names}
    lengths, words = _load(pack["words"][0].as_py())
    n_a, n_b, n_groups, sizes, columns, values = _load(pack["links"][0].as_py())
    by_word = Rows(np.r_[0, np.cumsum(sizes)], columns, values)
    order = np.argsort(counts.column("pairs").to_numpy())
    count = counts.column("count").to_numpy()[order].astype(np.int64)
    best = counts.column("best").to_numpy()[order].astype(np.int64)
    per_word = [n_a, n_b, n_groups, by_word.weigh(np.ones(len(count), np.int64)), by_word.weigh(best), by_word.weigh(count)]
    ends = np.r_[0, np.cumsum(lengths)]
    sums = [np.diff(np.r_[0, np.cumsum(x[words])][ends]) for x in per_word]
    return pa.table([pack["doc_ids"].flatten(), *map(pa.array, sums), pack["digests"].flatten()],
                    ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])
