"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The corpus' frequent words are encoded once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the outputs along a word's
path add up to its place in a table of id sequences. Executors memory-map the
compiled lexicon, so all Python workers of a machine share it. Words outside it
are merged by the vocabulary's own rules, so every text gets exactly its ids.

Vocabulary files are those of the ``tokenizers`` library: BPE over byte
characters with a suffix that marks word ends, after Unicode composition (NFC)
and lower-casing, with white space dropped.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hammerprice.llm.batches import smaller
from hammerprice.llm.frequent import frequent_words
from hammerprice.session import materialize, scratch_path

# Words compiled into the lexicon, at most: the most frequent of the corpus. All others are merged, with the same ids.
LEXICON_WORDS = 100_000
# Bytes from which a piece is merged with a queue.
_LONG_PIECE = 48


class Vocabulary:
    """Merge rules, ids and the way texts are cut into words, from one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.ids = ids
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank_of = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        keys = np.fromiter(self.rank_of, np.int64, len(self.rank_of))
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.fromiter(self.rank_of.values(), np.int64, len(keys))[order]
        self.merged_ids = np.array(self.merged, np.int64)
        parts = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        chars = _byte_characters()
        self.inner = [ids[c] for c in chars]
        self.last = [ids[c + self.suffix] for c in chars]
        self.inner_ids, self.last_ids = np.array(self.inner), np.array(self.last)
        self.file = text

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are merged on their own; special tokens stand for themselves."""
        if "<" not in text or not self.specials.search(text):
            return self._plain(text)
        parts = self.specials.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Character by character, so that a capital sigma at a word's end has one lower case.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return [text] if text.isascii() and text.isalpha() else self.words.findall(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if _has_new_letters(text):
            return _library(self.file).encode(text, add_special_tokens=False).ids
        return [i for piece in self.split(text) for i in self.merge(piece)]

    def encode_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words, one after the other, and how many each has.

        Ordinary words are merged together, one step of all of them at a time. Long ones and those with special tokens
        or with characters newer than Python's tables are encoded on their own.
        """
        pieces, owners, alone = [], [], {}
        for i, word in enumerate(words):
            if word.isascii() and len(word) <= _LONG_PIECE:
                if word.isalpha():
                    pieces.append(word.lower())
                    owners.append(i)
                    continue
                parts = self.split(word)
            else:
                parts = self.split(word)
                if any(len(x) * 4 > _LONG_PIECE and len(x.encode()) > _LONG_PIECE for x in parts) or _has_new_letters(word):
                    alone[i] = self.encode(word)
                    continue
            if "<" in word and not self.special.keys().isdisjoint(parts):
                alone[i] = self.encode(word)
                continue
            pieces += parts
            owners += [i] * len(parts)
        ids, piece = self._merge_all(pieces)
        owner = np.array(owners, np.int64)[piece]
        if alone:
            ids = np.r_[ids, np.array([x for found in alone.values() for x in found], np.int64)]
            owner = np.r_[owner, np.repeat(list(alone), list(map(len, alone.values())))].astype(np.int64)
            order = np.argsort(owner, kind="stable")
            ids, owner = ids[order], owner[order]
        return ids, np.bincount(owner, minlength=len(words))

    def _merge_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and the piece of each id: in every step, each piece merges its first pair of lowest rank."""
        data = [x.encode() for x in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        letters = np.frombuffer(b"".join(data), np.uint8)
        ids, piece = self.inner_ids[letters], np.repeat(np.arange(len(pieces)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last_ids[letters[ends]]
        never = len(self.merged)

        def ranks_at(at: np.ndarray) -> np.ndarray:
            """The rank of the pair that starts at each place."""
            after = np.minimum(at + 1, len(ids) - 1)
            keys = ids[at] << 32 | ids[after]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            return np.where((self.pair_keys[found] == keys) & (piece[at] == piece[after]) & (at < after), self.pair_ranks[found], never)

        ranks, done = ranks_at(np.arange(len(ids))), []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lengths = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(ranks, starts)
            best = np.repeat(lowest, lengths)
            if (over := best == never).any():
                done.append((ids[over], piece[over]))
                ids, piece, ranks, best = ids[~over], piece[~over], ranks[~over], best[~over]
                if not len(ids):
                    break
            hits = np.flatnonzero(ranks == best)
            hits = hits[np.r_[True, piece[hits[1:]] != piece[hits[:-1]]]]
            ids[hits] = self.merged_ids[ranks[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            ids, piece, ranks = ids[keep], piece[keep], ranks[keep]
            hits -= np.arange(len(hits))
            near = np.r_[hits, np.maximum(hits - 1, 0)]
            ranks[near] = ranks_at(near)
        ids, piece = (np.concatenate(x) for x in zip((ids, piece), *done))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]

    def merge(self, piece: str) -> list[int]:
        """The ids of a piece by the merge rules: always the first pair of lowest rank."""
        if piece in self.special:
            return [self.special[piece]]
        data = piece.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        if len(ids) > _LONG_PIECE:
            return self._merge_long(ids)
        find, never = self.rank_of.get, len(self.merged)
        ranks = [find(a << 32 | b, never) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            i = ranks.index(rank)
            ids[i:i + 2] = [new] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << 32 | new, never)
            if i < len(ranks):
                ranks[i] = find(new << 32 | ids[i + 1], never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, for pieces of any length."""
        n, find = len(ids), self.rank_of.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i in range(n - 1) if (rank := find(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or find(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (next_rank := find(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(queue, (next_rank, a))
        return [i for i in ids if i >= 0]


def _has_new_letters(text: str) -> bool:
    """Whether Python's tables lack one of the characters, so that its lower case isn't known here."""
    return not text.isprintable() and any(unicodedata.category(c) == "Cn" for c in text)


def _byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, others from 256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


class Lexicon:
    """A compiled lexicon: flat arrays of a minimal acyclic transducer and the id sequences it points to."""

    def __init__(self, data: np.ndarray):
        ends = np.cumsum(np.r_[4, data[:4]])
        self.arcs, self.targets, self.starts, self.ids = (data[a:b] for a, b in zip(ends, ends[1:]))

    @staticmethod
    def compile(entries: list[tuple[bytes, list[int]]]) -> np.ndarray:
        """Arrays for (word, ids) entries in the order of their words, each word once.

        An arc's key is state * 257 + byte, with 256 for the end of a word; its target holds the next state
        and the number of words that come before those behind the arc.
        """
        known: dict[tuple, int] = {}
        words_below: list[int] = []
        arcs: list[tuple[int, int]] = []

        def close(node: list[tuple[int, int]]) -> int:
            """The number of a finished state; equal states are one."""
            key = tuple(node)
            if key not in known:
                known[key] = state = len(known)
                before = 0
                for byte, target in node:
                    arcs.append((state * 257 + byte, target << 32 | before))
                    before += 1 if byte == 256 else words_below[target]
                words_below.append(before)
            return known[key]

        path: list[list[tuple[int, int]]] = [[]]
        previous = b""

        def shorten(depth: int) -> None:
            while len(path) > depth + 1:
                state = close(path.pop())
                path[-1].append((previous[len(path) - 1], state))

        for word, _ in entries:
            shorten(len(os.path.commonprefix([previous, word])))
            path.extend([] for _ in range(len(word) + 1 - len(path)))
            path[-1].append((256, 0))
            previous = word
        shorten(0)
        close(path[0])  # the start, always the last state
        arcs.sort()
        lengths = [len(ids) for _, ids in entries]
        parts = [[a for a, _ in arcs], [t for _, t in arcs], np.cumsum([0, *lengths]), [i for _, ids in entries for i in ids]]
        return np.concatenate([np.array([len(p) for p in parts]), *[np.asarray(p, np.int64) for p in parts]]).astype(np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words advance together."""
        found = np.full(len(words), -1)
        if len(self.starts) < 2 or not words:
            return found
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data])
        letters = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        alive = np.arange(len(words))
        state = np.full(len(words), self.arcs[-1] // 257)
        place = np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            over = sizes[alive] == step
            letter = np.where(over, 256, letters[np.minimum(begin[alive] + step, len(letters) - 1)])
            key = state * 257 + letter
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[at] == key
            target = self.targets[at]
            place += target & 0xFFFFFFFF
            found[alive[known & over]] = place[known & over]
            go = known & ~over
            alive, state, place = alive[go], target[go] >> 32, place[go]
            step += 1
        return found


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file on the machine that plans the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _library(text: str) -> Tokenizer:
    return Tokenizer.from_str(text)


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs between ASCII white space of each text; no token reaches over such a gap."""
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, 5000):
            counts = split_words(batch.column(0)).flatten().value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(docs: DataFrame, vocabulary: str, size: int = LEXICON_WORDS) -> str:
    """Compiles the corpus' most frequent words and ships the file to all executors; returns its name."""
    spark = docs.sparkSession
    data = Lexicon.compile([])
    if size:
        # Words seen once save nothing.
        counts = materialize(word_counts(docs).where("n > 1"), "word-counts")
        words = frequent_words(counts, size).column("word").to_pylist()
        rules = _vocabulary(vocabulary)
        data = Lexicon.compile([(w.encode(), rules.encode(w)) for w in sorted(words, key=str.encode)])
    path = f"{scratch_path(spark, 'lexicon')}-{uuid.uuid4().hex[:8]}.npy"
    store, inside = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    store.create_dir(os.path.dirname(inside))
    with store.open_output_stream(inside) as out:
        np.save(out, data)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids) for every row: the token ids of its whole text, as the vocabulary's own library gives them.

    ``vocabulary`` is the text of the vocabulary file. NULL and empty texts have no ids. The strings of special
    tokens in a text become those tokens; none are added. Repeated rows are encoded alike. Columns other than
    doc_id and text are not read.
    """
    lexicon = compile_lexicon(docs, vocabulary, lexicon_words)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, vocabulary=vocabulary, lexicon=lexicon), f"doc_id {_id_type(docs)}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text) for rows (doc_id, ids): the tokens of the ids, separated by spaces.

    Special tokens stay. NULL and empty ids give an empty text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, vocabulary=vocabulary), f"doc_id {_id_type(encoded)}, ids array<int>, text string")


def round_trip(docs: DataFrame, vocabulary: str, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
               columns: str = "ids array<int>, text string", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encodes and decodes in one pass: (doc_id, ids, text), or the doc_id and ``columns`` that ``then`` makes of such batches."""
    lexicon = compile_lexicon(docs, vocabulary, lexicon_words)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: then(_decode(_encode(batches, vocabulary, lexicon), vocabulary)), f"doc_id {_id_type(docs)}, {columns}")


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of given lengths, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str, lexicon: str) -> Iterator[pa.RecordBatch]:
    rules = _vocabulary(vocabulary)
    frequent = Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r"))
    for batch in smaller(batches):
        texts = split_words(batch.column(1))
        words = texts.flatten().dictionary_encode()
        known = words.dictionary.to_pylist()
        place = frequent.find(known)
        merged, sizes = rules.encode_all([known[i] for i in np.flatnonzero(place < 0).tolist()])
        # The ids of all distinct words: those of the lexicon, then the merged ones.
        lengths = np.zeros(len(known), np.int64)
        stored = place[place >= 0]
        lengths[place >= 0], lengths[place < 0] = frequent.starts[stored + 1] - frequent.starts[stored], sizes
        table = np.r_[frequent.ids[_runs(frequent.starts[stored], lengths[place >= 0])], merged].astype(np.int32)
        order = np.r_[np.flatnonzero(place >= 0), np.flatnonzero(place < 0)]
        starts = np.zeros(len(known), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        which = words.indices.to_numpy()
        ends = np.r_[0, np.cumsum(lengths[which])]
        ids = table[_runs(starts[which], lengths[which])]
        rows = np.r_[0, np.cumsum(texts.value_lengths().to_numpy())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(ids))], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = pa.array(_vocabulary(vocabulary).tokens)
    for batch in smaller(batches):
        ids = batch.column(1)
        ends = np.r_[0, np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())]
        texts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(ids.flatten()))
        yield pa.RecordBatch.from_arrays([batch.column(0), ids, pc.binary_join(texts, " ")], ["doc_id", "ids", "text"])
