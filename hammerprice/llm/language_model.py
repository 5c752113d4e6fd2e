"""Likelihood of texts under a hidden Markov language model.

The latent states learn which words keep company: their transitions and word
distributions come from Baum-Welch steps, each of which adds up expected counts
over all partitions. The states emit symbols: a frequent word is its own symbol,
other words share the symbol of their last letters, and within such a symbol a
word has the share of its own count. So the model knows every word of the corpus,
while its tables have a fixed size. A text's likelihood is the exact scaled forward
recursion over all its words, times those shares.

Counts of frequent words travel to the tasks; those of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.batches import smaller
from hammerprice.llm.frequent import frequent_words
from hammerprice.session import materialize

STATES = 8
STEPS = 4
# Words with a symbol of their own, endings that other words share, and words whose counts travel to the tasks.
FREQUENT = 8192
ENDINGS = 256
SHIPPED = 100_000
UNSEEN = 0.1
# Training sequences are cut into pieces of this many tokens, and worked on in groups of about so many tokens.
# Each piece also reads the first token of the next, so no transition is lost.
PIECE = 128
_GROUP = 1 << 17
# Most frequent symbols whose neighbourhoods give the states a start.
_SEEDS = 256
_SYMBOLS = FREQUENT + ENDINGS


def tokens(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A-Z in lower case, cut at ASCII white space, then an empty word as its end."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten()
    flat, ends = pc.filter(flat, pc.not_equal(flat, "")), _ends(words, flat)
    n = len(ends) - 1
    order = np.full(ends[-1] + n, len(flat), np.int64)
    order[np.arange(len(flat)) + np.repeat(np.arange(n), np.diff(ends))] = np.arange(len(flat))
    padded = pa.concat_arrays([flat, pa.array([""], flat.type)])
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(n + 1), pa.int32()), padded.take(pa.array(order)))


def _ends(words: pa.ListArray, flat: pa.Array) -> np.ndarray:
    """Where each text's words end once empty ones are gone."""
    kept = np.r_[0, np.cumsum(pc.not_equal(flat, "").to_numpy(zero_copy_only=False))]
    return kept[np.r_[0, np.cumsum(words.value_lengths().to_numpy())]]


def endings(words: pa.Array) -> np.ndarray:
    """The symbol that each word shares with others: one of ``ENDINGS``, by its last two bytes."""
    data = words.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    letters = np.frombuffer(data.buffers()[2] or b"", np.uint8).astype(np.int64)
    letters = np.r_[letters, 0]
    last = np.where(ends[1:] > ends[:-1], letters[ends[1:] - 1], 0)
    before = np.where(ends[1:] > ends[:-1] + 1, letters[ends[1:] - 2], 0)
    return FREQUENT + (last * 31 + before) % ENDINGS


@dataclass
class Words:
    """The shipped words by falling count, with their counts, and the weight of each shared symbol."""

    words: pa.Array
    counts: np.ndarray
    shared: np.ndarray


def likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``held_out`` marks the rows that nothing is learnt from. ``score`` is the log10 probability of the whole text and
    its end under the hidden Markov model, ``base_score`` that under single-word counts; a word never seen has the
    weight ``UNSEEN``. ``n_known`` counts tokens seen in training. NULL and empty texts are an end alone. With
    nothing to learn from, all words are unseen. Repeated rows are scored alike.
    """
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    counts = materialize(word_counts(texts.where("NOT held_out").select("text")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(counts, SHIPPED)
    known = Words(pa.array(top.column("word").to_pylist(), pa.string()), top.column("n").to_numpy(), np.zeros(ENDINGS))
    known.shared = _shared_weights(counts, known)

    coded = materialize(encode(texts, known), "symbols")
    model = train(coded.where("NOT held_out").select("symbols"))
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rare_log"), F.count("n").alias("rare_known"))
    scored = score(coded, model).join(rare, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    base = F.col("all_log") + rare_log - F.col("n_tokens") * float(np.log10(total + UNSEEN * (kinds + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (F.col("path_log") + F.col("share_log") + rare_log).alias("score"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; the empty word stands for a text's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            yield pa.RecordBatch.from_arrays(tokens(batch.column(0)).flatten().value_counts().flatten(), ["word", "n"])

    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_weights(counts: DataFrame, known: Words) -> np.ndarray:
    """Log10 of each shared symbol's weight: the counts of all its words, seen or not."""
    frequent = known.words[:FREQUENT]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            others = batch.filter(pc.invert(pc.is_in(batch.column(0), frequent)))
            symbol = endings(others.column(0)) - FREQUENT
            sums = np.bincount(symbol, others.column(1).to_numpy(), ENDINGS).astype(float), np.bincount(symbol, minlength=ENDINGS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(ENDINGS)), pa.array(sums[0]), pa.array(sums[1].astype(float))], ["symbol", "n", "kinds"])

    weights = np.full(ENDINGS, UNSEEN)
    for symbol, n, kinds in counts.select("word", "n").mapInArrow(run, "symbol bigint, n double, kinds double").groupBy("symbol").sum("n", "kinds").collect():
        weights[symbol] = n + UNSEEN * (kinds + 1)
    return np.log10(weights)


def encode(texts: DataFrame, known: Words) -> DataFrame:
    """Each text as symbols, with the sums that shipped counts give and the words that need a join."""
    shared = texts.sparkSession.sparkContext.broadcast(known)
    names = ["row", "doc_id", "held_out", "n_tokens", "known", "all_log", "share_log", "symbols", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        logs = np.r_[np.log10(shared.value.counts + UNSEEN), 0.0]
        for batch in smaller(batches):
            lists = tokens(batch.column(2))
            coded = lists.flatten().dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, shared.value.words), len(logs) - 1).to_numpy()
            ending = endings(coded.dictionary)
            own = place < min(FREQUENT, len(logs) - 1)
            symbol = np.where(own, place, ending)
            which = coded.indices.to_numpy()
            ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            total = lambda x: np.add.reduceat(x[which], ends[:-1]) if len(ends) > 1 else np.empty(0, x.dtype)
            rare = place == len(logs) - 1
            words = coded.dictionary.take(pa.array(which[rare[which]]))
            rare_ends = np.r_[0, np.cumsum(total(rare.astype(np.int64)))]
            data = pa.py_buffer(symbol[which].astype("<u2").tobytes())
            n = len(batch)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(n)), batch.column(0), batch.column(1), pa.array(np.diff(ends)),
                pa.array(total((~rare).astype(np.int64))), pa.array(total(logs[place])),
                pa.array(total(np.where(own, 0.0, logs[place] - shared.value.shared[ending - FREQUENT]))),
                pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((2 * ends).astype(np.int32).tobytes()), data]),
                pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), words)], names)
            row += n

    return texts.mapInArrow(run, f"row bigint, doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, "
                                 "known bigint, all_log double, share_log double, symbols binary, rare array<string>")


@dataclass
class Markov:
    """Start, transition and emission probabilities; ``emit`` has a row for each symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def of_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Markov:
        """From expected counts, with a little of the overall distribution in each state."""
        usual = (emit.sum(1) + UNSEEN) / (emit.sum() + UNSEEN * len(emit))
        emit = emit + 10 * usual[:, None]
        start, move = start + 1, move + 1
        return Markov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def expected(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, opens: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
        """Expected counts of sequences: emissions, then transitions, then starts, with a column for each state.

        Starts count only for sequences that open a text. The last token of one that goes on is counted with the next.
        """
        n, active = int(sizes.sum()), _active(sizes)
        first = np.r_[0, np.cumsum(active)]
        flat = np.concatenate([symbols[starts[:a] + t] for t, a in enumerate(active)])
        emit = self.emit[flat]
        ahead, scale = np.empty((n, len(self.start))), np.empty(n)
        for t, a in enumerate(active):
            here = slice(first[t], first[t] + a)
            ahead[here] = (ahead[first[t - 1]:first[t - 1] + a] @ self.move if t else self.start) * emit[here]
            scale[here] = ahead[here].sum(1)
            ahead[here] /= scale[here, None]
        moves = np.zeros_like(self.move)
        state = ahead.copy()
        back = np.ones((0, len(self.start)))
        for t in range(len(active) - 1, 0, -1):
            a = active[t]
            here = slice(first[t], first[t] + a)
            full = np.ones((a, len(self.start)))
            full[:len(back)] = back
            state[here] *= full
            weighted = emit[here] * full / scale[here, None]
            before = ahead[first[t - 1]:first[t - 1] + a]
            moves += before.T @ weighted
            back = weighted @ self.move.T
        state[:len(back)] *= back
        opening = state[:len(opens)][opens].sum(0)
        state[first[sizes[goes_on] - 1] + np.flatnonzero(goes_on)] = 0
        emitted = np.stack([np.bincount(flat, column, _SYMBOLS) for column in state.T], 1).astype(float)
        return np.vstack([emitted, moves * self.move, opening])

    def log_likelihood(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 probability of whole sequences, given from the longest to the shortest."""
        result = np.zeros(len(sizes))
        ahead = None
        for t, a in enumerate(_active(sizes)):
            ahead = (self.start if ahead is None else ahead[:a] @ self.move) * self.emit[symbols[starts[:a] + t]]
            scale = ahead.sum(1)
            result[:a] += np.log10(scale)
            ahead /= scale[:, None]
        return result


def _active(sizes: np.ndarray) -> np.ndarray:
    """How many sequences, sorted from the longest, reach each step."""
    longest = int(sizes[0]) if len(sizes) else 0
    return len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), "right")


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a batch and where each text ends."""
    sizes = pc.binary_length(column).to_numpy() // 2
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64), np.r_[0, np.cumsum(sizes)]


def train(coded: DataFrame, states: int = STATES, steps: int = STEPS) -> Markov:
    """Baum-Welch over all sequences (column ``symbols``); each step sums expected counts over the partitions."""
    model = _first_model(coded, states)
    columns = [f"s{k}" for k in range(states)]
    schema = ", ".join(["id int", *[f"{c} double" for c in columns]])
    for _ in range(steps):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((_SYMBOLS + states + 1, states))
            for batch in smaller(batches):
                symbols, ends = _sequences(batch.column(0))
                pieces = -(-np.diff(ends) // PIECE)
                starts = np.repeat(ends[:-1], pieces) + PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                rest = np.repeat(ends[1:], pieces) - starts
                sizes, opens, goes_on = np.minimum(PIECE + 1, rest), starts == np.repeat(ends[:-1], pieces), rest > PIECE
                order = np.argsort(-sizes, kind="stable")
                for at in range(0, len(order), _GROUP // PIECE):
                    part = order[at:at + _GROUP // PIECE]
                    total += shared.value.expected(symbols, starts[part], sizes[part], opens[part], goes_on[part])
            seen = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, total[seen].T)], ["id", *columns])

        sums = coded.mapInArrow(run, schema).groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        counts = np.zeros((_SYMBOLS + states + 1, states))
        counts[sums.column("id").to_numpy()] = np.stack([sums.column(c).to_numpy() for c in columns], 1)
        model = Markov.of_counts(counts[-1], counts[_SYMBOLS:-1], counts[:_SYMBOLS])
    return model


def _first_model(coded: DataFrame, states: int) -> Markov:
    """States that start from groups of frequent symbols with like neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, single = np.zeros(_SEEDS * _SEEDS), np.zeros(_SYMBOLS)
        for batch in smaller(batches):
            symbols, ends = _sequences(batch.column(0))
            single += np.bincount(symbols, minlength=_SYMBOLS)
            inner = np.ones(len(symbols), bool)
            inner[ends[1:] - 1] = False
            left, right = symbols[inner], symbols[np.flatnonzero(inner) + 1]
            both = (left < _SEEDS) & (right < _SEEDS)
            pairs += np.bincount(left[both] * _SEEDS + right[both], minlength=_SEEDS * _SEEDS)
        counts = np.r_[single, pairs]
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["id", "n"])

    sums = coded.mapInArrow(run, "id int, n double").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SYMBOLS + _SEEDS * _SEEDS)
    counts[sums.column("id").to_numpy()] = sums.column("n").to_numpy()
    single, pairs = counts[:_SYMBOLS], counts[_SYMBOLS:].reshape(_SEEDS, _SEEDS)
    near = np.sqrt(pairs + pairs.T)
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    # Centres far from each other, then a few rounds of k-means.
    centres = near[:1]
    while len(centres) < states:
        centres = np.vstack([centres, near[np.argmin((near @ centres.T).max(1) - near.any(1))]])
    for _ in range(10):
        group = np.argmax(near @ centres.T, 1)
        centres = np.stack([near[group == k].sum(0) if (group == k).any() else centres[k] for k in range(states)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    weight = np.full((_SYMBOLS, states), 1 / states)
    weight[:_SEEDS] = 0.2 / states + 0.8 * (group[:, None] == np.arange(states))
    move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return Markov.of_counts(np.zeros(states), move * max(1.0, single.sum()) / states, single[:, None] * weight)


def score(coded: DataFrame, model: Markov) -> DataFrame:
    """The rows of ``encode`` without their symbols, with ``path_log``: log10 probability of the symbols."""
    shared = coded.sparkSession.sparkContext.broadcast(model)
    kept = ["row", "doc_id", "held_out", "n_tokens", "known", "all_log", "share_log"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            symbols, ends = _sequences(batch.column(len(kept)))
            sizes = np.diff(ends)
            order = np.argsort(-sizes, kind="stable")
            found = np.empty(len(sizes))
            found[order] = shared.value.log_likelihood(symbols, ends[:-1][order], sizes[order])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*kept, "path_log"])

    rows = coded.select(*kept, "symbols")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, path_log double")
