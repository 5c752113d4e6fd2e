"""Toxicity scores from two character models with Kneser-Ney smoothing.

One model is learnt from the words of toxic documents, one from those of ordinary
documents. Both discount their counts and pass the rest on to the same backoff
counts, so a rare or inflected expression is judged by the parts that it shares
with known ones. A word's evidence is the difference of its two log-likelihoods,
divided by its length; a document is as toxic as its most toxic word, so a long
text doesn't hide an insult. A logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.batches import smaller

# Letters of an n-gram, and how much of each count is passed on.
ORDER = 6
DISCOUNT = 0.75
# The models are learnt from at most about this many labelled documents.
SAMPLE_ROWS = 40_000
THRESHOLD = 0.3
# Evidence where there are no words: lower than that of any word.
NOTHING = -10.0
_NAMES = ["gram", "toxic", "ordinary"]


def word_table(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and all words: lower-cased ASCII, cut at white space and ASCII punctuation."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    words = pc.split_pattern_regex(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return words.value_lengths().to_numpy(), words.flatten()


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of words as integers, and how many each word has.

    A word is its UTF-8 bytes after ``ORDER - 1`` blanks and before one, so that its first letters have a context too.
    """
    pad = b" " * (ORDER - 1)
    data = [w.encode() for w in words]
    sizes = np.fromiter(map(len, data), np.int64, len(data)) + 1
    letters = np.frombuffer(pad + pad.join(d + b" " for d in data), np.uint8).astype(np.int64)
    packed = np.zeros(max(0, len(letters) - ORDER + 1), np.int64)
    for i in range(ORDER):
        packed = packed << 8 | letters[i:len(letters) - ORDER + 1 + i]
    # Those that begin in a word's blanks or letters; the others reach into the next word.
    starts = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return packed[np.repeat(starts, sizes) + within], sizes


class Model:
    """What the two models say about n-grams, as sorted tables that fit into a task."""

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], np.stack([toxic, ordinary])[:, order].astype(float)
        shared = _continuation(grams)
        self.contexts, context = np.unique(grams >> 8, return_inverse=True)
        totals = np.stack([np.bincount(context, c, len(self.contexts)) for c in counts])
        kinds = np.stack([np.bincount(context, c > 0, len(self.contexts)) for c in counts])
        passed = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        likely = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[:, context] + passed[:, context] * shared
        self.grams, self.evidence = grams, np.log(likely[0] / likely[1])
        self.unseen = np.log(passed[0] / passed[1])
        self.slope, self.offset = 1.0, 0.0

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """Difference of the toxic and the ordinary log-likelihood of each word, over its length."""
        if not words or not len(self.grams):
            return np.full(len(words), NOTHING)
        grams, sizes = ngrams(words)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        seen = self.grams[at] == grams
        rest = grams >> 8
        back = np.minimum(np.searchsorted(self.contexts, rest), len(self.contexts) - 1)
        known = self.contexts[back] == rest
        evidence = np.where(seen, self.evidence[at], np.where(known, self.unseen[back], 0.0))
        return np.where(sizes > 1, np.add.reduceat(evidence, np.cumsum(sizes) - sizes) / sizes, NOTHING)

    def document_evidence(self, texts: pa.Array) -> np.ndarray:
        """The evidence of each text's most toxic word; ``NOTHING`` for texts without words."""
        lengths, words = word_table(texts)
        coded = words.dictionary_encode()
        of_word = self.word_evidence(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        return np.maximum.reduceat(of_word, np.cumsum(lengths) - lengths) if len(lengths) else np.empty(0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the logistic curve by Newton's method, with a weak pull to 0.

        Three ordinary documents without evidence are added, so that with few labels, or none, texts pass.
        """
        evidence, toxic = np.r_[evidence, np.zeros(3)], np.r_[toxic, np.zeros(3)]
        x = np.stack([evidence, np.ones(len(evidence))], 1)
        beta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (toxic - p) - [1e-3 * beta[0], 1e-3 * beta[1]]
            beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        self.slope, self.offset = max(0.0, float(beta[0])), float(beta[1])


def _continuation(grams: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last letter after its shorter context, from the shared counts.

    A shorter n-gram counts once for each different letter before it.
    """
    result = np.full(len(grams), 1 / 256)
    for length in range(1, ORDER):
        own = grams & (1 << 8 * length) - 1
        longer = np.unique(grams & (1 << 8 * (length + 1)) - 1)
        kinds, counts = np.unique(longer & (1 << 8 * length) - 1, return_counts=True)
        contexts, of = np.unique(kinds >> 8, return_inverse=True)
        totals, distinct = np.bincount(of, counts), np.bincount(of)
        at = np.searchsorted(kinds, own)
        c = of[at]
        result = (np.maximum(counts[at] - DISCOUNT, 0) + DISCOUNT * distinct[c] * result) / totals[c]
    return result


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from documents (doc_id, text) and their labels (doc_id, toxic); labels other than 0 and 1 don't count.

    About ``sample_rows`` labelled documents are used, chosen by a hash of their ids; all if there are fewer. Three
    quarters give the counts, the others the logistic curve. Each word counts once per document.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).alias("draw")
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = F.col("draw") < int(min(1.0, sample_rows / max(1, known.count())) * (1 << 20))
    rows = docs.select("doc_id", "text", draw).where(drawn).join(
        known.select("*", draw).where(drawn).drop("draw"), "doc_id").select("text", "toxic", "draw")
    counted = rows.where("draw % 4 != 0").mapInArrow(_count_grams, "gram bigint, toxic bigint, ordinary bigint")
    counts = counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    model = Model(*[counts.column(n).to_numpy() for n in _NAMES])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.document_evidence(batch.column(0))), batch.column(1)], ["evidence", "toxic"])

    judged = rows.where("draw % 4 = 0").select("text", "toxic").mapInArrow(judge, "evidence double, toxic int").toArrow()
    model.calibrate(judged.column("evidence").to_numpy(), judged.column("toxic").to_numpy())
    return model


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for toxic in (1, 0):
            lengths, words = word_table(batch.column(0).filter(pc.equal(batch.column(1), toxic)))
            coded = words.dictionary_encode()
            # Each pair of a document and a word once.
            pairs = np.unique(np.repeat(np.arange(len(lengths)), lengths) << 32 | coded.indices.to_numpy())
            documents = np.bincount(pairs & 0xFFFFFFFF, minlength=len(coded.dictionary))
            grams, sizes = ngrams(coded.dictionary.to_pylist())
            parts.append((grams, np.repeat(documents, sizes)))
        grams, of = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        split = len(parts[0][0])
        sums = [np.bincount(of[s], n, len(grams)).astype(np.int64) for s, (_, n) in zip((slice(split), slice(split, None)), parts)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams, *sums)], _NAMES)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is toxic.

    NULL and empty texts are not toxic. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            found = shared.value.probability(shared.value.document_evidence(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
