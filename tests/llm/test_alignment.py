"""Token alignment of two tokenizers against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hammerprice.llm import alignment, jobs


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.read_models(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(text, models):
    """Ids of both tokenizers between the bytes where both end a token; None if one changes the text."""
    first, second = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    first.encode_special_tokens = True
    own = alignment.Tokenizers(*models)
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if b"".join(own.bytes_b[i] for i in b) != (" " + text).encode():
        return None
    ends = [dict(zip(np.cumsum([len(table[i]) for i in ids]).tolist(), range(1, len(ids) + 1))) for ids, table in ((a, own.bytes_a), (b, own.bytes_b))]
    cuts = [(0, 0), *[(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]


def test_alignment_matches_a_walk_over_both_token_lists(spark, texts, models):
    # Made-up texts with odd white space, special tokens' strings and characters that stand for others.
    odd = {100: " two  spaces\n\nand a tab\there ", 101: "nbsp  next  wide", 102: "<|endoftext|> </s> <0x41>", 103: "a ▁ b",
           104: "nul \x00 byte", 105: " ", 106: "\n", 107: "日本語のテキスト and 🎉🎉", 108: "x" * 3000 + " " * 6000 + "y", 109: texts[5]}
    rows = {**texts, **odd}
    found = {i: plain_groups(t, models) if t else None for i, t in rows.items()}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in found.items() if g}
    count = Counter(p for x in links.values() for p in x)
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a in {a for a, _ in count}}
    expected = {}
    for i, groups in found.items():
        if not groups:
            expected[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[i] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links[i].values()),
            sum(n for p, n in links[i].items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in links[i].items()),
            hashlib.sha256(shown.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows.items()], "doc_id bigint, text string, pairs string, batch int").repartition(3)
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align_corpus(docs, models).collect()} == expected
    assert expected[103][-1] == "" != expected[102][-1]


def test_no_documents(spark, no_docs, models):
    assert alignment.align_corpus(no_docs, models).collect() == []


def test_job_returns_one_row_per_document(spark, small):
    rows = jobs.aligned_tokens(spark, small)
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert rows.count() == spark.read.parquet(os.path.join(small, "documents.parquet")).count()


def test_sparse_products_match_dense_ones():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, (7, 9)) * (rng.random((7, 9)) < 0.4), rng.integers(0, 3, (9, 5)) * (rng.random((9, 5)) < 0.4)
    rows = lambda x: alignment.Rows.of(*np.nonzero(x), x[np.nonzero(x)], len(x))
    product = rows(a).times(rows(b))
    dense = np.zeros((7, 5), int)
    for i in range(7):
        dense[i, product.columns[product.starts[i]:product.starts[i + 1]]] = product.values[product.starts[i]:product.starts[i + 1]]
    assert (dense == a @ b).all()
    assert (rows(a).weigh(np.arange(9)) == a @ np.arange(9)).all()
