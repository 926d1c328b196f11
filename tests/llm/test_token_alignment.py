"""Token alignment against a plain comparison of token ends, and odd rows."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cdmforge.llm import token_alignment
from cdmforge.llm.token_alignment import TokenPair, align_tokens

from .plain import sha256


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


TEXTS = ["Two words.", "naïve façade, 12345 items", "  wide   spaces \n\n and\ttabs ", "漢字かな交じり文 🙂🙂", "<|endoftext|> <s> plain",
         "a" * 3000, "=" * 700 + "-" * 333, "it's we'll  x", " ", "\n", "one two three " * 900, "x \ny", "tail "]


def plain(texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    table = TokenPair(*(open(f, "rb").read() for f in files))
    aligned, held = [], Counter()
    for text in texts:
        sides = [(a.encode(" " + text).ids, table.bytes_a), (b.encode(text), table.bytes_b)] if text else []
        if not text or any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in sides):
            aligned.append(None)
            continue
        ends = [list(accumulate(len(t[i]) for i in ids)) for ids, t in sides]
        groups, before = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, end in zip(ids, own) if before < end <= cut] for (ids, _), own in zip(sides, ends)])
            before = cut
        links = Counter((x, y) for own, other in groups for x in own for y in other)
        held.update(links.keys())
        aligned.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for row in aligned:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        groups, links = row
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
                    sum(n for pair, n in links.items() if held[pair] == best[pair[0]]),
                    sum(n * held[pair] for pair, n in links.items()),
                    sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))))
    return out


@pytest.mark.parametrize("frequent, stride", [(1 << 19, 512), (5, 16)])
def test_equals_a_plain_comparison(spark, files, monkeypatch, frequent, stride):
    monkeypatch.setattr(token_alignment, "STRIDE", stride)
    docs = spark.createDataFrame(list(enumerate(TEXTS + TEXTS[:2])), "doc_id int, text string")
    got = align_tokens(docs, *files, frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain(TEXTS + TEXTS[:2], files)


def test_odd_rows(spark, files):
    rows = [(None, "a b", 1), (None, "a b", 1), (1, None, 1), (2, "", 1), (3, "lower ▁ block", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, pairs int")
    got = sorted((r.doc_id or 0, r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum) for r in align_tokens(docs, *files).collect())
    assert got == [(0, 2, 2, 2, 2, 4)] * 2 + [(i, 0, 0, 0, 0, 0) for i in (1, 2, 3)]
    assert align_tokens(docs.limit(0), *files).count() == 0
