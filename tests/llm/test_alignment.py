"""Token alignment against plain loops over each text's tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shoplens.llm.alignment import aligned_tokens, overlaps, piece_starts

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up rows: white space, special tokens' strings, characters that a
# tokenizer changes, bytes without a token of their own, long words.
ODD = ["", None, " ", "  a  b ", "\n\n a\tb", "<|endoftext|> x <s>y</s>", "▁a b", "plain again", "😀 é é Ａ\x00 z",
       "x" * 3000, "word " * 4000, "Don't   stop　now.", "plain again", "the cat, the hat."]


def plain(texts):
    """Each text's tokens as (A id, end), (B id, end), found byte by byte."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(c): c for c in printable}
    value |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    for text in texts:
        if not text:
            yield [], []
            continue
        sides = []
        for ids, piece in ((a.encode(" " + text).ids, lambda i: bytes(value[c] for c in a.id_to_token(i))),
                           (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                            else b.id_to_piece(i).replace("▁", " ").encode())):
            pieces = [piece(i) for i in ids]
            if b"".join(pieces) != (" " + text).encode():
                sides = [[], []]
                break
            sides.append(list(zip(ids, np.cumsum([len(p) for p in pieces]).tolist())))
        yield tuple(sides)


def expected(texts):
    rows, counts = [], Counter()
    for a, b in plain(texts):
        links, i, j, groups, first = [], 0, 0, [], (0, 0)
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = a[i][1], b[j][1]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append("|".join(",".join(str(x) for x, _ in side) for side in (a[first[0]:i], b[first[1]:j])))
                first = (i, j)
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in rows]


@settings(max_examples=200, deadline=None)
@given(a=st.sets(st.integers(1, 80)), b=st.sets(st.integers(1, 80)), step=st.integers(1, 30))
def test_pieces_of_any_size_merge_like_one_pass(a, b, step):
    a, b = (np.array(sorted(x | {81})) for x in (a, b))
    starts = piece_starts(a, b, step)
    assert set(np.diff(starts[0] + starts[1])[:-1]) <= {step}
    at_a, at_b, order, close_a, close_b = overlaps(a, b, step)
    ends = sorted({*a.tolist(), *b.tolist()})
    assert list(zip(at_a, at_b)) == [(int((a < e).sum()), int((b < e).sum())) for e in ends]
    assert (np.diff(order) > 0).all()
    assert list(zip(close_a, close_b)) == [
        (int((a <= e).sum()), int((b <= e).sum())) for e in ends if e in a and e in b]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_alignment_equals_plain_loops(spark, block_bytes):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["alpha", "the", "Übermut,", "naïve", "x=3;"]) for _ in range(rng.randrange(400)))
                   for _ in range(60)]
    docs = spark.createDataFrame([(text, i, "clash") for i, text in enumerate(texts)],
                                 "text string, doc_id long, block string").repartition(5)
    found = aligned_tokens(docs, A, B, block_bytes).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(texts)


def test_alignment_of_an_empty_table(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
