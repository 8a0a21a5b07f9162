"""Packing and token files against plain encoding of each text."""

import os
import random
import zlib
from glob import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shoplens.llm.packing import best_fit_plan, encoded_pieces, placed, sequences
from shoplens.llm.token_files import read_token_files, write_token_files
from shoplens.llm.tokens import Encoder, with_ids_crc32

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json")]
# Made-up rows with odd white space, a special token's string and no words.
ODD = ["", None, " ", "\n\n a  b \t", "Don't   stop　now\x1c.x\x85 é́", "<|endoftext|> x",
       "1234 km/h ... !!", "İΣ Σ a  b", "x" * 3000, "word " * 5000]


def plain(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    return [(Encoder(path, 7), plain(path)) for path in FILES]


def test_special_tokens_inside_texts():
    # Made-up texts with a special token's string.
    texts = ["<|endoftext|>", "a.<|endoftext|>b, c", "< |endoftext|> x"]
    for path in FILES:
        tokenizer = Tokenizer.from_file(path)
        for as_text in (False, True):
            tokenizer.encode_special_tokens = as_text
            ids, sizes = Encoder(path, None, special_as_text=as_text).encode(pa.array(texts))
            assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [tokenizer.encode(
                text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(st.one_of(
    st.characters(exclude_categories=["Cs"]),
    st.sampled_from(" \n\t\r\x85\xa0\u3000\x1c'stmA1.,!\u0301")), max_size=60)), min_size=1, max_size=5))
def test_pieces_encode_like_the_whole_text(encoders, texts):
    for encoder, whole in encoders:
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [
            whole(text) + [7] for text in texts]


def test_packing_keeps_every_id_in_gapless_sequences(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.randrange(1, 900)))
                   for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pieces = encoded_pieces(docs, FILES[0])
    result = placed(pieces)
    whole = plain(FILES[0])
    rows = [r.asDict() | {"ids": np.frombuffer(r["ids"], "<u4").tolist()}
            for r in result.orderBy("doc_id", "piece").collect()]
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r["start"] == len(by_doc.setdefault(r["doc_id"], []))
        assert len(r["ids"]) == r["length"] <= 2048 and (r["piece"] == 0 or r["length"] == 2048)
        by_doc[r["doc_id"]] += r["ids"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["ids"]))
    assert by_doc == {i: whole(text) + [0] for i, text in enumerate(texts)}
    for parts in by_sequence.values():
        end = 0
        for offset, ids in sorted(parts):
            assert offset == end
            end += len(ids)
        assert end <= 2048
    assert len(by_sequence) <= 1.03 * sum(map(len, by_doc.values())) / 2048 + 1
    assert {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in sequences(result).collect()} == {
        k: [i for _, ids in sorted(parts) for i in ids] for k, parts in by_sequence.items()}


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=80))
def test_plan_needs_no_more_than_first_fit_decreasing(lengths):
    counts = {x: lengths.count(x) for x in set(lengths)}
    slots = best_fit_plan(counts, 30)
    fill, seen = {}, 0
    for length in counts:
        own = slots[slots[:, 0] == length]
        for rank in range(counts[length]):
            _, first, sequence, offset = own[own[:, 1] <= rank][-1]
            fill.setdefault(int(sequence + rank - first), []).append((int(offset), length))
            seen += 1
    assert seen == len(lengths)
    for parts in fill.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(parts[-1]) <= 30
    bins = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, used in enumerate(bins) if used + length <= 30), None)
        if at is None:
            bins.append(length)
        else:
            bins[at] += length
    assert len(fill) <= len(bins) + 1


def test_token_files_round_trip(spark, tmp_path):
    rows = [(i * 3 % 31, text) for i, text in enumerate(ODD * 3)] + [(None, "no id"), (4, "again"), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = str(tmp_path / "ids")
    write_token_files(docs, path, FILES[1])
    whole = plain(FILES[1])
    found = read_token_files(spark, path).orderBy("start").collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == sorted(
        (str(i), whole(text) + [1]) for i, text in rows)
    start, last = 0, -1
    for r in found:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert (r["doc_id"] or 0) >= last
        start, last = start + r["n_tokens"], r["doc_id"] or 0
    sums = {(r["start"], r["ids_crc32"]) for r in with_ids_crc32(read_token_files(spark, path)).collect()}
    assert sums == {(r["start"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in found}
    group = pq.ParquetFile(glob(f"{path}/*.parquet")[0]).metadata.row_group(0)
    encodings = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"].encodings
    assert any("DICTIONARY" in e for c, x in encodings.items() if c.startswith("ids") for e in x.encodings)
    assert all(x.has_offset_index for x in encodings.values())
