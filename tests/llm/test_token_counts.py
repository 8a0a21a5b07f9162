"""Token counts against the library's own encoding of each text."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shoplens.llm.token_counts import TokenCounter, token_counts, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(PATH, whole_tokens(PATH))


def test_whole_tokens_leave_out_entries_that_merge_otherwise(library):
    whole = whole_tokens(PATH)
    assert len(whole) == len(set(whole)) > 45_000
    vocabulary = {library.decode([i], skip_special_tokens=False) for i in range(library.get_vocab_size())}
    for text in vocabulary - set(whole):
        assert len(library.encode(text).ids) != 1


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(st.one_of(
    st.characters(exclude_categories=["Cs"]),
    st.sampled_from(" \n\t\r\x85\xa0　\x1c\x00'stmreA1.,!́ᲉꟋ")), max_size=60)), min_size=1, max_size=5))
def test_counts_equal_the_library(counter, library, texts):
    assert counter.counts(pa.array(texts, pa.string())).tolist() == [len(library.encode(t or "").ids) for t in texts]


def test_counts_of_a_table(spark, library):
    # Made-up rows: nothing, white space, a special token's string, long texts.
    texts = ["", None, " ", "a  b\n\n", "x <|endoftext|> y", "y" * 5000, "the cat " * 3000, "the cat", "the cat",
             "Don't, don’t; 1234km"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = [tuple(r) for r in token_counts(docs, PATH, limit=2).orderBy("doc_id").collect()]
    sizes = [len(library.encode(t or "").ids) for t in texts]
    assert found == [(i, len((t or "").encode()), n, n > 2) for i, (t, n) in enumerate(zip(texts, sizes))]
    assert token_counts(docs.limit(0), PATH).count() == 0
