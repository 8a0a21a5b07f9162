"""Token counts of texts without encoding most of them.

A byte-level tokenizer splits a text into words, marks and white space before it
merges bytes. Most of these pre-tokens are vocabulary entries, but an entry is
not always what its own string becomes: merges of higher rank may lead
elsewhere. Each entry is therefore tried once, ahead of the corpus. Those that
come out as themselves count as one token wherever they occur; only other
pre-tokens are merged.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplens.llm.common import slices
from shoplens.llm.tokens import CUT, RUN, byte_level_bytes

MEMO = 200_000  # merged pre-tokens that one Python worker remembers
LONG = 200      # longer pre-tokens are not remembered
WHITE = r"\pZ\t-\r\x{85}"
# The pre-tokens of a text in which no two white-space characters meet.
PRE_TOKEN = rf"'(?:s|t|re|ve|m|ll|d)| ?\pL+| ?\pN+| ?[^{WHITE}\pL\pN]+|[{WHITE}]"
# Letters and digits added to Unicode since 2024, on which libraries differ.
RECENT = r"[\x{1C89}\x{1C8A}\x{A7CB}-\x{A7DC}\x{10000}-\x{1EFFF}]"


def whole_tokens(path: str) -> list[str]:
    """The vocabulary strings of a tokenizer file that encode alone as exactly
    their own token. At most as many as the vocabulary has entries."""
    tokenizer = Tokenizer.from_file(path)
    entries = {}
    for i, data in enumerate(byte_level_bytes(tokenizer)):
        try:
            entries[i] = data.decode()
        except UnicodeDecodeError:
            continue  # a part of a character is never a pre-token
    encoded = tokenizer.encode_batch(list(entries.values()), add_special_tokens=False)
    return [text for (i, text), one in zip(entries.items(), encoded, strict=True) if one.ids == [i]]


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library encodes them."""

    def __init__(self, path: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a 1!a'll")
        if self.tokenizer.normalizer or [part for part, _ in split] != ["Ġa", "Ġ1", "!", "a", "'ll"]:
            raise ValueError("a byte-level tokenizer without a normalizer is needed")
        self.count = dict.fromkeys(whole, 1)
        self.room = len(self.count) + MEMO
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.other = "|".join([RUN, RECENT, *special])

    def _merged(self, words: list[str]) -> list[int]:
        """How many tokens each of these pre-tokens is merged into."""
        return [len(x.ids) for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens. Texts with runs of white space, with
        special tokens or with recent letters are encoded by the library."""
        texts = texts.fill_null("")
        other = pc.match_substring_regex(texts, self.other)
        plain = pc.if_else(other, "", texts)
        words = pc.split_pattern(pc.replace_substring_regex(plain, PRE_TOKEN, rf"\0{CUT}"), CUT)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = [0 if word == "" else self.count.get(word, -1) for word in distinct]
        missing = [i for i, number in enumerate(known) if number < 0]
        for i, number in zip(missing, self._merged([distinct[i] for i in missing]), strict=True):
            known[i] = number
            if len(self.count) < self.room and len(distinct[i]) <= LONG:
                self.count[distinct[i]] = number
        sums = np.append(0, np.cumsum(np.array(known, np.int64)[coded.indices.to_numpy()]))
        found = np.diff(sums[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))])
        at = np.flatnonzero(other.to_numpy(zero_copy_only=False))
        found[at] = self._merged(texts.take(pa.array(at)).to_pylist())
        return found


@lru_cache(maxsize=1)
def _counter(path: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(path, list(whole))


def token_counts(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``docs`` (doc_id, text) -> ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``
    by the byte-level tokenizer file at ``path``, and ``over_limit``.

    One row per row, repeated ones included; null and empty texts have no tokens.
    Strings of special tokens count as those tokens, as the library has them.
    """
    whole = docs.sparkSession.sparkContext.broadcast(tuple(whole_tokens(path)))

    def run(batches):
        counter = _counter(path, whole.value)
        for batch in slices(batches):
            number = counter.counts(batch["text"])
            size = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], size, pa.array(number), pa.array(number > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
