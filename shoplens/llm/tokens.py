"""Token ids of whole texts, encoded by the tokenizers library."""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

MEMO = 200_000          # encoded pieces that one Python worker remembers
CUT = "\0"
# Two white-space characters in a row, which tokens treat in ways of their own.
RUN = r"[\pZ\s\x0b\x{85}]{2}|\x00"


class Memo:
    """Encodes texts cut into pieces; since texts repeat their words, each
    distinct piece is encoded once and remembered. ``end_id`` is added to each
    text unless it is None. Subclasses say how to cut and encode."""

    def __init__(self, end_id: int | None):
        self.place: dict[str, int] = {}
        self.ids = np.full(1 << 16, end_id or 0, np.int32)
        # Where each piece's ids begin; the first piece is the end of a text.
        self.begin = np.zeros(1 << 16, np.int64)
        self.begin[1] = end_id is not None
        self.pieces = 1

    def _split(self, texts: pa.Array) -> pa.ListArray:
        raise NotImplementedError

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _places(self, pieces: list[str]) -> np.ndarray:
        places = np.fromiter((self.place.get(p, -1) for p in pieces), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0)
        if not len(missing):
            return places
        new = [pieces[i] for i in missing]
        found = self._encoded(new)
        ends = self.begin[self.pieces] + np.cumsum([len(ids) for ids in found])
        last = self.pieces + len(new)
        self.ids = _room(self.ids, int(ends[-1]))
        self.begin = _room(self.begin, last + 1)
        self.ids[self.begin[self.pieces]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32)
        self.begin[self.pieces + 1:last + 1] = ends
        places[missing] = np.arange(self.pieces, last)
        if len(self.place) < MEMO:  # else the next call writes over them
            self.place.update(zip(new, range(self.pieces, last), strict=True))
            self.pieces = last
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's number."""
        texts = texts.fill_null("")
        split = self._split(texts)
        pieces = split.flatten().dictionary_encode()
        places = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        counts = pc.list_value_length(split).to_numpy()
        places = np.insert(places, np.cumsum(counts), 0)
        begins = self.begin[places]
        lengths = self.begin[places + 1] - begins
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(begins - ends + lengths, lengths)]
        return ids, np.diff(ends[np.cumsum(counts + 1) - 1], prepend=0)


def cut_unless(whole: pa.Array, cut: pa.Array, texts: pa.Array) -> pa.ListArray:
    """``cut`` split at its marks; texts for which ``whole`` holds in one piece."""
    split = pc.split_pattern(cut, CUT)
    if whole.true_count:
        single = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        split = pc.if_else(whole, single, split)
    return split


class Encoder(Memo):
    """Encodes texts with one file of the tokenizers library, adding no special
    tokens. A special token's string inside a text, such as ``<|endoftext|>``,
    is that token, as the library has it, or with ``special_as_text`` plain text.

    No token spans the place where white space follows other text or a mark
    follows a letter, so texts are cut there.
    """

    def __init__(self, path: str, end_id: int | None, special_as_text: bool = False):
        super().__init__(end_id)
        # Spark runs one task per core; more threads would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [
            re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([RUN, *special])
        # What a space before a word and a capital become before the merges.
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(" a"))
        self.space = "".join(part for part, _ in parts).removesuffix("a")
        self.lower = self._normal("A") == "a"

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _split(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", CUT + "\n")
        cut = pc.replace_substring_regex(cut, r"(\pL)([[:punct:]])", rf"\1{CUT}\2")
        return cut_unless(pc.match_substring_regex(texts, self.whole), cut, texts)

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece. Words of ASCII letters need no more than the
        model's merges, which takes half the time."""
        found: list[list[int]] = [[]] * len(pieces)
        merge, space, lower, others = self.tokenizer.model.tokenize, self.space, self.lower, []
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[:1] == " " else piece
            if word.isascii() and word.isalpha():
                found[i] = [token.id for token in merge(
                    (space if word is not piece else "") + (word.lower() if lower else word))]
            else:
                others.append(i)
        encoded = self.tokenizer.encode_batch([pieces[i] for i in others], add_special_tokens=False)
        for i, one in zip(others, encoded, strict=True):
            found[i] = one.ids
        return found


def _room(values: np.ndarray, size: int) -> np.ndarray:
    return np.resize(values, max(size, 2 * len(values))) if size > len(values) else values


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """An encoder that the Python worker keeps for its later tasks."""
    return Encoder(path, end_id)


def with_ids_crc32(df: DataFrame) -> DataFrame:
    """Replace the list column ``ids`` by ``ids_crc32``, the unsigned crc32 of
    the ids as little-endian unsigned 32-bit integers."""
    others = [c for c in df.columns if c != "ids"]

    def run(batches):
        for batch in batches:
            data = memoryview(batch["ids"].flatten().to_numpy().astype("<u4", copy=False)).cast("B")
            ends = np.append(0, 4 * np.cumsum(pc.list_value_length(batch["ids"]).to_numpy(), dtype=np.int64))
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.array(sums, pa.int64())], [*others, "ids_crc32"])
    schema = StructType([df.schema[c] for c in others] + [StructField("ids_crc32", LongType())])
    return df.select(*others, "ids").mapInArrow(run, schema)


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary. It writes the printable
    characters of Latin-1 as themselves and the other bytes, in order, as the
    characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    value = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = tokenizer.get_added_tokens_decoder()
    return [special[i].content.encode() if i in special
            else bytes(value[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
