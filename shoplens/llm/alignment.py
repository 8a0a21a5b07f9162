"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens' end offsets are two sorted
lists. Merging the lists gives everything: each distinct end closes one overlap
of an A token with a B token, and an end in both lists closes a group. The
merge is divided along its path: a binary search on each diagonal finds where a
piece of equal work begins in either list. Pieces need nothing of each other,
so memory stays small in documents of any length; groups that cross a piece's
edge are stitched from the common ends on both sides.

How often a pair of token ids overlaps is a figure of the whole corpus, and
common pairs occur in nearly every document. Pairs are therefore numbered and
counted within blocks of documents first; the corpus-wide counts return to each
block once for a pair, not once for an overlap.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import slices, stored
from shoplens.llm.tokens import CUT, Encoder, Memo, byte_level_bytes, cut_unless

PIECE = 1 << 16          # merged ends in a piece
SLICE_BYTES = 512 << 10  # text aligned at once; larger arrays cost more to allocate than to fill
BLOCK_BYTES = 8 << 20    # text in a block of documents
SPACE = "▁"         # a space in sentencepiece's vocabulary


class PieceEncoder(Memo):
    """Encodes texts that begin with a space, the one that a sentencepiece
    model adds. Its pieces hold spaces only at their beginning (``splits``
    says whether), so texts are cut before each run of spaces."""

    def __init__(self, path: str):
        super().__init__(None)
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.splits = not any(SPACE in name.lstrip(SPACE) for name in self.names)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), " " + CUT, " ")
        whole = pc.match_substring(texts, CUT) if self.splits else pc.is_valid(texts)
        return cut_unless(whole, cut, texts)

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([piece[1:] for piece in pieces], num_threads=1)
        space = self.model.piece_to_id(SPACE)
        return [[space] if piece == " " else ids for piece, ids in zip(pieces, found, strict=True)]

    def token_bytes(self) -> list[bytes]:
        return [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                for i, name in enumerate(self.names)]


def piece_starts(a: np.ndarray, b: np.ndarray, step: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``step`` merged ends begin in the sorted lists ``a`` and
    ``b``, with the lists' lengths as the last entry. Of equal ends, a's is first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = np.zeros(len(diagonal), bool)
        more[searching] = a[middle[searching]] <= b[(diagonal - 1 - middle)[searching]]
        low = np.where(more, middle + 1, low)
        high = np.where(searching & ~more, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, step: int = PIECE):
    """Merge two lists of ends, both with the same last one -> ``at_a`` and
    ``at_b``, the places of the tokens in each overlap in text order, ``order``,
    the overlap's place among all ends, and ``close_a`` and ``close_b``, how
    many tokens lie before each end that is in both lists."""
    starts_a, starts_b = piece_starts(a, b, step)
    parts = []
    for a0, a1, b0, b1 in zip(starts_a, starts_a[1:], starts_b, starts_b[1:]):
        in_b = b0 + np.searchsorted(b[b0:b1], a[a0:a1], "left")
        in_a = a0 + np.searchsorted(a[a0:a1], b[b0:b1], "right")
        # The common end may be the last one of the piece before.
        common = a[np.maximum(in_a - 1, 0)] == b[b0:b1]
        own_a, own_b = np.arange(a0, a1), np.arange(b0, b1)
        at_a, at_b = np.full((2, a1 - a0 + b1 - b0), -1)
        place_a, place_b = own_a + in_b - a0 - b0, (own_b + in_a - a0 - b0)[~common]
        at_a[place_a], at_b[place_a] = own_a, in_b
        at_a[place_b], at_b[place_b] = in_a[~common], own_b[~common]
        linked = np.flatnonzero(at_a >= 0)
        parts.append((at_a[linked], at_b[linked], linked + a0 + b0, in_a[common], own_b[common] + 1))
    return tuple(np.concatenate(part) for part in zip(*parts)) if parts else (np.empty(0, np.int64),) * 5


def _joined(names: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of the named entries, one after the other, and their ends."""
    taken = names.take(pa.array(at))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
    return memoryview(taken.buffers()[2] or b"")[:ends[-1]], ends


class Aligner:
    """Aligns the tokens of a byte-level file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = Encoder(path_a, None, special_as_text=True), PieceEncoder(path_b)
        bytes_a, bytes_b = byte_level_bytes(self.a.tokenizer), self.b.token_bytes()
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        # Each id in decimal with what follows it in its group and at its end.
        self.names = pa.array([f"{i}{mark}" for i in range(len(bytes_a)) for mark in ",|"]
                              + [f"{i}{mark}" for i in range(len(bytes_b)) for mark in ",;"], pa.large_binary())

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Texts -> each text's figures, all overlaps as ``A id << 32 | B id``,
        and the end of each text's overlaps."""
        texts = texts.fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        (ids_a, sizes_a), (ids_b, sizes_b) = self.a.encode(texts), self.b.encode(texts)
        joined_a, ends_a = _joined(self.bytes_a, ids_a)
        joined_b, ends_b = _joined(self.bytes_b, ids_b)
        plain, ends = _joined(texts.cast(pa.large_binary()), np.arange(len(texts)))
        if not plain == joined_a == joined_b:
            lost, at_a, at_b = np.zeros(len(texts), bool), np.cumsum(sizes_a), np.cumsum(sizes_b)
            for i, (first, last) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
                own_a = joined_a[ends_a[at_a[i] - sizes_a[i]]:ends_a[at_a[i]]]
                own_b = joined_b[ends_b[at_b[i] - sizes_b[i]]:ends_b[at_b[i]]]
                lost[i] = not plain[first:last] == own_a == own_b
            ids_a, ids_b = ids_a[~np.repeat(lost, sizes_a)], ids_b[~np.repeat(lost, sizes_b)]
            sizes_a, sizes_b = np.where(lost, 0, sizes_a), np.where(lost, 0, sizes_b)
            ends_a, ends_b = _joined(self.bytes_a, ids_a)[1], _joined(self.bytes_b, ids_b)[1]
        at_a, at_b, order, close_a, close_b = overlaps(ends_a[1:], ends_b[1:])
        last_a, last_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        groups = np.diff(np.searchsorted(close_a, last_a, "right"), prepend=0)
        digests = self._digests(ids_a, ids_b, close_a, close_b, (last_a + last_b).tolist())
        return ({"n_a": sizes_a, "n_b": sizes_b, "n_groups": groups, "groups_sha256": np.array(digests, object)},
                ids_a[at_a].astype(np.int64) << 32 | ids_b[at_b], np.searchsorted(order, last_a + last_b))

    def _digests(self, ids_a, ids_b, close_a, close_b, ends: list[int]) -> list[str]:
        """SHA-256 of each text's groups, ``''`` for texts without tokens."""
        entry = np.empty(len(ids_a) + len(ids_b), np.int64)
        name_a, name_b = 2 * ids_a.astype(np.int64), 2 * (len(self.bytes_a) + ids_b.astype(np.int64))
        name_a[close_a - 1] += 1
        name_b[close_b - 1] += 1
        # A group's A tokens follow all earlier B tokens, its B tokens its own A tokens.
        entry[np.arange(len(ids_a)) + np.repeat(np.append(0, close_b)[:-1], np.diff(close_a, prepend=0))] = name_a
        entry[np.arange(len(ids_b)) + np.repeat(close_a, np.diff(close_b, prepend=0))] = name_b
        text, at = _joined(self.names, entry)
        return [hashlib.sha256(text[at[first]:at[last] - 1]).hexdigest() if last > first else ""
                for first, last in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """An aligner that the Python worker keeps for its later tasks."""
    return Aligner(path_a, path_b)


def _blocks(docs: DataFrame, path_a: str, path_b: str, block_bytes: int) -> DataFrame:
    """Store each document's figures with its pairs, as ``places`` in its block's
    list and the ``times`` that each overlaps, and for each block one row with
    that list: ``pairs`` and how often each overlaps there, ``counts``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = (f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "places array<int>, times array<int>, pairs array<long>, counts array<long>")

    def run(batches):
        block, size, place, counts = TaskContext.get().partitionId() << 32, 0, {}, np.zeros(0, np.int64)

        def pairs_row():
            return pa.RecordBatch.from_pylist([{
                "block": block, "pairs": list(place), "counts": counts.tolist()}], schema)
        schema = None
        for batch in slices(batches, size=SLICE_BYTES):
            schema = schema or pa.schema([
                ("block", pa.int64()), batch.schema.field("doc_id"), ("n_a", pa.int64()), ("n_b", pa.int64()),
                ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
                ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
            figures, links, ends = aligner(path_a, path_b).align(batch["text"])
            links = pa.array(links).dictionary_encode()
            places = np.array([place.setdefault(pair, len(place)) for pair in links.dictionary.to_pylist()], np.int64)
            counts = np.append(counts, np.zeros(len(place) - len(counts), np.int64))
            # Text and place in one number; each once, with its times.
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            own, times = np.unique(text * len(place) + places[links.indices.to_numpy()], return_counts=True)
            text, own = np.divmod(own, max(len(place), 1))
            np.add.at(counts, own, times)
            at = np.searchsorted(text, np.arange(len(ends) + 1)).astype(np.int32)
            nothing = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, block)), batch["doc_id"], *map(pa.array, figures.values()),
                 pa.ListArray.from_arrays(at, own.astype(np.int32)),
                 pa.ListArray.from_arrays(at, times.astype(np.int32)), nothing, nothing], schema=schema)
            size += batch["text"].nbytes
            if size > block_bytes:
                yield pairs_row()
                block, size, place, counts = block + 1, 0, {}, np.zeros(0, np.int64)
        if size:
            yield pairs_row()
    return stored(docs.select("doc_id", "text").mapInArrow(run, columns), "token-overlaps")


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align two tokenizers over ``docs`` (doc_id, text), one row per row.

    ``path_a`` is a byte-level file of the tokenizers library, which encodes a
    space and the text; ``path_b`` is a sentencepiece model that adds that space
    itself. ``n_a`` and ``n_b`` count tokens, ``n_groups`` the shortest runs that
    end at the same byte in both, ``n_links`` overlapping tokens. Corpus-wide, an
    overlap's count is how often its two ids overlap: ``count_sum`` adds these up
    over the document, ``n_best`` counts overlaps whose count is the highest of
    their B id. ``groups_sha256`` digests the groups as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those which either tokenizer changes, have no
    tokens: all figures are 0 and the digest is ''. Repeated rows count each.
    """
    found = _blocks(docs, path_a, path_b, block_bytes)
    pairs = found.where(F.col("pairs").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("number"))
    # A B id has at most one row here for each A id.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = pairs.groupBy("pair").agg(F.sum("number").alias("total")).withColumn(
        "best", F.col("total") == F.max("total").over(same_b))
    places = pairs.join(totals, "pair").select("block", "place", "total", "best")
    own = ["doc_id", "n_a", "n_b", "n_groups"]

    def run(docs: pa.Table, places: pa.Table) -> pa.Table:
        total = np.zeros((2, places.num_rows), np.int64)
        total[:, places["place"].to_numpy()] = places["total"].to_numpy(), places["best"].to_numpy()
        own_places, times = docs["places"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
        at = np.append(0, np.cumsum(pc.list_value_length(own_places).to_numpy(), dtype=np.int64))
        total = total[:, own_places.flatten().to_numpy()]
        sums = [np.append(0, np.cumsum(x))[at] for x in (times, total[1] * times, total[0] * times)]
        return pa.table([*(docs[c] for c in own), *(pa.array(np.diff(x)) for x in sums), docs["groups_sha256"]],
                        [*own, "n_links", "n_best", "count_sum", "groups_sha256"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = found.where(F.col("places").isNotNull()).select(
        F.col("block").alias("own_block"), *own, "groups_sha256", "places", "times")
    return texts.groupBy("own_block").cogroup(places.groupBy("block")).applyInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
             "count_sum long, groups_sha256 string")
