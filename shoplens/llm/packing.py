"""Packing of documents into training sequences of a fixed length.

How pieces are combined depends on their lengths only, so the plan is made
from the number of pieces of each length: at most ``capacity`` numbers,
however large the corpus is. Pieces of over a third of a sequence are matched
first, at most two to a sequence; shorter ones then fill the tightest gaps,
the longest first. The plan's slots are dealt to the pieces by their rank
among those of equal length, which needs no global sort.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from shoplens.llm.common import slices, stored
from shoplens.llm.tokens import encoder

CAPACITY = 2048


def encoded_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0,
                   capacity: int = CAPACITY) -> DataFrame:
    """``docs`` (doc_id, text) -> a stored table of pieces: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids``, little-endian unsigned 32-bit numbers.

    A document is its ids and ``end_id``; null and empty texts are that id
    alone. Only documents longer than ``capacity`` are cut; all their pieces
    but the first have full length. ``task`` and ``nth`` rank pieces of equal
    length.
    """
    def run(batches):
        task = TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            ids, sizes = encoder(tokenizer, end_id).encode(batch["text"])
            rows = []
            for at, size in enumerate(sizes.tolist()):
                start, end = 0, (size - 1) % capacity + 1
                for piece in range(-(-size // capacity)):
                    rows.append((at, piece, start, end - start, ranks[end - start]))
                    ranks[end - start] += 1
                    start, end = end, end + capacity
            at, piece, start, length, nth = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(at)), pa.array(piece.astype(np.int32)),
                pa.array(start), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(
                    np.append(0, 4 * np.cumsum(length)).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                pa.array(np.full(len(at), task)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids", "task", "nth"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, "
             "task long, nth long"), "pieces")


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """How many pieces there are of each length -> slots, ordered by length
    and rank, as rows (length, first rank, first sequence, offset): pieces of
    one length take consecutive sequences from one slot until the next begins.
    """
    left = dict(counts)
    ranks: dict[int, int] = defaultdict(int)
    slots: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> [(first sequence, number)]
    opened = 0

    def put(length: int, first: int, number: int, gap: int, times: int) -> None:
        """``times`` pieces into each of so many sequences with such a gap."""
        for i in range(times):
            slots.append((length, ranks[length], first, capacity - gap + i * length))
            ranks[length] += number
        left[length] -= number * times
        gaps[gap - times * length].append((first, number))

    def open_sequences(length: int, number: int, times: int = 1) -> tuple[int, int]:
        nonlocal opened
        first, opened = opened, opened + number
        put(length, first, number, capacity, times)
        return gaps[capacity - times * length].pop()

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for other in large:
            if left[length] and left[other] and other <= length and length + other <= capacity:
                number = left[length] // 2 if other == length else min(left[length], left[other])
                if number:
                    put(other, *open_sequences(length, number), capacity - length, 1)
        if left[length]:
            gaps[capacity - length].append(open_sequences(length, left[length]))

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        for gap in range(length, capacity):
            while left[length] and gaps[gap]:
                first, number = gaps[gap].pop()
                times = min(gap // length, left[length])
                filled = min(number, left[length] // times)
                if filled < number:
                    gaps[gap].append((first + filled, number - filled))
                put(length, first, filled, gap, times)
        while left[length]:
            times = min(capacity // length, left[length])
            gaps[capacity - times * length].append(
                open_sequences(length, left[length] // times, times))
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with ``length``, ``task`` and ``nth`` -> the same rows with
    ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``."""
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("number"))
    totals = {r["length"]: r["number"]
              for r in counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    slots = best_fit_plan(totals, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(counts.select("task", "length", F.coalesce(
        F.sum("number").over(before), F.lit(0)).alias("before")), ["task", "length"])
        .withColumn("rank", F.col("nth") + F.col("before")))
    others = [c for c in pieces.columns if c not in ("task", "nth")]

    def run(batches):
        # Length and rank in one number, as the slots are ordered by both.
        scale = max(totals.values(), default=0) + 1
        keys = slots[:, 0] * scale + slots[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = slots[np.searchsorted(keys, length * scale + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.array(slot[:, 2] + rank - slot[:, 1]),
                 pa.array(slot[:, 3].astype(np.int32))], [*others, "sequence_id", "offset"])
    schema = StructType([pieces.schema[c] for c in others]
                        + [StructField("sequence_id", LongType()), StructField("offset", IntegerType())])
    return ranked.select(*others, "rank").mapInArrow(run, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """Placed pieces with their ids -> ``sequence_id`` and its ``ids``."""
    return (pieces.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.aggregate(
                "parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"])).alias("ids")))
