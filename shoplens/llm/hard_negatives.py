"""Hard negatives for contrastive training, found through one-bit codes.

Each vector is turned by one random rotation and kept as the signs of its
components, together with how well the signs point in the vector's direction.
For an anchor, counts of common bits estimate its inner product with a row. What
the signs do not explain is orthogonal to them, so the Cauchy-Schwarz inequality
bounds the rest: every score lies within a known interval. Only rows whose
interval can reach the result get an exact integer score, and no row is lost.

Anchors meet all rows in blocks: each pair of a block of anchors and a block of
rows is one group of bounded size, wherever it runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import stored

ROWS = 4096      # in a block
ANCHORS = 1024   # in a block of anchors
STEP = 64        # anchors compared with a block of rows at once
BITS = 8         # an anchor's components are rounded to this many bits
LARGEST = 1 << 26  # magnitude of a component, so that scores fit 64 bits


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _turned(vectors: np.ndarray) -> np.ndarray:
    """Rotated vectors, with zeros added up to a multiple of 64 components."""
    size = -(-max(vectors.shape[1], 1) // 64) * 64
    return np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))) @ rotation(size)


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of rotated vectors as 64-bit words, and each vector's inner
    product with its signs taken as a vector of length 1."""
    turned = _turned(vectors.astype(float))
    bits = np.packbits(turned >= 0, axis=1, bitorder="little").view("<u8")
    return bits, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def score_intervals(anchors: np.ndarray, bits: np.ndarray, aligned: np.ndarray,
                    length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that each anchor can have with each
    row, given the rows' codes and lengths."""
    turned = _turned(anchors.astype(float))
    size = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = (turned.max(axis=1, keepdims=True) - low) / (2 ** BITS - 1)
    step[step == 0] = 1
    whole = np.rint((turned - low) / step).astype(np.uint8)
    error = np.abs(turned - low - step * whole).sum(axis=1, keepdims=True) / np.sqrt(size)
    total = np.zeros((len(anchors), len(bits)))
    for bit in range(BITS):
        plane = np.packbits(whole >> bit & 1, axis=1, bitorder="little").view("<u8")
        for word in range(size // 64):
            total += np.bitwise_count(plane[:, None, word] & bits[None, :, word]) * float(1 << bit)
    # Sum over the components with sign +, twice, less the sum over all.
    positive = low * np.bitwise_count(bits).sum(axis=1) + step * total
    along = (2 * positive - (low * size + step * whole.sum(axis=1, keepdims=True))) / np.sqrt(size)
    own = np.linalg.norm(turned, axis=1, keepdims=True)
    rest = np.sqrt(np.maximum(length ** 2 - aligned ** 2, 0))
    across = np.sqrt(np.maximum(own ** 2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    # The last term covers rounding of the sums above.
    half = aligned * error + rest * across + 1e-9 * own * length + 1e-6
    return aligned * along - half, aligned * along + half


def _top(group: np.ndarray, score: np.ndarray, ids: np.ndarray, number: int) -> np.ndarray:
    """The places of each group's first rows: highest score, then lowest id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < number]


def _exact(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """Integer inner products of the named pairs of rows."""
    parts = [np.einsum("ij,ij->i", a[at_a[i:i + 65536]], b[at_b[i:i + 65536]])
             for i in range(0, len(at_a), 65536)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _compared(anchors: pa.Table, rows: pa.Table, number: int):
    """Intervals of all pairs of two blocks, some anchors at a time: the
    anchors' places, lowest and highest scores, and whether labels agree."""
    own, bits, aligned = _matrix(anchors, "vector"), _matrix(rows, "code").view(np.uint64), rows["aligned"].to_numpy()
    length, labels = rows["length"].to_numpy(), rows["label"].to_numpy()
    for first in range(0, len(own), STEP):
        part = slice(first, first + STEP)
        yield np.arange(len(own))[part], *score_intervals(own[part], bits, aligned, length), (
            anchors["label"].to_numpy()[part, None] == labels)


def _positives(anchors: pa.Table, rows: pa.Table, number: int) -> pa.Table:
    """The block's best rows with each anchor's label."""
    own, others, ids = _matrix(anchors, "vector"), _matrix(rows, "vector"), rows["id"].to_numpy()
    anchor_ids, parts = anchors["id"].to_numpy(), [(np.zeros(0, np.int64),) * 3]
    for at, low, high, same in _compared(anchors, rows, number):
        same &= anchor_ids[at][:, None] != ids
        if number < len(ids):  # as many rows reach this score for certain
            reached = np.partition(np.where(same, low, -np.inf), -number, axis=1)[:, -number, None]
            same &= high >= reached
        a, b = np.nonzero(same)
        score = _exact(own, others, at[a], b)
        best = _top(a, score, ids[b], number)
        parts.append((anchor_ids[at[a[best]]], ids[b[best]], score[best]))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*parts)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, number: int, lowest: int, highest: int) -> pa.Table:
    """The block's best rows of other labels for each anchor and positive."""
    own, others, ids = _matrix(anchors, "vector"), _matrix(rows, "vector"), rows["id"].to_numpy()
    anchor_ids, parts = anchors["id"].to_numpy(), [(np.zeros(0, np.int64),) * 5]
    positives = anchors["positives"].combine_chunks()
    at_anchor = positives.value_parent_indices().to_numpy()
    positives = positives.flatten()
    positive_id, wanted = (positives.field(c).to_numpy() for c in ("positive_id", "positive_score"))
    ends = np.searchsorted(at_anchor, np.arange(len(own) + 1))
    least, most = np.full(len(own), np.inf), np.full(len(own), -np.inf)
    np.minimum.at(least, at_anchor, np.minimum(lowest * wanted, highest * wanted) / 100)
    np.maximum.at(most, at_anchor, highest * wanted / 100)
    for at, low, high, same in _compared(anchors, rows, number):
        a, b = np.nonzero(~same & (high >= least[at][:, None]) & (low <= most[at][:, None]))
        score = _exact(own, others, at[a], b)
        for nth in range(int(np.diff(ends)[at].max(initial=0))):
            place = ends[at[a]] + nth
            has = place < ends[at[a] + 1]
            place = np.where(has, place, 0)
            fits = np.flatnonzero(has & (lowest * wanted[place] <= 100 * score)
                                  & (100 * score <= highest * wanted[place]))
            best = fits[_top(a[fits], score[fits], ids[b[fits]], number)]
            parts.append((anchor_ids[at[a[best]]], positive_id[place[best]], ids[b[best]],
                          wanted[place[best]], score[best]))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*parts)],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _coded(rows: DataFrame, scale: int) -> DataFrame:
    """Store the usable rows with integer vectors of one length and codes."""
    vector = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall(
        "vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))), F.lit(False)))
    found = (usable.select("id", F.struct("label", vector.alias("vector")).alias("row"))
             .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                numbers = _matrix(pa.Table.from_batches([batch]), "vector")
                bits, aligned = codes(numbers)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(bits.view(np.int64)), pa.list_(pa.int64())),
                     pa.array(aligned), pa.array(np.linalg.norm(numbers.astype(float), axis=1))],
                    [*batch.schema.names, "code", "aligned", "length"])
    size = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    # Shorter vectors go on with zeros.
    same_size = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, max(size, 1))
    return stored(found.select("id", F.col("label").cast("long").alias("label"), same_size.alias("vector"))
                  .mapInArrow(run, "id long, label long, vector array<long>, code array<long>, "
                                   "aligned double, length double"), "coded-vectors")


def _ranked(rows: DataFrame, keys: list[str], other: str, score: str, number: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100, scale: int = 256) -> DataFrame:
    """``rows`` (id long, label, vector) -> for each anchor and positive the
    closest rows of other labels: ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score``, ``negative_score``.

    Components are rounded down after multiplying by ``scale``; scores are inner
    products of these integers. Higher scores come first, then lower ids.
    ``anchors`` is a condition on ``id``. An anchor's positives are the first
    rows of its label, itself excepted. A negative's score is ``lowest`` to
    ``highest`` percent of the positive's.

    Rows take no part if their id, label, vector or a component is null, or a
    component is not finite or 2**26 or more after scaling. Of rows that repeat
    an id, the one with the lowest label and vector counts. Shorter vectors go
    on with zeros.
    """
    coded = _coded(rows, scale)
    chosen = coded.where(anchors).select("id", "label", "vector").toDF("id", "label", "vector")
    row_blocks, anchor_blocks = -(-coded.count() // ROWS), -(-chosen.count() // ANCHORS)
    tasks = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def met(anchors: DataFrame, run, schema: str) -> DataFrame:
        """``run`` on every pair of an anchor block and a row block."""
        def block(number):
            return F.pmod(F.xxhash64("id"), F.lit(max(number, 1)))

        def every(number):
            return F.explode(F.sequence(F.lit(0), F.lit(max(number, 1) - 1)))
        left = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        right = coded.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
        # Little data but much work: a fixed number of tasks is not merged into fewer.
        pair = F.concat_ws(" ", "anchor_block", "row_block").alias("pair")
        left, right = (x.select(pair, *(c for c in x.columns if not c.endswith("_block"))).repartition(tasks, "pair")
                       for x in (left, right))
        return left.groupBy("pair").cogroup(right.groupBy("pair")).applyInArrow(run, schema)

    found = stored(_ranked(met(
        chosen, lambda a, b: _positives(a, b, positives), "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_id", "positive_score", positives), "positives")
    lists = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    return _ranked(met(
        chosen.join(lists, "id"), lambda a, b: _negatives(a, b, negatives, lowest, highest),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"),
        ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
