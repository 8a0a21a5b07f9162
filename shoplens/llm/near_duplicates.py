"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles; a text keeps its ``SKETCH`` smallest
hashes. Texts that share a retained value meet in that value's inverted list,
the union of two sketches estimates their similarity, and the full shingle
sets decide. Within an inverted list nobody is compared with everybody:

1. Only a text's rarest retained values are indexed. Two texts over the
   threshold share so many retained values that one of them must be among
   these, so a passage that very many documents quote is rarely indexed.
2. Each list's members are compared with one hub, the member whose values are
   shared most, usually the original of a group of edited copies. That links
   most of a large group with one comparison per text.
3. What is left are texts of one list in different groups. Their parity
   signatures (below) bound the distance from below inside the join, so only
   pairs that can reach the threshold leave it.

Parity signature: each shingle flips one of 512 bits. Two sets that differ in
d shingles differ in at most d bits, so the bound loses no link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import slices, stored, unused
from shoplens.llm.graph import connected_components

WORDS = 5
PERCENT = 85
SKETCH = 64
WORDS_PER_SIGNATURE = 8  # 64-bit words
SAMPLED = 16             # the second signature takes one shingle in so many
MEMO = 150_000           # word hashes kept by a Python worker
MIX = np.uint64(0x9E3779B97F4A7C15)


class ShingleHasher:
    """Distinct shingle hashes of a text, ascending.

    Words are runs without ASCII white space, A-Z lower-cased; a text with
    fewer than ``width`` words is one shingle, one without words has none.
    """

    def __init__(self, width: int):
        self.width = width
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        # bytes.lower and bytes.split know ASCII letters and white space only.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.words) > MEMO:
            self.words.clear()
        known = self.words
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        count = len(words) - width + 1
        shingles = np.full(count, np.uint64(width))
        for i in range(width):
            shingles = (shingles ^ hashes[i:i + count]) * MIX
            shingles ^= shingles >> np.uint64(31)
        # 63 bits, so that SQL orders them alike.
        return np.unique((shingles * MIX ^ (shingles >> np.uint64(29))) >> np.uint64(1))


def parity(shingles: np.ndarray) -> np.ndarray:
    """Which of 512 bits an odd number of shingles falls on, as 8 longs."""
    bits = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def least_shared(percent: int, size: int = SKETCH, risk: float = 1e-6) -> int:
    """So many retained values two texts at the threshold share, but for a
    chance of ``risk``."""
    p, total = percent / 100, 0.0
    for shared in range(size + 1):
        total += math.comb(size, shared) * p ** shared * (1 - p) ** (size - shared)
        if total > risk:
            return shared
    return size


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """``docs`` (doc_id, text) -> one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest doc_id reachable over links of at
    least ``percent`` % shingle similarity) and ``kept`` (is it that one).

    Null and word-less texts have no shingles and link with nothing. Repeated
    rows each get a row; documents of equal text are linked even if they share
    an id. A null doc_id is never a component_id unless nothing else is there.
    Other columns of ``docs`` are ignored. ``content`` (the text's xxhash64)
    and ``component`` (the smallest one reachable) follow.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    nodes = stored(_sketches(rows, words).dropDuplicates(["node"]), "sketches")
    lists = stored(_inverted_lists(nodes, percent), "lists")

    hubs = lists.groupBy("value").agg(F.max(F.struct("shared", "node"))["node"].alias("hub"))
    near_hub = (lists.join(hubs, "value").where("node <> hub")
                .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
                .distinct())
    links = stored(_confirmed(near_hub, nodes, rows, percent, words), "links")
    groups = connected_components(links).checkpoint()

    left = _across_groups(lists, groups, percent)
    more = _confirmed(left, nodes, rows, percent, words)
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.union(more))

    member = (rows.select("doc_id", "node")
              .join(nodes.select("node", "n_shingles"), "node")
              .join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = member.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return (member.join(first, "component", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                        .otherwise(F.col("component_id")))
            .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"),
                               F.col("component_id").isNull()).alias("kept"),
                    F.col("node").alias("content"), "component"))


def distinct_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest
    doc_id, all columns kept. Texts without words are no copies of each other;
    of rows with the same id and text one stays."""
    found = stored(near_duplicates(docs, percent, words), "groups")
    content, doc_id = unused(docs, "content"), unused(docs, "first")
    # Texts without words are groups of their own for each id.
    alone = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "content"))
    chosen = found.groupBy("component", alone.alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "content")).alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias(doc_id), F.col("first.content").alias(content))
    # Joined and told apart by content, so that texts are shuffled once.
    return (docs.withColumn(content, F.xxhash64(F.coalesce("text", F.lit("")))).join(chosen, content)
            .where(F.col("doc_id").eqNullSafe(F.col(doc_id)))
            .dropDuplicates([content, "doc_id"]).select(docs.columns))


def _sketches(rows: DataFrame, words: int) -> DataFrame:
    """Per document: node, doc_id, set size, sketch and the two signatures."""
    def run(batches):
        shingles_of = ShingleHasher(words)
        for batch in slices(batches):
            sets = [shingles_of(text.as_py()) for text in batch["text"]]
            kept = [s[:SKETCH].view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            signatures = [np.concatenate([parity(s), parity(s[s >> np.uint64(9) & np.uint64(SAMPLED - 1) == 0])])
                          for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["node"], batch["doc_id"], pa.array(list(map(len, sets)), pa.int32()),
                pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *kept])),
                *np.array(signatures, np.int64).reshape(-1, 2 * WORDS_PER_SIGNATURE).T.copy()],
                names)
    longs = [f"s{i}" for i in range(2 * WORDS_PER_SIGNATURE)]
    names = ["node", "doc_id", "n_shingles", "sketch", *longs]
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"node long, doc_id {kind}, n_shingles int, sketch array<long>, " + ", ".join(
        f"{x} long" for x in longs)
    return rows.mapInArrow(run, schema)


def _inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """Rows (value, node, shared, before, signatures) of values that two texts
    retain, ``before`` being the rarer ones under which a text is indexed."""
    values = nodes.select("node", "n_shingles", F.size("sketch").alias("retained"),
                          F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    by_text = Window.partitionBy("node")
    ranked = (values.join(common, "value")
              .withColumn("place", F.row_number().over(by_text.orderBy("texts", "value")))
              .withColumn("before", F.collect_list("value").over(
                  by_text.orderBy("texts", "value").rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("found", F.count("*").over(by_text))
              .withColumn("shared", F.sum("texts").over(by_text)))
    # Values of no other text are the rarest and take the first places.
    least = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(least_shared(percent)))
    indexed = ranked.where(F.col("retained") - F.col("found") + F.col("place")
                           <= F.col("retained") - least + 1)
    return (indexed.select("node", "value", "shared", "before")
            .join(nodes.drop("sketch", "doc_id"), "node"))


def _within_reach(percent: int) -> Column:
    """Can rows x and y reach the threshold, by their sizes and signatures?"""
    def differing(start: int) -> Column:
        total = F.lit(0)
        for i in range(start, start + WORDS_PER_SIGNATURE):
            total = total + F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}")))
        return total

    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    allowed = (x + y) * ((100 - percent) / (100 + percent))
    sampled = allowed / SAMPLED
    return ((F.least(x, y) * 100 >= F.greatest(x, y) * percent)
            & (differing(0) <= allowed + 1e-6)
            & (differing(WORDS_PER_SIGNATURE) <= sampled + 6 * F.sqrt(sampled) + 4))


def _across_groups(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one inverted list that lie in different groups so far. A pair
    comes out of the first list that its texts share only."""
    placed = (lists.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    return (placed.alias("x").join(placed.alias("y"), (F.col("x.value") == F.col("y.value"))
                                   & (F.col("x.node") < F.col("y.node"))
                                   & (F.col("x.component") != F.col("y.component"))
                                   & _within_reach(percent)
                                   & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def _confirmed(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, percent: int,
               words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    x, y = nodes.alias("x"), nodes.alias("y")
    likely = (pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
              .where(_within_reach(percent) & _estimate_allows(percent)).select("a", "b"))
    likely = stored(likely, "pairs")
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    # One document stands for all of equal text.
    texts = (nodes.select("node", "doc_id").join(wanted, "node")
             .join(rows.withColumnRenamed("doc_id", "id"), "node")
             .where(F.col("id").eqNullSafe(F.col("doc_id")))
             .select("node", "text").dropDuplicates(["node"]))
    both = (likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    def run(batches):
        shingles_of = ShingleHasher(words)
        for batch in slices(batches, "text_a"):
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                p, q = shingles_of(one.as_py()), shingles_of(other.as_py())
                shared = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * shared >= percent * (len(p) + len(q) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return both.mapInArrow(run, "a long, b long")


def _estimate_allows(percent: int) -> Column:
    """Of the smallest values of both sketches together, does the share that
    both hold allow the threshold? Six standard deviations are granted."""
    union = F.slice(F.array_sort(F.array_union("x.sketch", "y.sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("x.sketch", "y.sketch")))
    return shared >= F.least(F.lit(least_shared(percent, risk=1e-8)),
                             F.floor(F.size(union) * (percent / 100) ** 2))
