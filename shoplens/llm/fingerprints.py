"""Document fingerprints that survive edits.

A rolling gear hash cuts a text where its content says so, not at fixed
places, so text before and after an edit falls into the same chunks as
before. The cut rule is normalised: strict up to the usual chunk size, lenient
beyond it. A fingerprint lists the chunks' digests with the bytes each covers;
two texts are as alike as the share of the shorter one's bytes that lie in
chunks of both.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

LEAST, USUAL, MOST = 8, 24, 96   # bytes of a chunk
STRICT, LENIENT = np.uint32(0xF800), np.uint32(0xE000)  # one place in 32, in 8
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """Content-defined chunks, which joined are ``data`` again."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):  # the last 16 bytes, by doubling
        older = rolling[:-shift] << np.uint32(shift)
        rolling = rolling.copy()
        rolling[shift:] += older
    strict = (np.flatnonzero(rolling & STRICT == 0) + 1).tolist()
    lenient = (np.flatnonzero(rolling & LENIENT == 0) + 1).tolist()
    found, start = [], 0
    while start < len(data):
        end = min(start + MOST, len(data))
        for places, first, last in ((strict, LEAST, USUAL), (lenient, USUAL, MOST)):
            at = bisect_left(places, start + first)
            if at < len(places) and places[at] < min(start + last, end):
                end = places[at]
                break
        found.append(data[start:end])
        start = end
    return found


def fingerprint(text: str | None) -> Counter:
    """Chunk digest -> bytes that it covers in the text."""
    covered: Counter = Counter()
    for chunk in chunks((text or "").encode("utf-8", "surrogatepass")):
        covered[xxhash.xxh64_digest(chunk)[:6]] += len(chunk)
    return covered


def written(print_: Counter) -> str:
    """A fingerprint as text: digests in order, each with its bytes."""
    return " ".join(f"{base64.urlsafe_b64encode(d).decode()}:{n}" for d, n in sorted(print_.items()))


def likeness(one: Counter, other: Counter) -> float:
    """Share of the shorter text's bytes in common chunks; 1 if both are
    empty, 0 if only one is."""
    least = min(one.total(), other.total())
    return (one & other).total() / least if least else float(one.total() == other.total())


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprints_with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> fingerprints of every text and of an edited
    text, and how alike they and the next document are.

    Next is by descending doc_id, from the last back to the first; null ids
    come last, repeated ids are ordered by their text's hash. Null texts are
    empty. Documents are dealt out by ranges of doc_id; each range also gets
    the document that follows it, so no range waits for another.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    cuts = sorted(set(rows.where("doc_id is not null").agg(F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] or []))
    share = F.when(F.col("doc_id").isNull(), -1).otherwise(
        F.size(F.filter(F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>"),
                        lambda cut: cut < F.col("doc_id"))))
    rows = rows.withColumn("range", share)

    # A row for each range: its first document, handed to the range before it.
    downwards = Window.orderBy(F.desc("range"))
    heads = (rows.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("first"))
             .withColumn("to", F.coalesce(F.lag("range").over(downwards),
                                          F.min("range").over(Window.partitionBy()))))
    head = (rows.join(F.broadcast(heads), "range").where(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                            & (F.col("tie") == F.col("first.tie")))
            .dropDuplicates(["range"])
            .select("doc_id", "text", "tie", F.col("to").alias("range"), F.lit(True).alias("after")))
    ordered = (rows.withColumn("after", F.lit(False)).unionByName(head).repartition("range")
               .sortWithinPartitions("range", "after", F.desc_nulls_last("doc_id"), F.desc("tie")))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def run(batches):
        last = None  # (id, text, fingerprint) of the document before
        for batch in batches:
            found = []
            for doc_id, text, after in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "after")),
                                           strict=True):
                own = fingerprint(text)
                if last:
                    changed = edited(last[1], text)
                    changed_print = fingerprint(changed)
                    found.append((last[0], len(last[1]),
                                  hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                  written(last[2]), written(changed_print),
                                  likeness(last[2], changed_print), likeness(last[2], own)))
                last = None if after else (doc_id, text, own)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind_) for column, kind_ in zip(
                        zip(*found), [batch.schema.field("doc_id").type, pa.int64(), pa.string(),
                                      pa.string(), pa.string(), pa.float64(), pa.float64()])], names)
    return ordered.select("doc_id", "text", "after").mapInArrow(run, schema)
