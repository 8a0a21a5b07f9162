"""Keyed tables on plain Parquet: idempotent batch writes, one row per key on read.

Parquet has no ``MERGE``, so a keyed table is kept as a log of batches:

* ``<root>/delta/<part>=<v>/_batch=<n>/`` holds what batch ``n`` wrote.
  Writing a batch overwrites exactly its own ``(part, _batch)`` folders
  (dynamic partition overwrite), so re-running or replaying a batch leaves
  the table unchanged.
* ``<root>/snapshot-<n>/`` holds a compacted copy of every batch up to
  ``n``, marked complete by a ``_COMPLETE`` file written after the commit.

A read takes the newest complete snapshot plus the delta batches after it
and keeps one row per key with a grouped ``max``/``min`` of a struct that
leads with the ordering columns. The aggregate combines partially per task,
and a filter on the partition column is pushed through it to the scan, so a
one-day query lists and reads one day's folders only.

Compaction writes a new snapshot and never deletes: folders older than the
newest snapshot stop being read and can be expired by the storage's own
retention rules.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
# In tables with deletes, false marks a key's newest version as removed.
LIVE = "_live"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _has_batches(spark: SparkSession, path: str) -> bool:
    """True when the folder holds partition folders (``name=value``)."""
    return any("=" in name for name in _children(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _mark(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Holds the stored columns' schema as JSON, written with the first batch, so
# a table that has stored no rows yet still reads as an empty table.
SCHEMA_FILE = "_schema.json"


# Written into a snapshot folder once every file of it is committed.
COMPLETE = "_COMPLETE"


@dataclass
class KeyedTable:
    """A table with one row per ``key``; on a clash the row that is largest
    (``keep='max'``) or smallest (``keep='min'``) in ``order`` wins."""

    root: str
    key: list[str]
    order: list[str]
    columns: list[str]
    partition: str | None = None
    keep: str = "max"
    extra: list[str] = field(default_factory=list)
    deletes: bool = False
    track_moves: bool = False
    # Compaction keeps delete markers, so that a change older than a key's
    # deletion has no effect even if it arrives later.
    keep_markers: bool = False

    @property
    def delta(self) -> str:
        return f"{self.root}/delta"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of rows; re-running the same batch id replaces it.
        An empty batch writes nothing.

        With ``track_moves``, a key whose newest version lands in another
        partition than the stored one also gets a delete marker in the old
        partition, so that a read pruned to one partition never shows a
        superseded version; incoming versions older than the stored one are
        dropped, as they could never win.
        """
        if self.deletes and LIVE not in rows.columns:
            rows = rows.withColumn(LIVE, F.lit(True))
        if self.track_moves and self.partition:
            rows = self._with_move_markers(rows, batch_id)
        schema_path = f"{self.root}/{SCHEMA_FILE}"
        if not exists(rows.sparkSession, schema_path):
            _mark(rows.sparkSession, schema_path, rows.select(*self._stored()).schema.json())
        stored = rows.select(*self._stored()).withColumn(BATCH, F.lit(int(batch_id)))
        parts = [self.partition, BATCH] if self.partition else [BATCH]
        (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.delta))

    def _with_move_markers(self, rows: DataFrame, batch_id: int) -> DataFrame:
        spark = rows.sparkSession
        raw = self.raw(spark, with_batch=True)
        if raw is None:
            return rows
        # A replayed batch is compared with the other batches only.
        raw = raw.where(F.col(BATCH) != int(batch_id)).drop(BATCH)
        keys = rows.select(*self.key).distinct()
        prev = (self.latest(raw.join(keys, self.key, "left_semi"), [self.partition])
                .select(*self.key, F.struct(*self.order).alias("_prev_order"),
                        F.col(self.partition).alias("_prev_part"),
                        F.col(LIVE).alias("_prev_live")))
        joined = rows.join(prev, self.key, "left")
        incoming = F.struct(*self.order)
        better = incoming > F.col("_prev_order") if self.keep == "max" else \
            incoming < F.col("_prev_order")
        newer = joined.where(F.col("_prev_order").isNull() | better)
        moved = newer.where(F.col("_prev_part").isNotNull() & F.col("_prev_live")
                            & ~F.col("_prev_part").eqNullSafe(F.col(self.partition)))
        others = [c for c in self._stored()
                  if c not in self.key and c not in self.order and c not in (LIVE, self.partition)]
        markers = moved.select(*self.key, *self.order, F.col("_prev_part").alias(self.partition),
                               F.lit(False).alias(LIVE),
                               *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                 for c in others])
        return newer.select(*self._stored()).unionByName(markers.select(*self._stored()))

    def _stored(self) -> list[str]:
        cols = list(self.columns)
        for c in self.order + self.extra + ([LIVE] if self.deletes else []):
            if c not in cols:
                cols.append(c)
        return cols

    def _snapshot(self, spark: SparkSession) -> tuple[str, int] | None:
        best = None
        for name in _children(spark, self.root):
            if not name.startswith("snapshot-"):
                continue
            n = int(name.split("-", 1)[1])
            if exists(spark, f"{self.root}/{name}/{COMPLETE}") and (best is None or n > best[1]):
                best = (f"{self.root}/{name}", n)
        return best

    def raw(self, spark: SparkSession, with_batch: bool = False) -> DataFrame | None:
        """Every stored version of every key, snapshot and deltas after it;
        ``with_batch`` adds the batch id (a snapshot's rows carry the last
        batch it covers)."""
        parts = []
        batch_col = [BATCH] if with_batch else []
        snap = self._snapshot(spark)
        if snap is not None:
            rows = spark.read.parquet(snap[0]).select(*self._stored())
            if with_batch:
                rows = rows.withColumn(BATCH, F.lit(snap[1]))
            parts.append(rows)
        if _has_batches(spark, self.delta):
            delta = spark.read.option("basePath", self.delta).parquet(self.delta)
            if snap is not None:
                delta = delta.where(F.col(BATCH) > snap[1])
            parts.append(delta.select(*self._stored(), *batch_col))
        if not parts:
            return self._empty(spark, with_batch)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if self.partition:
            # Partition values come back typed by discovery (a day becomes
            # a date); the table stores them as text.
            out = out.withColumn(self.partition, F.col(self.partition).cast("string"))
        return out

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows batch ``batch_id`` stored, read back from storage; empty
        when the table holds no rows yet, None when it was never written."""
        if not _has_batches(spark, self.delta):
            return self._empty(spark, with_batch=False)
        rows = (spark.read.option("basePath", self.delta).parquet(self.delta)
                .where(F.col(BATCH) == int(batch_id)).select(*self._stored()))
        if self.partition:
            rows = rows.withColumn(self.partition, F.col(self.partition).cast("string"))
        return rows

    def _empty(self, spark: SparkSession, with_batch: bool) -> DataFrame | None:
        """No stored rows: an empty frame with the recorded schema, or None
        when nothing was ever written."""
        schema_path = f"{self.root}/{SCHEMA_FILE}"
        if not exists(spark, schema_path):
            return None
        schema = T.StructType.fromJson(json.loads(_read_text(spark, schema_path)))
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH, F.lit(0)) if with_batch else empty

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """One row per key; the table's columns in order, or only ``columns``.

        Naming the columns keeps the rest out of the per-key aggregate, so
        the scan reads only those columns (plus key and order).
        """
        raw = self.raw(spark)
        if raw is None:
            raise FileNotFoundError(f"keyed table {self.root} holds no batch yet")
        return self._visible(self.latest(raw, columns), columns)

    def _visible(self, winners: DataFrame, columns: list[str] | None = None) -> DataFrame:
        if self.deletes:
            winners = winners.where(F.col(LIVE))
        return winners.select(*(columns or self.columns))

    def read_where(self, spark: SparkSession, condition,
                   columns: list[str] | None = None) -> DataFrame:
        """One row per key among the versions that meet ``condition``.

        Meant for conditions on the partition column, which prune the scan
        to the matching folders. Tables whose keys can change partition need
        ``track_moves``.
        """
        raw = self.raw(spark)
        if raw is None:
            raise FileNotFoundError(f"keyed table {self.root} holds no batch yet")
        return self._visible(self.latest(raw.where(condition), columns), columns)

    def latest(self, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Reduce versions to one row per key by the table's order, carrying
        ``columns`` (all stored columns by default)."""
        stored = self._stored()
        wanted = stored if columns is None else list(columns)
        payload = [c for c in wanted if c not in self.key and c not in self.order + [LIVE]]
        pick = F.max if self.keep == "max" else F.min
        lead = [F.col(c) for c in self.order]
        if self.deletes:
            # At an equal order a live row beats its delete marker: the
            # liveness field sorts live first in the direction picked.
            live = F.col(LIVE) if self.keep == "max" else ~F.col(LIVE)
            lead.append(live.alias("_liveness"))
        best = pick(F.struct(*lead, *payload)).alias("_best")
        out = [F.col(f"_best.{c}").alias(c) for c in self.order]
        if self.deletes:
            flag = F.col("_best._liveness")
            out.append((flag if self.keep == "max" else ~flag).alias(LIVE))
        return (rows.groupBy(*self.key).agg(best)
                .select(*self.key, *out, *[F.col(f"_best.{c}").alias(c) for c in payload]))

    def current(self, spark: SparkSession, keys: DataFrame) -> DataFrame | None:
        """Stored winners for the given keys only (a semi join), or None
        when the table is empty."""
        raw = self.raw(spark)
        if raw is None:
            return None
        return self.latest(raw.join(keys.select(*self.key).distinct(), self.key, "left_semi"))

    def last_batch(self, spark: SparkSession) -> int | None:
        """The highest batch id stored, or None."""
        raw = self.raw(spark)
        if raw is None:
            return None
        snap = self._snapshot(spark)
        ids = []
        if snap is not None:
            ids.append(snap[1])
        if _has_batches(spark, self.delta):
            top = (spark.read.option("basePath", self.delta).parquet(self.delta)
                   .agg(F.max(BATCH)).first()[0])
            if top is not None:
                ids.append(int(top))
        return max(ids) if ids else None

    def compact(self, spark: SparkSession) -> str | None:
        """Write every key once into a new snapshot covering all batches so
        far; return its path, or None when there is nothing to compact."""
        top = self.last_batch(spark)
        if top is None:
            return None
        target = f"{self.root}/snapshot-{top:012d}"
        if exists(spark, f"{target}/{COMPLETE}"):
            return target
        rows = self.latest(self.raw(spark))
        if self.deletes and not self.keep_markers:
            rows = rows.where(F.col(LIVE))
        rows = rows.select(*self._stored())
        writer = rows.write.mode("overwrite")
        if self.partition:
            writer = writer.partitionBy(self.partition)
        writer.parquet(target)
        _mark(spark, f"{target}/{COMPLETE}")
        return target
