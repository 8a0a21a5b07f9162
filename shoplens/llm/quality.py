"""Text quality by compression.

Zstandard dictionaries hold samples of good and of bad labelled text. A text
that one of them compresses better resembles that kind; the difference of the
two sizes, relative to their sum, is calibrated to a probability.

Texts are compressed as they are, so their words count, and a second time as
patterns, which also hold for words never seen: each word becomes its letter
case, a word that repeats the one before becomes ``=``, marks stay. Both are
compressed in short segments, since later parts of a long text would otherwise
resemble the text's own beginning more than either dictionary.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, replace
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shoplens.llm.common import slices

SAMPLE = 3000           # labelled documents of each kind that a model is fitted on
# Segments are taken in turn from all texts, so a full dictionary has one each of
# about 460 texts, or of patterns all of the up to 1500 there are.
DICTIONARY_BYTES = 120_000
TEXT_SEGMENT, PATTERN_SEGMENT = 256, 64  # bytes
SEGMENTS_PER_TEXT = 4   # that one text adds to a dictionary at most
LEVEL = 12
MEMO = 100_000
WORD = re.compile(r"[^\W\d_]+|\d+")


class _Patterns(dict):
    """Word -> its pattern, remembered."""

    def __missing__(self, word: str) -> str:
        if len(self) > MEMO:
            self.clear()
        self[word] = found = WORD.sub(self._kind, word)
        return found

    @staticmethod
    def _kind(match: re.Match) -> str:
        run = match[0]
        if run[0].isdigit():
            return "0"
        if len(run) > 1 and run.isupper():
            return "A"
        return "T" if run[0].isupper() else "a"

    def segments(self, text: str | None) -> tuple[list[bytes], list[bytes]]:
        """The text's segments and its pattern's."""
        words = (text or "").split()
        pattern = " ".join("=" if word == last else self[word] for last, word in zip([None, *words], words))
        return _cut(" ".join(words), TEXT_SEGMENT), _cut(pattern, PATTERN_SEGMENT)


def _cut(text: str, size: int) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + size] for i in range(0, len(data), size)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of (good, bad) texts and of their patterns, and the weights
    of both differences and of a constant."""
    texts: tuple[bytes, bytes]
    patterns: tuple[bytes, bytes]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def differences(self):
        """A function from text to the normalised differences of its sizes and
        of its pattern's, from -1 (bad) to 1 (good); 0 for empty texts."""
        def compressor(content: bytes):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False)
        pairs = [tuple(map(compressor, kinds)) for kinds in (self.texts, self.patterns)]
        patterns, frame = _Patterns(), len(pairs[0][0].compress(b""))

        def measure(text: str | None) -> list[float]:
            found = []
            for (good, bad), segments in zip(pairs, patterns.segments(text), strict=True):
                as_good = sum(len(good.compress(s)) - frame for s in segments)
                as_bad = sum(len(bad.compress(s)) - frame for s in segments)
                found.append((as_bad - as_good) / max(1, as_bad + as_good))
            return found
        return measure


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) that have ``labels`` (doc_id, quality 0 or
    1; others are ignored).

    At most ``sample`` documents of each kind are used, those first by a hash
    of their id: even hashes fill the dictionaries, odd ones calibrate.
    """
    ids = labels.where("quality in (0, 1)").select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("order")).distinct()
    chosen = None
    for kind in (0, 1):
        some = ids.where(F.col("quality") == kind).orderBy("order").limit(sample)
        chosen = some if chosen is None else chosen.union(some)
    # Twice the sample at most, so the texts stay where they are.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def samples(batches):
        patterns = _Patterns()
        for batch in batches:
            parts = [[sorted(segments, key=zlib.crc32)[:SEGMENTS_PER_TEXT] for segments in patterns.segments(t.as_py())]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["quality"], batch["order"], pa.array(parts, pa.list_(pa.list_(pa.binary())))],
                ["quality", "order", "parts"])
    rows = sorted(texts.where("order % 2 = 0").mapInArrow(
        samples, "quality int, order long, parts array<array<binary>>").collect())

    def dictionary(kind: int, which: int) -> bytes:
        parts = [row["parts"][which] for row in rows if row["quality"] == kind]
        content = b"".join(bytes(p) + b"\n" for turn in zip_longest(*parts) for p in turn if p is not None)
        # Zstandard takes at least 8 bytes; without examples both sizes are equal.
        return (content or b" " * 8).ljust(8)[:DICTIONARY_BYTES]
    model = QualityModel(*((dictionary(1, which), dictionary(0, which)) for which in (0, 1)))
    measured = with_differences(
        texts.where("order % 2 <> 0").select("text", "quality"), model).select("differences", "quality").collect()
    return replace(model, weights=_calibrated(np.array([[*x, y] for x, y in measured], float).reshape(-1, 3)))


def _calibrated(measured: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights of a logistic curve through (differences, label), the constant's
    last. The labels are drawn in by one example each so that they stay finite."""
    x, y = measured[:, :-1], measured[:, -1]
    good = y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    rows = np.column_stack([x, np.ones(len(x))])
    curve = np.zeros(rows.shape[1])
    ridge = 1e-3 * np.eye(len(curve))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        step = np.linalg.solve(rows.T * (p * (1 - p)) @ rows + ridge,
                               rows.T @ (target - p) - ridge @ curve)
        curve = curve + np.clip(step, -10, 10)
    return tuple(curve.tolist())


def with_differences(docs: DataFrame, model: QualityModel, column: str = "differences") -> DataFrame:
    """``docs`` with the differences of its whole ``text`` as a last column."""
    def run(batches):
        measure = model.differences()
        for batch in slices(batches):
            values = pa.array([measure(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, column])
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, ArrayType(DoubleType()))]))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability from 0 to 1 that its ``text`` is good as a
    last column. Null and empty texts get the curve's middle; no other column
    is looked at."""
    measured = with_differences(docs, model, column)
    text, pattern, constant = model.weights
    sum_of_both = F.col(column)[0] * text + F.col(column)[1] * pattern + constant
    return measured.withColumn(column, 1 / (1 + F.exp(-sum_of_both)))
