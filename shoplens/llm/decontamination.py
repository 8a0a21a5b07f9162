"""Benchmark passages in documents, also with other numbers, names or units.

Texts are brought to a template first: numbers, names and units after numbers
become typed placeholders, letters are lower-cased, marks dropped. Five-word
windows of the benchmark's templates are looked up among those of all
documents; a document that has most of an item's windows holds the item. Where
placeholders matched, their values must correspond one to one, as they do when
a question was given new values, or the match is chance. A document can hold an
item several times with different values, so each copy is looked at apart.

Every capitalised word counts as a name, since a name can begin a sentence.
Items are therefore also looked up in lower case, for documents that write them
so, and documents written mostly in capitals are read in lower case. Items that are short or mostly placeholders are looked up by their real
words, numbers and signs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import unused

WORDS = 5
SHARE = 0.8            # of an item's windows that a document must have
CONSISTENT = 0.8       # of the placeholders whose values must correspond
LITERAL = 2            # words of a window that are no placeholders, at least
SHORTEST = 3           # words, numbers and signs of an item looked up by these; fewer are no evidence
BROADCAST_WINDOWS = 2_000_000  # 24 bytes each; more are joined by shuffling
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
# Units that may follow a number.
UNITS = ("%", "°c", "°f", "cm", "mm", "km", "m", "mi", "miles", "feet", "ft", "inches", "kg", "g", "mg",
         "lb", "lbs", "pounds", "l", "ml", "liters", "litres", "gallons", "s", "ms", "min", "minutes", "h",
         "hours", "days", "weeks", "months", "years", "km/h", "mph", "w", "kw", "v", "hz", "gb", "mb",
         "dollars", "euros", "cents", "usd", "eur", "$", "€", "£")


def template(text: Column) -> Column:
    """The text's template; white space stays where it is."""
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS), key=len, reverse=True))
    out = F.regexp_replace(F.coalesce(text, F.lit("")),
                           r"(?=\p{Lu})(?<![\p{L}\p{N}°'’-])\p{Lu}[\p{L}'’-]*", NAME)
    out = F.regexp_replace(F.lower(out), r"\d(?:[\d.,:/]*\d)?", NUMBER)
    out = F.regexp_replace(out, rf"{NUMBER}(\s?)(?:{units})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")
    return F.regexp_replace(out, rf"[^\p{{L}}\p{{M}}\s{NAME}-{UNIT}]+", "")


def _without_capitals(text: Column) -> Column:
    """Texts in capitals or title case in lower case, others as they are. Where
    most words have a capital, it doesn't tell names from other words."""
    capital, small = (F.regexp_count(text, F.lit(rf"(?<![\p{{L}}'’]){kind}")) for kind in (r"\p{Lu}", r"\p{Ll}"))
    return F.when(capital > small, F.lower(text)).otherwise(text)


def _windows(words: Column, length: int = WORDS) -> Column:
    """Every run of ``length`` elements; a shorter array is one run, an empty
    one has none."""
    count = F.greatest(F.size(words) - length + 1, F.lit(1))
    return F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(1), count), lambda i: F.slice(words, i, length)))


def _template_words(text: Column) -> Column:
    return F.filter(F.split(template(text), r"\s+"), lambda w: w != "")


def _window_hashes(rows: DataFrame, words: Column, lengths: list[int], *keep: str) -> DataFrame:
    # The words are named first, so that they are made once for each row.
    named = rows.select(*keep, F.explode(F.array(words)).alias("words"))
    hashes = [F.transform(_windows(F.col("words"), n), lambda w: F.xxhash64(w)) for n in lengths]
    return named.select(*keep, F.explode(hashes[0] if len(hashes) == 1 else F.concat(*hashes)).alias("window"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) and ``benchmark`` (item_id, text) -> a row for
    each document and item that it holds: ``doc_id``, ``content`` (its text's
    xxhash64), ``item_id``, ``share`` of the item's windows found, and
    ``changed``, whether it has other values than the item.

    Null and empty texts hold nothing and are held by nothing. Equal rows give
    one result; documents of one id but different texts are looked at apart.
    """
    keyed = docs.select("doc_id", _without_capitals(F.col("text")).alias("text"), F.xxhash64("text").alias("content"))
    items = benchmark.select("item_id", "text").distinct()
    asked = _item_windows(items).checkpoint()
    found = _found(_window_hashes(keyed, _template_words(F.col("text")), [WORDS], "doc_id", "content"),
                   asked.where("counts").select("item_id", "key", "window").distinct())
    held = _consistent(found.checkpoint(), keyed, asked)
    literal = _literal_leaks(keyed, items)
    if literal is None:
        return held
    return (held.unionByName(literal).groupBy("doc_id", "content", "item_id")
            .agg(F.max("share").alias("share"), F.min("changed").alias("changed")))


def _found(there: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents' windows and those ``wanted`` -> documents and items of which
    they have enough windows. Windows of one ``key`` stand for each other."""
    totals = wanted.groupBy("item_id").agg(F.countDistinct("key").alias("windows"))
    small = wanted.count() <= BROADCAST_WINDOWS
    return (there.join(F.broadcast(wanted) if small else wanted, "window")
            .groupBy("doc_id", "content", "item_id").agg(F.countDistinct("key").alias("found"))
            .join(totals, "item_id").withColumn("share", F.col("found") / F.col("windows"))
            .where(F.col("share") >= SHARE).drop("found", "windows"))


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows of each item as written and in lower case, both with the first
    one's hash as ``key``, and whether that one has enough words of its own."""
    texts = items.withColumn("whole", F.xxhash64("text"))
    written = _valued_windows(texts, "item_id", "whole")
    lower = _valued_windows(texts.withColumn("text", F.lower("text")), "item_id", "whole")
    keys = written.select("item_id", "whole", "at", "counts", F.col("window").alias("key"))
    return (written.unionByName(lower).drop("counts").join(keys, ["item_id", "whole", "at"]).drop("whole")
            .withColumnRenamed("values", "asked").distinct())


def _own_words(run: Column) -> Column:
    """Whether a window has enough words that are no placeholders."""
    return F.size(F.filter(run, lambda w: ~_is_slot(w))) >= F.least(F.lit(LITERAL), F.size(run))


def _literal_leaks(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items whose templates are too short or have no window with enough words
    of its own, found as they are; None if there are no such items."""
    real = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{M}]+|\d(?:[\d.,:/]*\d)?|[^\s\p{L}\p{M}\d.,:;!?\"'()]"), F.lit(0))
    words = _template_words(F.col("text"))
    few = (items.where((F.size(words) < WORDS) | ~F.exists(_windows(words), _own_words))
           .select("item_id", real.alias("words")).where(F.size("words") >= SHORTEST))
    lengths = sorted(r[0] for r in few.select(F.least(F.size("words"), F.lit(WORDS))).distinct().collect())
    if not lengths:
        return None
    wanted = _window_hashes(few, F.col("words"), [WORDS], "item_id").distinct()
    return _found(_window_hashes(docs, real, lengths, "doc_id", "content"),
                  wanted.withColumn("key", F.col("window"))).withColumn("changed", F.lit(False))


def _is_slot(word: Column) -> Column:
    return word.rlike(f"[{NAME}-{UNIT}]")


def _valued_windows(rows: DataFrame, *keep: str) -> DataFrame:
    """Every window with its place ``at``, the number of words of its text
    (``size``), the ``values`` that its placeholders stand for, and whether it
    ``counts``, having enough other words."""
    pairs = F.filter(F.arrays_zip(F.split(template(F.col("text")), r"\s+").alias("word"),
                                  F.split(F.lower("text"), r"\s+").alias("value")),
                     lambda x: x["word"] != "")
    runs = (rows.select(*keep, F.explode(F.array(pairs)).alias("words"))
            .select(*keep, F.size("words").alias("size"), F.posexplode(_windows(F.col("words"))).alias("at", "run")))
    words = F.transform("run", lambda x: x["word"])
    return runs.select(
        *keep, "size", "at", F.xxhash64(words).alias("window"), _own_words(words).alias("counts"),
        F.transform(F.filter("run", lambda x: _is_slot(x["word"])), lambda x: F.regexp_replace(
            x["value"], r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}%°$€£]+$", "")).alias("values"))


def _consistent(found: DataFrame, docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Drop matches whose placeholders' values do not correspond, neither in
    one copy of the item nor over the whole document, where an item's parts
    may lie far from each other."""
    pair = ["content", "item_id"]
    texts = docs.select("content", "text").join(
        found.select("content").distinct(), "content").dropDuplicates(["content"])
    there = _valued_windows(texts, "content").select("content", "window", "values", F.col("at").alias("place"))
    # Equal texts have equal slots, so texts and items are compared, not rows.
    met = found.select(pair).distinct().join(asked, "item_id").join(there, ["content", "window"]).checkpoint()
    whole = met.where(F.size("values") > 0).select(
        *pair, F.lit(None).cast("long").alias("copy"), "window", "asked", "values").distinct()
    slots = (whole.unionByName(_copies(met, asked), allowMissingColumns=True)
             .select(*pair, "copy", F.explode_outer(F.arrays_zip("asked", "values")).alias("slot"))
             .groupBy(*pair, "copy", "slot").agg(F.count("slot").alias("times")))
    each = slots.groupBy(*pair, "copy", "slot.asked").agg(
        F.max("times").alias("agreed"), F.sum("times").alias("all"),
        F.max(F.col("slot.asked") != F.col("slot.values")).alias("changed"))
    copies = each.groupBy(*pair, "copy").agg(
        F.coalesce(F.try_divide(F.sum("agreed"), F.sum("all")), F.lit(1.0)).alias("agreement"),
        F.coalesce(F.max("changed"), F.lit(False)).alias("changed"))
    # A copy with the item's own values counts before others.
    held = copies.groupBy(pair).agg(
        F.max("agreement").alias("agreement"),
        F.min(F.when(F.col("agreement") >= CONSISTENT, F.col("changed"))).alias("changed"))
    return (found.join(held, pair, "left")
            .where(F.coalesce("agreement", F.lit(1.0)) >= CONSISTENT)
            .select("doc_id", *pair, "share", F.coalesce("changed", F.lit(False)).alias("changed")))


def _copies(met: DataFrame, asked: DataFrame) -> DataFrame:
    """Matched windows by the copy of the item that they belong to.

    In a copy, windows lie as far from the document's start as from the item's
    plus one shift, or a few near ones if words were added or dropped. Copies
    are therefore looked for in stretches of an item's length that overlap by
    half. A window found more than once in one goes with the commonest shift.
    """
    group = ["content", "item_id", "copy"]
    shift, half = F.col("place") - F.col("at"), F.ceil(F.col("size") / 2)
    near = (met.withColumn("shift", shift).withColumn("stretch", F.floor(shift / half))
            .withColumn("copy", F.explode(F.array("stretch", F.col("stretch") - 1)))
            .withColumn("times", F.count("*").over(Window.partitionBy(*group, "shift"))))
    best = near.groupBy(*group, "at").agg(F.max_by(
        F.struct("key", "counts", "asked", "values"), F.struct("times", -F.col("shift"))).alias("best"))
    keys = F.countDistinct(F.when(F.col("best.counts"), F.col("best.key")))
    totals = asked.where("counts").groupBy("item_id").agg(F.countDistinct("key").alias("windows"))
    whole = (best.groupBy(group).agg(keys.alias("has")).join(totals, "item_id")
             .where(F.col("has") >= SHARE * F.col("windows")).select(group))
    return best.join(whole, group).select(*group, "best.asked", "best.values")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept."""
    content = unused(docs, "content")
    held = leaks(docs, benchmark).select(F.col("content").alias(content)).distinct()
    return (docs.withColumn(content, F.xxhash64("text")).join(held, content, "left_anti")
            .select(docs.columns))
