"""JSON column expressions: one strict parse that yields both validity and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options that keep Spark's JSON reader to standard JSON (no single
# quotes, no NaN/Infinity, no leading zeros, no raw control characters).
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "mode": "PERMISSIVE"}

# Filled when the text between braces does not parse as one value.
_BROKEN = "_broken"

# JSON whitespace.
_WS = " \t\r\n"


def parse_object(text: Column, names: list[str]) -> Column:
    """Parse JSON text into a one-element array holding a struct of the
    named keys, each as text; see :func:`fields` and :func:`is_object`.

    The text is parsed wrapped in ``[`` and ``]``: a lone object then reads
    as a one-element array, while trailing text, a second value or a cut-off
    object makes the whole array malformed, which the parser reports as
    null. So one parse both validates the text and extracts the fields.
    """
    element = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(element), STRICT)


def with_parsed(df: DataFrame, text: str, names: list[str], alias: str = "_p") -> DataFrame:
    """Add :func:`parse_object` of column ``text`` as column ``alias``.

    The parse is produced by a one-row generator rather than a projection.
    Catalyst pushes filters through projections by inlining their
    expressions, which would copy the parse into every predicate that reads
    a field and evaluate it below any repartition; filters cannot move below
    a generator, so each text is parsed exactly once, where it is placed.
    """
    parsed = parse_object(F.col(text), names).alias(alias)
    return df.select("*", F.inline(F.array(F.struct(parsed))))


def fields(parsed: Column) -> Column:
    """The struct of named keys from :func:`parse_object`.

    Strings come out as sent; numbers, booleans and nested values come out
    in their JSON form (``7`` gives ``'7'``); a missing key or JSON null
    gives null. Keys match exactly, case included.
    """
    return F.get(parsed, 0)


def is_object(parsed: Column, text: Column) -> Column:
    """True when ``text`` is standard JSON with one object at the top level.

    Beyond a clean parse of exactly one element, the text must open and
    close with braces (JSON whitespace aside), which rules out a bare array
    or scalar. A closing bracket can end the array early and hide what
    follows, as in ``{"a":1}]junk}``; a text that has one must also parse as
    the value of a key.
    """
    kind = T.StructType([T.StructField("k", T.StringType()), T.StructField(_BROKEN, T.StringType())])
    as_value = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), kind,
                           {**STRICT, "columnNameOfCorruptRecord": _BROKEN})
    trimmed = F.trim(text, F.lit(_WS))
    return F.coalesce(
        parsed.isNotNull() & (F.size(parsed) == 1) & F.get(parsed, 0).isNotNull()
        & trimmed.startswith("{") & trimmed.endswith("}")
        & (~text.contains("]") | as_value[_BROKEN].isNull()),
        F.lit(False))


def with_key(text: Column, key: str, value: Column) -> Column:
    """The text of a JSON object with ``key`` set to the JSON number ``value``;
    every other key and value, nested ones included, keeps its JSON value.

    Where the key does not occur, which is nearly always, it is put before the
    closing brace and the rest stays as it is, digit for digit. Only objects
    that may hold the key (escapes could spell it) are written anew.
    """
    stamp = F.concat(F.lit(f'"{key}":'), value.cast("string"), F.lit("}"))
    trimmed = F.rtrim(text, F.lit(_WS))
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - 1)
    comma = F.when(F.trim(head, F.lit(_WS)) == "{", F.lit("")).otherwise(F.lit(","))
    return F.when(text.contains(f'"{key}"') | text.contains("\\u"), _rewritten(text, key, stamp)).otherwise(
        F.concat(head, comma, stamp))


def _rewritten(text: Column, key: str, stamp: Column) -> Column:
    """The object without ``key``, written anew and ended by ``stamp``."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(text, T.MapType(T.StringType(), T.VariantType()), strict)
    # Variants hold 38 digits; longer numbers are taken as they are written.
    written = F.from_json(text, T.MapType(T.StringType(), T.StringType()), strict)

    def entry(e: Column) -> Column:
        value, as_text = e["value"], F.try_element_at(written, e["key"])
        long = as_text.rlike("[0-9]{39}") & ~F.schema_of_variant(value).startswith("STRING")
        name = F.to_json(F.array(e["key"]))
        return F.concat(F.substring(name, F.lit(2), F.length(name) - 2), F.lit(":"),
                        F.when(long, as_text).otherwise(F.coalesce(F.to_json(value), F.lit("null"))), F.lit(","))
    kept = F.filter(F.map_entries(values), lambda e: e["key"] != key)
    return F.concat(F.lit("{"), F.array_join(F.transform(kept, entry), ""), stamp)
