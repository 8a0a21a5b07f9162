"""Search tokenizer, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a single Han character, or a maximal run of other Unicode
# letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of text; everything that is not a letter or digit
    separates. Null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column) -> Column:
    """Tokens of text without repeats."""
    return F.array_distinct(tokens(text))
