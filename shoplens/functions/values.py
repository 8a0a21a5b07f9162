"""Scalar expressions over text fields: times, money, masks and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats that row images and reports use.
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Seven asterisks replace the rest of a phone number.
PHONE_MASK = "*******"

# A plain decimal number: optional minus, digits, optional fraction.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits dropped."""
    return F.unix_millis(ts)


def utc_day(ts_millis: Column) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds in the session zone (UTC)."""
    return F.date_format(F.timestamp_millis(ts_millis), DATE_FORMAT)


def utc_hour(ts_millis: Column) -> Column:
    """Two-digit hour of epoch milliseconds in the session zone (UTC)."""
    return F.date_format(F.timestamp_millis(ts_millis), "HH")


def real_date_time(text: Column) -> Column:
    """True when text is a real calendar time written exactly
    ``yyyy-MM-dd HH:mm:ss``."""
    return (F.coalesce(text.rlike(_DATE_TIME_SHAPE), F.lit(False))
            & F.try_to_timestamp(text, F.lit(DATE_TIME_FORMAT)).isNotNull())


def real_date(text: Column) -> Column:
    """The date when text is a real date written exactly ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def money(text: Column) -> Column:
    """Money text as decimal(18,2) when it is a plain decimal number, else null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("decimal(18,2)"))


def whole_number(text: Column) -> Column:
    """Text as an int when it is a whole number, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def mask_phone(tel: Column) -> Column:
    """First four characters, then always seven asterisks; null stays null."""
    return F.concat(F.substring(tel, 1, 4), F.lit(PHONE_MASK))


def date_part(date_time: Column) -> Column:
    """Text before the space of ``yyyy-MM-dd HH:mm:ss``, no zone shift."""
    return F.substring_index(date_time, " ", 1)


def hour_part(date_time: Column) -> Column:
    """First two characters after the space of ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(F.substring_index(date_time, " ", -1), 1, 2)


def share_pct(count: Column, total: Column) -> Column:
    """Percentage to one decimal, halves rounded up: floor(1000 c / n + 0.5) / 10,
    and 0.0 when the total is 0."""
    pct = F.floor(count.cast("double") * 1000.0 / total.cast("double") + 0.5) / 10.0
    return F.when(total > 0, pct).otherwise(F.lit(0.0))


def age_in_years(birthday: Column, as_of: Column) -> Column:
    """Whole days from birthday to as_of divided by 365, truncated toward
    zero; 0 when either date is unknown."""
    days = F.datediff(as_of, birthday)
    return F.coalesce((days / F.lit(365)).cast("int"), F.lit(0))
