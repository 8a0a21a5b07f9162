"""App-log operators: decode, stamp, route and quarantine received logs.

Every log is parsed once, strictly: the same parse yields the body fields and
whether the body is a JSON object at all. Copies of a landing (same
``log_id``) are identical rows, so filters and projections run before the
``log_id`` dedup and the dedup shuffles only the narrow columns that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import fields, is_object, with_key, with_parsed
from shoplens.functions.values import epoch_millis, utc_day, utc_hour
from shoplens.schemas import EVENT_FIELDS, STARTUP_FIELDS

STARTUP = "startup"
EVENT = "event"


def parsed_logs(app_logs: DataFrame, names: list[str]) -> DataFrame:
    """One row per landed log: ``log_id``, ``received_at``, ``ts`` (receive
    time in epoch ms), ``is_object`` and the named body fields as text.
    A ``ts`` inside the body is never used."""
    return (with_parsed(app_logs.select("log_id", "received_at", "body"), "body", names)
            .select("log_id", "received_at",
                    epoch_millis(F.col("received_at")).alias("ts"),
                    is_object(F.col("_p"), F.col("body")).alias("is_object"),
                    *[fields(F.col("_p"))[f].alias(f) for f in names]))


def is_startup(type_col) -> F.Column:
    """Only the exact text ``startup`` marks an app launch."""
    return F.coalesce(type_col == F.lit(STARTUP), F.lit(False))


def startups(app_logs: DataFrame, dedup: bool = True) -> DataFrame:
    """Launch records: ``log_id``, startup body fields, ``ts``.

    ``dedup=False`` leaves landing copies in, for consumers whose result does
    not change with copies (minimum per key, distinct counts), which then skip
    a shuffle.
    """
    logs = parsed_logs(app_logs, STARTUP_FIELDS)
    out = (logs.where(F.col("is_object") & is_startup(F.col("type")))
           .select("log_id", *STARTUP_FIELDS, "ts"))
    return out.dropDuplicates(["log_id"]) if dedup else out


def events(app_logs: DataFrame, dedup: bool = True) -> DataFrame:
    """In-app event records: every object log that is not a launch, even one
    without a type. Page and item ids sent as numbers or text both give text."""
    logs = parsed_logs(app_logs, EVENT_FIELDS)
    out = (logs.where(F.col("is_object") & ~is_startup(F.col("type")))
           .select("log_id", *EVENT_FIELDS, "ts"))
    return out.dropDuplicates(["log_id"]) if dedup else out


def with_log_time(records: DataFrame) -> DataFrame:
    """Add ``logDate`` and two-digit ``logHour``, the UTC day and hour of ``ts``."""
    return (records.withColumn("logDate", utc_day(F.col("ts")))
            .withColumn("logHour", utc_hour(F.col("ts"))))


def stamped_logs(app_logs: DataFrame) -> DataFrame:
    """The collector's output: one row per distinct object log with its
    topic, receive time ``ts``, UTC ``log_date`` and ``value``, the body with
    ``ts`` set to the receive time and everything else unchanged."""
    ok = (with_parsed(app_logs.select("log_id", "received_at", "body"), "body", ["type"])
          .where(is_object(F.col("_p"), F.col("body")))
          .dropDuplicates(["log_id"]))
    ts = epoch_millis(F.col("received_at"))
    return ok.select(
        "log_id",
        F.when(is_startup(fields(F.col("_p"))["type"]), F.lit(STARTUP)).otherwise(F.lit(EVENT))
        .alias("topic"),
        ts.alias("ts"),
        utc_day(ts).alias("log_date"),
        with_key(F.col("body"), "ts", ts).alias("value"))


def rejected_logs(app_logs: DataFrame) -> DataFrame:
    """Landed logs whose body is not a JSON object, once per ``log_id``,
    with ``log_id``, ``received_at`` and ``body`` unchanged."""
    parsed = with_parsed(app_logs.select("log_id", "received_at", "body"), "body", [])
    return (parsed.where(~is_object(F.col("_p"), F.col("body")))
            .select("log_id", "received_at", "body")
            .dropDuplicates(["log_id"]))


def decoded_startups(app_logs: DataFrame) -> DataFrame:
    """Typed launch records, one per distinct ``log_id``."""
    return startups(app_logs).select("log_id", *STARTUP_FIELDS, "ts")


def decoded_events(app_logs: DataFrame) -> DataFrame:
    """Typed event records, one per distinct ``log_id``."""
    return events(app_logs).select("log_id", *EVENT_FIELDS, "ts")
