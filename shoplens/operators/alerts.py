"""Coupon-abuse alerts over five-minute windows sliding by five seconds.

Windows are ``[s, s + 300 s)`` for every ``s`` a multiple of 5 s, so an
event at ``ts`` lies in the 60 windows whose first 5-second slot runs from
``ts div 5000 - 59`` to ``ts div 5000``. Rather than copying every event
into its 60 windows, events are reduced once to one row per device and
5-second slot (:func:`slot_activity`), and every consumer works from that
aggregate, so the app log is decoded once and Spark reuses the one shuffle:

* candidate windows spread only the slots holding a coupon claim or a
  click, and are kept when they hold 3 or more coupon accounts and no click;
* the evidence lists (accounts, items, all event names) are built for the
  flagged windows only, by spreading those few windows back over their 60
  slots and joining the slot aggregate on ``(mid, slot)``.

A busy device costs one row per 5-second slot it is active in, so no task
ever holds more than a window's worth of one device's slots. Landing copies
of a log are identical rows; sets absorb them, and the event list keeps one
entry per distinct ``log_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.logs import events

SLIDE_MS = 5_000
WINDOW_MS = 300_000
SLOTS = WINDOW_MS // SLIDE_MS
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"


def event_slots(app_logs: DataFrame) -> DataFrame:
    """Events with a device: ``log_id``, ``mid``, ``uid``, ``evid``,
    ``itemid``, ``ts`` and ``slot`` (``ts div 5000``); copies kept."""
    return (events(app_logs, dedup=False).where(F.col("mid").isNotNull())
            .select("log_id", "mid", "uid", "evid", "itemid", "ts",
                    F.floor(F.col("ts") / SLIDE_MS).cast("long").alias("slot")))


def slot_activity(ev: DataFrame, event: Column | None = None) -> DataFrame:
    """One row per device and 5-second slot: coupon accounts and items (sets),
    the distinct events as ``(ts, evid, log_id)`` structs, or as ``event``, and
    whether an item was clicked."""
    event = F.struct("ts", "evid", "log_id") if event is None else event
    coupon = F.col("evid") == COUPON
    return ev.groupBy("mid", "slot").agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(coupon, F.col("itemid"))).alias("items"),
        F.collect_set(event).alias("events"),
        F.coalesce(F.bool_or(F.col("evid") == CLICK), F.lit(False)).alias("clicked"))


def _spread(slots: DataFrame) -> DataFrame:
    """Copy each slot row into the 60 windows that contain it, as ``wslot``,
    the window's first slot."""
    offsets = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    return (slots.withColumn("_k", F.explode(offsets))
            .withColumn("wslot", F.col("slot") - F.col("_k")).drop("_k"))


def _window_start(wslot: Column) -> Column:
    return F.timestamp_millis(wslot * SLIDE_MS)


def _union_size(sets: str) -> Column:
    return F.size(F.array_distinct(F.flatten(F.collect_list(sets))))


def device_window_activity(app_logs: DataFrame) -> DataFrame:
    """One row per device and window holding any of its events: distinct
    coupon accounts and items, event count and whether an item was clicked.

    Each slot goes to the one or two 5-minute buckets in which its windows
    start, and windows are formed within a bucket, so that slots are shuffled
    and not their 60 windows. A bucket's windows read 119 slots at most.
    """
    per_slot = slot_activity(event_slots(app_logs), F.col("log_id")).select(
        "mid", "slot", "uids", "items", F.size("events").alias("n"), "clicked")
    first, last = (F.floor((F.col("slot") - k) / SLOTS) for k in (SLOTS - 1, 0))
    per_bucket = (per_slot.withColumn("bucket", F.explode(F.sequence(first, last)))
                  .groupBy("mid", "bucket")
                  .agg(F.collect_list(F.struct("slot", "uids", "items", "n", "clicked")).alias("slots")))
    start = F.col("bucket") * SLOTS
    starts = F.transform("slots", lambda s: F.sequence(
        F.greatest(start, s["slot"] - (SLOTS - 1)), F.least(start + (SLOTS - 1), s["slot"])))
    per_window = (per_bucket.withColumn("wslot", F.explode(F.array_distinct(F.flatten(starts))))
                  .withColumn("inside", F.filter("slots", lambda s: s["slot"].between(
                      F.col("wslot"), F.col("wslot") + (SLOTS - 1)))))
    return per_window.select(
        "mid", _window_start(F.col("wslot")).alias("window_start"),
        F.size(F.array_distinct(F.flatten("inside.uids"))).alias("coupon_accounts"),
        F.size(F.array_distinct(F.flatten("inside.items"))).alias("coupon_items"),
        F.aggregate("inside.n", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("events"),
        F.exists("inside.clicked", lambda clicked: clicked).alias("clicked"))


def candidate_buckets(per_slot: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """``(mid, bucket)`` of 5-minute buckets (60 slots) in which a flagged
    window may start.

    A window starting in bucket ``b`` covers slots of buckets ``b`` and
    ``b + 1`` only, so it can hold ``min_accounts`` coupon accounts only if
    those two buckets together do. Devices that never gather that many
    accounts within two buckets, which is nearly all of them, drop out here
    at the cost of one small aggregate per device and bucket.
    """
    claims = per_slot.where(F.size("uids") > 0).select(
        "mid", F.floor(F.col("slot") / SLOTS).alias("bucket"), "uids")
    per_bucket = claims.groupBy("mid", "bucket").agg(
        F.array_distinct(F.flatten(F.collect_list("uids"))).alias("uids"))
    starts = per_bucket.select(
        "mid", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)).alias("bucket"), "uids")
    return (starts.groupBy("mid", "bucket")
            .agg(_union_size("uids").alias("accounts"))
            .where(F.col("accounts") >= min_accounts).select("mid", "bucket"))


def flagged_windows(per_slot: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """``(mid, wslot)`` of windows with enough coupon accounts and no click.

    Only slots with a coupon claim or a click can decide a window, and only
    those in candidate buckets (:func:`candidate_buckets`) and the bucket
    after each are spread over windows. A window whose start is outside the
    candidates may see only some of its slots, but then it holds fewer
    accounts than needed in any case, so the result is exact.
    """
    cand = candidate_buckets(per_slot, min_accounts)
    needed = cand.select("mid", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1))
                         .alias("bucket")).distinct()
    deciding = (per_slot.where((F.size("uids") > 0) | F.col("clicked"))
                .select("mid", "slot", "uids", "clicked",
                        F.floor(F.col("slot") / SLOTS).alias("bucket"))
                .join(needed, ["mid", "bucket"], "left_semi"))
    per_window = _spread(deciding).groupBy("mid", "wslot").agg(
        _union_size("uids").alias("accounts"), F.bool_or("clicked").alias("clicked"))
    return (per_window.where((F.col("accounts") >= min_accounts) & ~F.col("clicked"))
            .select("mid", "wslot"))


def alert_minute(wslot: Column) -> Column:
    """The minute that an alert of the window starting at this slot belongs to."""
    return F.floor((wslot * SLIDE_MS + WINDOW_MS - 1) / 60_000)


def last_of_minute(flagged: DataFrame) -> DataFrame:
    """The last flagged window of each device and minute, the only one that is
    stored, so that no evidence is gathered for the others."""
    return flagged.groupBy("mid", alert_minute(F.col("wslot")).alias("minute")).agg(
        F.max("wslot").alias("wslot")).drop("minute")


def alert_windows(app_logs: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every flagged window with its evidence: ``mid``, ``window_start``,
    ``window_end``, sorted ``uids`` and ``itemIds`` of coupon events,
    ``events``, all event names ordered by ``(ts, evid)``, and ``ts``, the
    window end minus 1 ms."""
    per_slot = slot_activity(event_slots(app_logs))
    return alert_windows_of(per_slot, flagged_windows(per_slot, min_accounts))


def alert_windows_of(per_slot: DataFrame, flagged: DataFrame) -> DataFrame:
    """Evidence lists for the given flagged ``(mid, wslot)`` windows."""
    offsets = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    slots = (flagged.withColumn("_k", F.explode(offsets))
             .withColumn("slot", F.col("wslot") + F.col("_k")).drop("_k"))
    inside = slots.join(per_slot, ["mid", "slot"])
    grouped = inside.groupBy("mid", "wslot").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("uids")))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("itemIds"),
        F.flatten(F.collect_list("events")).alias("_events"))
    named = F.filter(F.array_sort("_events"), lambda e: e["evid"].isNotNull())
    return grouped.select(
        "mid",
        _window_start(F.col("wslot")).alias("window_start"),
        _window_start(F.col("wslot") + SLOTS).alias("window_end"),
        "uids", "itemIds",
        F.transform(named, lambda e: e["evid"]).alias("events"),
        (F.col("wslot") * SLIDE_MS + WINDOW_MS - 1).alias("ts"))


def throttle(windows: DataFrame) -> DataFrame:
    """At most one alert per device and minute: id ``mid_<ts div 60000>``,
    where ``ts`` is the window end minus 1 ms; the greatest ``ts`` wins."""
    alerts = windows.withColumn(
        "id", F.concat(F.col("mid"), F.lit("_"), F.floor(F.col("ts") / 60_000).cast("string")))
    best = F.max(F.struct("ts", "mid", "uids", "itemIds", "events")).alias("_a")
    return (alerts.groupBy("id").agg(best)
            .select("id", "_a.mid", "_a.uids", "_a.itemIds", "_a.events", "_a.ts"))


def coupon_alerts(app_logs: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Stored alerts: flagged windows thinned to one per device and minute."""
    per_slot = slot_activity(event_slots(app_logs))
    return throttle(alert_windows_of(per_slot, last_of_minute(flagged_windows(per_slot, min_accounts))))


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    """Alerts and alerted devices per UTC day of the alert's ``ts``."""
    day = F.date_format(F.timestamp_millis(F.col("ts")), "yyyy-MM-dd")
    return (alerts.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices")))


def abused_accounts(alerts: DataFrame) -> DataFrame:
    """Accounts named in coupon-abuse alerts: per ``uid``, the alerts it
    appears in, the distinct devices of those alerts, and the first and last
    alert ``ts``. A grouped aggregate on the account, so an account present
    in many alerts (a reseller on a kiosk) combines partially per task."""
    return (alerts.select("mid", "ts", F.explode("uids").alias("uid"))
            .groupBy("uid")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
