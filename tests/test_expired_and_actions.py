"""Boundaries of expired order parts and of retried posts."""

import json
import os
from datetime import datetime, timedelta

from shoplens.schemas import APP_LOGS, DB_CHANGES
from shoplens.streaming import actions, expired
from shoplens.streaming.actions import action_counts, posted_events
from shoplens.streaming.jobs import run_to_end

AT = datetime(2026, 12, 1, 23, 0)


def test_rows_expire_a_millisecond_after_their_hour(spark, tmp_path):
    # Made-up entries: (milliseconds, table, row). Each is a micro-batch of its own.
    hour = 3_600_000
    time = {"create_time": "2026-12-01 23:00:00"}
    entries = [(0, "order_info", {"id": "paired late", **time}), (0, "order_info", {"id": "alone", **time}),
               (0, "order_detail", {"id": "early line", "order_id": "x"}), (1, "order_info", {"id": "open", **time}),
               (1, "order_info", {"id": "", **time}),
               (hour, "order_detail", {"id": "last moment", "order_id": "paired late"}), (hour, "other", {}),
               (hour + 1, "order_info", {"id": "x", **time}), (hour + 1, "other", {})]
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, (ms, table, row) in enumerate(entries):
        rows = [(i, AT + timedelta(milliseconds=ms), "shop", table, "ROWDATA", "INSERT", [json.dumps(row)])]
        spark.createDataFrame(rows, DB_CHANGES).coalesce(1).write.mode("append").parquet(f"{landing}/db_changes.parquet")
        if i in (3, 8):
            run_to_end([expired.start_expired(spark, landing, out, available_now=True, max_files_per_trigger=1)])
    found = expired.expired_store(out).read(spark).collect()
    assert sorted((r.change_id, r.pos, r.kind, r.order_id, r.order_detail_id) for r in found) == [
        (1, 0, "order", "alone", None), (2, 0, "line", "x", "early line")]
    assert os.path.isdir(f"{out}/_checkpoints/expired_order_parts/state")


def test_retries_within_the_span(spark, tmp_path):
    # Made-up posts of two equal bodies and one other, around midnight.
    cart, item = '{"evid":"addCart","mid":"m"}', '{"evid":"clickItem","mid":"m"}'
    midnight = 3_600_000
    posts = [(1, midnight - 30_000, cart), (2, midnight + 30_000, cart), (3, midnight + 90_001, cart),
             (4, midnight + 90_001, cart), (4, midnight + 90_001, cart), (5, midnight - 10, item),
             (6, midnight, '{"mid":"m"}'), (7, midnight, '{"evid":"addCart","type":"startup"}')]
    rows = [(i, AT + timedelta(milliseconds=ms), body) for i, ms, body in posts]
    want = [("2026-12-01", "addCart", 1, 1), ("2026-12-01", "clickItem", 1, 1), ("2026-12-02", "addCart", 3, 1)]
    logs = spark.createDataFrame(rows, APP_LOGS)
    assert sorted(map(tuple, action_counts(posted_events(logs).dropDuplicates(["log_id"])).collect())) == want
    # The same when the earliest post lands last, and after a batch comes again.
    for batch_id, part in enumerate(["log_id > 3", "log_id in (2, 3)", "log_id = 1"]):
        actions.update_action_counts(spark, logs.where(part), str(tmp_path), batch_id)
    actions.update_action_counts(spark, logs.where("log_id = 1"), str(tmp_path), 2)
    assert sorted(map(tuple, actions.read_action_counts(spark, str(tmp_path)).collect())) == want
