"""The copy of the shop's tables: arrival order, replays and deletions."""

from datetime import datetime, timedelta

from shoplens.plans import jobs
from shoplens.schemas import DB_CHANGES
from shoplens.session import run_dir


def _entry(change_id, op, *images, table="order_info"):
    at = datetime(2026, 12, 1) + timedelta(minutes=change_id)
    return (change_id, at, "shop", table, "ROWDATA", op, list(images))


def _images(spark, out):
    return {(r.table_name, r.id): r.image for r in jobs.replica_store(out).read(spark).collect()}


def test_a_deletion_outlives_older_changes_and_compaction(spark):
    out = run_dir(spark, "replica-test")

    def write(batch_id, *entries):
        jobs.write_replica(spark, spark.createDataFrame(list(entries), DB_CHANGES), out, batch_id)
    write(0, _entry(1, "INSERT", '{"id":"a","v":"1"}', '{"id":"b","v":"1"}'), _entry(5, "DELETE", '{"id":"a"}'))
    jobs.replica_store(out).compact(spark)
    late = _entry(3, "UPDATE", '{"id":"a","v":"2"}', '{"id":"b","v":"2"}')
    write(1, late, late)
    assert _images(spark, out) == {("order_info", "b"): '{"id":"b","v":"2"}'}
    write(1, late)
    assert _images(spark, out) == {("order_info", "b"): '{"id":"b","v":"2"}'}
    write(2, _entry(9, "UPDATE", '{"id":"a","v":"3"}'), _entry(10, "INSERT", '{"id":""}', "no object"))
    assert _images(spark, out)["order_info", "a"] == '{"id":"a","v":"3"}'
    assert jobs.replica_reject_store(out).read(spark).count() == 2
