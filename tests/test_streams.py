"""Streaming jobs: landed files processed one per micro-batch, with a stop
and restart part-way, must leave the same tables as a statement of the
result over the whole input. Replaying a micro-batch must change nothing."""

import os
import time

import pyarrow.parquet as pq
import pytest

from compare import diff, duck
from shoplens.plans import jobs, sql
from shoplens.operators import activity
from shoplens.streaming import actions, expired, incremental
from shoplens.streaming.jobs import JOBS, arrival_dau_table, reads_once, run_to_end, start_job, with_persisted_batch

PARTS = 4


def land(source: str, target: str, table: str, key: str, parts: list[int]) -> None:
    """Copy the chosen slices of a table, sorted by its key, into the
    landing folder, oldest slice first."""
    rows = pq.read_table(f"{source}/{table}.parquet").sort_by(key)
    folder = f"{target}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-rows.num_rows // PARTS)
    for i in parts:
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(rows.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def run(spark, job, landing, out):
    started = STARTS.get(job) or (lambda *args, **options: start_job(args[0], job, *args[1:], **options))
    run_to_end([started(spark, landing, out, available_now=True, max_files_per_trigger=1)])


# Jobs with a start of their own.
STARTS = {"expired": expired.start_expired, "actions": actions.start_action_counts}


CASES = {
    "dau": ("app_logs", "log_id", "dau_job", lambda s, o: jobs.dau_table(o).read(s)),
    "dau_arrival": ("app_logs", "log_id", "stream_dau_arrival_first",
                    lambda s, o: arrival_dau_table(o).read(s)),
    "alerts": ("app_logs", "log_id", "coupon_alert_job",
               lambda s, o: incremental.stream_alert_store(o).read(s)),
    "collector": ("app_logs", "log_id", "log_collector", lambda s, o: jobs.topic_store(o).read(s)),
    "changes": ("db_changes", "change_id", "change_capture",
                lambda s, o: jobs.change_topic_store(o).read(s)),
    "orders": ("db_changes", "change_id", "order_job", lambda s, o: jobs.order_store(o).read(s)),
    "users": ("db_changes", "change_id", "user_dimension_job",
              lambda s, o: jobs.user_store(o).read(s)),
    "sales": ("db_changes", "change_id", "stream_sale_detail",
              lambda s, o: incremental.stream_sale_store(o).read(s)),
    "expired": ("db_changes", "change_id", "stream_expired_order_parts",
                lambda s, o: expired.expired_store(o).read(s)),
    "actions": ("app_logs", "log_id", "stream_action_counts", actions.read_action_counts),
}


def test_replayed_batch_leaves_table_unchanged(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    logs = spark.read.parquet(f"{source}/app_logs.parquet")
    out = str(tmp_path / "out")
    first, second = logs.where("log_id % 2 = 0"), logs.where("log_id % 2 = 1")
    jobs.write_dau(spark, first, out, 0)
    jobs.write_dau(spark, second, out, 1)
    before = sorted(jobs.dau_table(out).read(spark).collect())
    jobs.write_dau(spark, second, out, 1)
    assert sorted(jobs.dau_table(out).read(spark).collect()) == before
    whole = activity.dau_rows(activity.first_launches(logs))
    assert sorted(whole.collect()) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_hourly_counts_and_batch_counts(spark, data_dir, tmp_path, scale):
    source = os.path.join(data_dir, scale)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(source, landing, "app_logs", "log_id", [0, 1])
    run(spark, "dau", landing, out)
    land(source, landing, "app_logs", "log_id", [2, 3])
    run(spark, "dau", landing, out)
    problem = diff(incremental.read_hourly_dau(spark, out), duck(source), sql.load("dau_by_hour"))
    assert problem is None, problem
    counts = incremental.dedup_count_store(out).read(spark).orderBy("batch_id").collect()
    assert [r.batch_id for r in counts] == list(range(PARTS))
    assert all(r.after <= r.before for r in counts)
    keys = jobs.dau_table(out).read(spark).count()
    assert keys <= sum(r.after for r in counts) <= sum(r.before for r in counts)


@pytest.mark.parametrize("job", [job for job, (_, handler) in JOBS.items() if reads_once(handler)])
def test_batches_read_once_are_not_copied(spark, tmp_path, data_dir, job):
    table, handler = JOBS[job]
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part
    source = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    batch = source.mapInArrow(counted, source.schema)
    copies = []
    batch.persist = lambda *level: copies.append(level)
    with_persisted_batch(handler)(spark, batch, str(tmp_path), 0)
    assert not copies and read.value == source.count()
