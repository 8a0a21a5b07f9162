"""Topic records as rows of the landed tables."""

from datetime import datetime

import pytest

from shoplens.sources.topics import TOPIC_RECORDS, changes_of, logs_of, record_number, unusable_records

AT = datetime(2026, 12, 1)


def records(spark, *rows):
    return spark.createDataFrame([(topic, partition, offset, AT, value) for topic, partition, offset, value in rows],
                                 TOPIC_RECORDS)


def test_numbers_name_records_and_keep_their_order(spark):
    rows = [(topic, p, o, "{}") for topic in ("startup", "event") for p in (0, 1, 1023) for o in (0, 1, 2, 2**51 - 1)]
    numbered = records(spark, *rows).withColumn("number", record_number(["startup", "event"]))
    found = {(r.topic, r.partition, r.offset): r.number for r in numbered.collect()}
    assert len(set(found.values())) == len(rows)
    for topic in ("startup", "event"):
        for p in (0, 1, 1023):
            numbers = [found[topic, p, o] for o in (0, 1, 2, 2**51 - 1)]
            assert numbers == sorted(numbers)
    assert logs_of(records(spark, *rows[:3], *rows[:3])).distinct().count() == 3


@pytest.mark.parametrize("record", [("event", 1024, 0, "{}"), ("event", 0, 2**51, "{}")])
def test_numbers_out_of_range_fail_instead_of_colliding(spark, record):
    with pytest.raises(Exception, match="no number for record"):
        logs_of(records(spark, record)).collect()


def test_topics_become_entries_of_their_tables(spark):
    # Made-up values, one of them cut off.
    rows = records(spark, ("order", 0, 1, '{"id":"1"}'), ("order_detail", 0, 1, '{"id":"1'),
                   ("user", 2, 1, '{"id":"1"}'), ("event", 0, 1, "[1]"), ("other", 0, 1, None))
    entries = sorted((r.table_name, r.op, r.database_name, r.entry_type, r.rows) for r in changes_of(rows).collect())
    assert entries == [("order_detail", "INSERT", "shop", "ROWDATA", ['{"id":"1']),
                       ("order_info", "INSERT", "shop", "ROWDATA", ['{"id":"1"}']),
                       ("user_info", "INSERT", "shop", "ROWDATA", ['{"id":"1"}'])]
    assert sorted(r.topic for r in unusable_records(rows).collect()) == ["event", "order_detail", "other"]
