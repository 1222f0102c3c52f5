"""Keyed upsert tables: latest version wins, replays are idempotent, only
committed batches are visible, compaction keeps state."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.sinks.ledger import MessageLedger

# Keys and counts are made up for the test.
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def state(table):
    return {r.k: r.n for r in table.read().collect()}


def test_versions_replays_and_uncommitted_batches(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"])
    assert state(table) == {}
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert state(table) == {"a": 2, "b": 1}
    table.write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1)  # replayed batch
    assert state(table) == {"a": 2, "b": 1}
    table.write_batch(spark.createDataFrame([("b", 9)], SCHEMA), 2)
    os.remove(os.path.join(scratch, "t", "log", "batch_id=2", "_SUCCESS"))  # as if still being written
    assert state(table) == {"a": 2, "b": 1}
    assert table.committed_batches() == [0, 1]


def test_compaction_keeps_state_and_later_batches_win(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    table.write_batch(spark.createDataFrame([("a", 3)], SCHEMA), 1)
    assert table.compact() == 1
    assert table.compact() == 1  # nothing new: the snapshot is kept as is
    assert state(table) == {"a": 3, "b": 1}
    assert table.versions().count() == 2
    table.write_batch(spark.createDataFrame([("b", 5)], SCHEMA), 2)
    assert state(table) == {"a": 3, "b": 5}


def test_look_ups_skip_row_groups_without_the_key(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"], buckets=1)
    table.write_batch(spark.range(0, 200_000, 2).selectExpr("sha2(string(id), 256) k", "id n"), 0)
    table.compact()

    def rows_read(key):
        found = spark.read.parquet(*table._compacted()[1].values()).where(F.col("k") == key)
        found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    inside, absent = (hashlib.sha256(n).hexdigest() for n in (b"4", b"5"))
    assert rows_read(inside) > 0 and rows_read(absent) == 0
    assert [r.n for r in table.rows_of(inside).collect()] == [4] and table.rows_of(absent).count() == 0


def test_compaction_rewrites_only_changed_buckets(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"], buckets=8)
    keys = [f"k{i}" for i in range(40)]
    table.write_batch(spark.createDataFrame([(k, 1) for k in keys], SCHEMA), 0)
    table.compact()
    before = table._compacted()[1]
    table.write_batch(spark.createDataFrame([("k7", 2)], SCHEMA), 1)
    table.compact()
    after = table._compacted()[1]
    assert len(before) > 4 and sum(after[b] != folder for b, folder in before.items()) == 1
    assert state(table) == dict.fromkeys(keys, 1) | {"k7": 2}
    table.write_batch(spark.createDataFrame([("k7", 3), ("k8", 3)], SCHEMA), 2)
    assert [r.n for r in table.rows_of("k7").collect()] == [3]
    assert table.rows_of("none").count() == 0
    assert {r.k: r.n for r in table.state_of(spark.createDataFrame([("k7",), ("k9",)], "k string")).collect()} == {"k7": 3, "k9": 1}


def test_sums_of_batches(spark, scratch):
    table = SumTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), (None, 1)], SCHEMA), 0)
    table.write_batch(spark.createDataFrame([("a", 2), ("b", 5)], SCHEMA), 1)
    table.write_batch(spark.createDataFrame([("a", 2), ("b", 5)], SCHEMA), 1)  # replayed batch
    want = {"a": 3, "b": 5, None: 1}
    assert state(table) == want
    assert table.compact(before=1) == 0 and state(table) == want
    assert table.compact() == 1 and state(table) == want
    table.write_batch(spark.createDataFrame([("b", -1)], SCHEMA), 2)
    assert state(table) == want | {"b": 4}


def test_a_ledger_takes_each_message_once(spark, scratch):
    ledger = MessageLedger(spark, os.path.join(scratch, "ledger"))
    draw = random.Random(1)
    seen = set()
    for batch_id in range(5):
        # Offsets with gaps, copies and some from earlier batches.
        sent = [(f"t{draw.randint(0, 1)}", draw.randint(0, 1), draw.randint(0, 3) * 4090 + draw.randint(0, 40)) for _ in range(150)]
        messages = spark.createDataFrame(sent, "topic string, partition int, offset long")
        for _ in range(2):  # the second time as if replayed
            taken = ledger.fresh(messages, batch_id)
            assert sorted(map(tuple, taken.collect())) == sorted(set(sent) - seen)
            ledger.record(taken, batch_id)
        if batch_id == 2:
            ledger.table.compact(before=2)
        seen |= set(sent)
    ranges = ledger.ranges().collect()
    assert {(r.topic, r.partition, o) for r in ranges for o in range(r["first"], r["last"] + 1)} == seen
    assert sum(r["last"] - r["first"] + 1 for r in ranges) == len(seen)


def test_a_read_of_large_tables_is_spread_over_more_tasks(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/messages", T.StructType([T.StructField("id", T.LongType())]), ["id"], identical_versions=True)
    for batch_id in range(2):
        table.write_batch(spark.range(0, 1000, 1, 6), batch_id)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        rows = table.read()
        assert rows.select(F.spark_partition_id()).distinct().count() > 2
        assert sorted(r.id for r in rows.collect()) == list(range(1000))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_messages_taken_up_are_recorded_unless_that_fails(spark, scratch):
    ledger = MessageLedger(spark, f"{scratch}/ledger")
    messages = spark.range(5).select(F.lit("votes").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    with pytest.raises(ValueError), ledger.taking(messages, 0):
        raise ValueError
    assert ledger.ranges().count() == 0
    with ledger.taking(messages.union(messages), 0) as fresh:
        assert fresh.count() == 5
    with ledger.taking(messages, 1) as fresh:
        assert fresh.count() == 0
    assert [(r["first"], r["last"]) for r in ledger.ranges().collect()] == [(0, 4)]
    assert os.listdir(f"{scratch}/ledger/taking") == []
