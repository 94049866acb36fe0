"""Costly steps run once, however many results need them."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.sinks.tables import BatchStore, upsert_replace


def test_a_merge_computes_its_updates_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(key):
        computed.add(1)
        return key * 10

    store = BatchStore(spark, str(tmp_path))
    updates = spark.range(20).select(counted("id").alias("key"), F.col("id").alias("value"))
    store.stage_merge("totals", updates, 0, ["key"], upsert_replace, parts=4)
    store.commit(0, ["totals"])
    assert {(r.key, r.value) for r in store.read("totals").collect()} == {(i * 10, i) for i in range(20)}
    assert computed.value == 20
