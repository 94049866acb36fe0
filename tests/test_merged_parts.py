"""Merges rewrite only the parts of a table that an update touches."""

from __future__ import annotations

import tempfile

from clicklens.sinks.tables import BatchStore, replace_groups, upsert_add, upsert_replace


def test_a_small_update_rewrites_only_its_part(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="parts-"))
    rows = spark.createDataFrame([(i, 1) for i in range(200)], "k long, click_count long")
    store.stage_merge("t", rows, 0, ["k"], upsert_add, parts=8)
    store.commit(0, ["t"])
    before = set(store.read("t").inputFiles())
    for batch_id, merge in ((1, upsert_add), (2, upsert_replace), (3, replace_groups)):
        update = spark.createDataFrame([(7, 5)], "k long, click_count long")
        store.stage_merge("t", update, batch_id, ["k"], merge, parts=8)
        store.commit(batch_id, ["t"])
        now = set(store.read("t").inputFiles())
        assert len(before - now) == 1 and len(now) == len(before) == 8
        expected = {(i, 1) for i in range(200) if i != 7} | {(7, 6 if merge is upsert_add else 5)}
        assert {tuple(r) for r in store.read("t").collect()} == expected


def test_new_keys_open_new_parts(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="parts-"))
    for batch_id in range(4):
        rows = spark.createDataFrame([(batch_id, 1), (None, 1)], "k long, click_count long")
        store.stage_merge("t", rows, batch_id, ["k"], upsert_add)
        store.commit(batch_id, ["t"])
    assert {tuple(r) for r in store.read("t").collect()} == {(0, 1), (1, 1), (2, 1), (3, 1), (None, 4)}
