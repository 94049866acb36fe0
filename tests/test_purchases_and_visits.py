"""Purchase and visit reports on small hand-made actions."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, deque

from clicklens.operators import purchases, visits
from clicklens.plans.visit_reports import SITE_DAYS, take_in_partition
from clicklens.sinks.tables import BatchStore
from clicklens.sources.actions import clean_actions
from clicklens.sources.tables import VISIT_ACTIONS


def actions(spark, *rows):
    """Raw actions from dicts; ids follow the order given, other columns are null."""
    names = VISIT_ACTIONS.fieldNames()
    defaults = {"date": "2026-03-02", "session_id": "s", "user_id": 1, "action_time": "2026-03-02 9:00:00"}
    return spark.createDataFrame([tuple((defaults | {"action_id": i} | row).get(n) for n in names)
                                  for i, row in enumerate(rows)], VISIT_ACTIONS)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_funnel_needs_click_then_order_then_payment(spark):
    acts = clean_actions(actions(
        spark,
        {"order_product_ids": "7"},                          # before any click
        {"click_product_id": 7}, {"click_product_id": 7},
        {"pay_product_ids": "7"},                            # before the order that counts
        {"order_product_ids": "7, x,,8"},
        {"user_id": 2, "click_product_id": 7, "order_product_ids": "7"},  # at once: not after
        {"user_id": 3, "click_product_id": 7}, {"user_id": 3, "order_product_ids": "7"},
        {"user_id": 3, "pay_product_ids": "7"},
        {"user_id": None, "click_product_id": 9}))
    assert as_set(purchases.product_funnel(acts)) == {(7, 3, 2, 1, 0.67, 0.5)}


def test_orders_go_to_the_last_search_before_them(spark):
    acts = clean_actions(actions(
        spark,
        {"order_product_ids": "1"}, {"search_keyword": "a"}, {"search_keyword": ""},
        {"search_keyword": "b", "order_product_ids": "1,1"}, {"order_product_ids": "2"},
        {"order_product_ids": "none"}, {"session_id": "t", "order_product_ids": "3"}))
    assert as_set(purchases.orders_by_keyword(acts)) == {(None, 2, 2, 2), ("a", 1, 2, 1), ("b", 1, 1, 1)}


def test_products_ordered_together(spark):
    acts = clean_actions(actions(
        spark, {"order_product_ids": "1,2,2"}, {"order_product_ids": "1"},
        {"session_id": "t", "order_product_ids": "1"}, {"session_id": "u"}))
    assert as_set(purchases.products_ordered_together(acts)) == {(1, 2, 1, 0.5, 1.0, 1.0)}


def test_users_may_skip_a_week(spark):
    acts = clean_actions(actions(
        spark, {"action_time": "2026-03-08 23:59:59"}, {"action_time": "2026-03-16 0:00:00"},
        {"user_id": 2, "action_time": "2026-03-02 0:00:00"}))
    got = {(str(r[0]), *r[1:]) for r in visits.weekly_retention(acts).collect()}
    assert got == {("2026-03-02", 0, 2, 2, 1.0), ("2026-03-02", 2, 2, 1, 0.5)}


def test_late_actions_correct_the_day_they_belong_to(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="site-"))
    first = actions(spark, {}, {"pay_product_ids": "1", "session_id": "t"})
    second = actions(spark, {"action_id": 10, "date": "2026-03-03"},
                     {"action_id": 11, "date": "2026-03-03", "action_time": "2026-03-03 8:00:00"})
    take_in_partition(store, first, "2026-03-02")
    for _ in range(2):
        take_in_partition(store, second, "2026-03-03")
    got = {(str(r.day), r.action_count, r.session_count, r.pay_rate) for r in store.read(SITE_DAYS).collect()}
    assert got == {("2026-03-02", 3, 2, 0.5), ("2026-03-03", 1, 1, 0.0)}
    # Late actions that a corrected partition no longer has go again.
    take_in_partition(store, second.where("action_id = 11"), "2026-03-03")
    assert {(str(r.day), r.action_count) for r in store.read(SITE_DAYS).collect()} == {
        ("2026-03-02", 2), ("2026-03-03", 1)}


def test_unpaid_units_against_settling_one_by_one(spark):
    draw = random.Random(11)
    rows = [{"user_id": draw.choice([1, 1, 1, 2, None]), "action_time": f"2026-03-02 9:{draw.randrange(60):02}:00",
             "order_product_ids": draw.choice([None, "7", "7,7, 8", "x,8"]),
             "pay_product_ids": draw.choice([None, "7", "8,7", "7,7,7", ""])} for _ in range(300)]
    queues, ordered, unpaid = {}, Counter(), Counter()
    for i, row in sorted(enumerate(rows), key=lambda r: (r[1]["action_time"], r[0])):
        if row["user_id"] is None:
            continue
        for ids, is_order in ((row["pay_product_ids"], False), (row["order_product_ids"], True)):
            for product in (int(p) for p in (ids or "").split(",") if p.strip().isdigit()):
                open_units = queues.setdefault((row["user_id"], product), deque())
                if is_order:
                    open_units.append(i)
                    ordered[i, product] += 1
                elif open_units:
                    open_units.popleft()
    for (_, product), open_units in queues.items():
        unpaid.update((i, product) for i in open_units)
    got = purchases.unpaid_orders(clean_actions(actions(spark, *rows))).collect()
    assert unpaid and len(got) == len(unpaid)
    assert {(r.action_id, r.product_id): (r.ordered_units, r.unpaid_units) for r in got} == {
        key: (ordered[key], n) for key, n in unpaid.items()}


def test_customers_with_equal_values_score_alike(spark):
    rows = [{"user_id": u, "pay_product_ids": ids, "action_time": f"2026-03-0{d} 9:00:00"}
            for u, ids, d in ((1, "1", 2), (2, "1,1", 2), (3, "5", 3), (3, "x", 9), (4, "1,2,3", 4), (4, "1", 3), (None, "1", 2))]
    got = {r[0]: (r.payment_count, r.product_count, r.recency_score, r.frequency_score, r.volume_score)
           for r in purchases.customer_scores(clean_actions(actions(spark, *rows))).collect()}
    assert got == {1: (1, 1, 1, 1, 1), 2: (1, 2, 1, 1, 3), 3: (1, 1, 3, 1, 1), 4: (2, 4, 4, 4, 4)}
