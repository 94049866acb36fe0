"""Search terms and recommendations on small hand-made actions, against every pair of user and product."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from clicklens.operators import recommendations, searches
from clicklens.plans import purchase_reports
from clicklens.plans.inputs import actions as all_actions
from clicklens.sources.actions import clean_actions
from tests.test_purchases_and_visits import actions, as_set


def test_spellings_of_a_term_count_together(spark):
    acts = clean_actions(actions(
        spark,
        {"click_product_id": 1},                                              # before any search
        {"search_keyword": " Café  noir"}, {"page_id": 3}, {"click_product_id": 1}, {"click_product_id": 2},
        {"search_keyword": "café　NOIR", "click_product_id": 1},    # its own click doesn't count
        {"search_keyword": " \t"}, {"search_keyword": "tea"}, {"search_keyword": ""}, {"click_product_id": 1},
        {"session_id": "t", "search_keyword": "tea"}))
    assert as_set(searches.term_success(acts)) == {("café noir", 2, 2, 1, 0.5), ("tea", 2, 1, 1, 0.5)}


def test_recommendations_are_the_best_of_all_products(spark):
    draw = random.Random(3)
    rows = [{"user_id": draw.choice([None, *range(12)]), "click_product_id": draw.choice([None, *range(25)]),
             "order_product_ids": draw.choice([None, "3", "4, x,5"])} for _ in range(300)]
    rows += [{"user_id": 50, "order_product_ids": ",".join(map(str, range(23)))}, {"user_id": 51, "page_id": 1},
             {"user_id": 52, "pay_product_ids": "7"}]
    events, ordered = defaultdict(Counter), defaultdict(set)
    for row in rows:
        bought = [int(p) for p in (row.get("order_product_ids") or "").split(",") if p.strip().isdigit()]
        seen = bought + [p for p in [row.get("click_product_id")] if p is not None]
        seen += [7] if row.get("pay_product_ids") else []
        if row["user_id"] is not None and seen:
            events[row["user_id"]].update(seen)
            ordered[row["user_id"]].update(bought)
    users = Counter(p for own in events.values() for p in own)
    expected = {}
    for user, own in events.items():
        score = {p: (own[p] + 50 * users[p] / users.total()) / (own.total() + 50) for p in users if p not in ordered[user]}
        expected[user] = sorted(score.values(), reverse=True)[:10]
    got = defaultdict(list)
    for row in recommendations.recommended_products(clean_actions(actions(spark, *rows))).orderBy("user_id", "rank").collect():
        got[row.user_id].append(row)
        assert row.product_id not in ordered[row.user_id] and row.rank == len(got[row.user_id])
    assert {u: [round(r.score, 9) for r in own] for u, own in got.items()} == {
        u: [round(s, 9) for s in own] for u, own in expected.items()}
    assert all(len({r.product_id for r in own}) == len(own) for own in got.values()) and len(got[50]) == 2


def test_recommendations_beat_chance_on_later_clicks(spark, sf001):
    lists = purchase_reports.product_recommendations(spark, sf001).collect()
    log = all_actions(spark, sf001, "user_id", "action_time", "click_product_id")
    later = {(r.user_id, r.click_product_id) for r in log.where(f"action_time >= '{purchase_reports.LEARN_UNTIL}'").collect()}
    products = {r.product_id for r in lists} | {p for _, p in later if p is not None}
    users = {r.user_id for r in lists}
    by_chance = 10 * sum(u in users and p is not None for u, p in later) / len(products)
    assert sum((r.user_id, r.product_id) in later for r in lists) > 2 * by_chance
