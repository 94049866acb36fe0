"""Hand-made cases for the operators: bucket edges, ties, nulls, empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicklens.functions.columns import half_up_ratio, parse_action_time, product_status
from clicklens.operators import ads, approx, sessions
from clicklens.sources.actions import clean_actions
from clicklens.sources.tables import VISIT_ACTIONS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def action_rows(spark, rows):
    """Raw action rows from dicts; unspecified columns are null."""
    names = VISIT_ACTIONS.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, VISIT_ACTIONS)


def at(seconds: int) -> str:
    t = T0 + dt.timedelta(seconds=seconds)
    return f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}"


def test_time_with_one_digit_hour_parses(spark):
    df = spark.createDataFrame([("2024-01-01 7:05:09",), ("2024-01-01T07:05:09",), ("",),
                                (" 2024-01-01 7:05:09",)], "s string")
    got = [r.t for r in df.select(parse_action_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 7, 5, 9), None, None, None]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (0, 0), (5, 2)], "n long, d long")
    got = [r.r for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.15, 0.33, 0.67, None, 2.5]


def test_session_summary_distinct_categories_and_steps(spark):
    raw = action_rows(spark, [
        {"action_id": 1, "date": "2026-03-02", "session_id": "s", "user_id": 7,
         "action_time": at(0), "click_category_id": 12},
        {"action_id": 2, "date": "2026-03-02", "session_id": "s", "user_id": 7,
         "action_time": at(5), "click_category_id": 1},
        {"action_id": 3, "date": "2026-03-02", "session_id": "s", "user_id": 7,
         "action_time": at(9), "click_category_id": 12},
        {"action_id": 4, "date": "2026-03-02", "session_id": "s", "user_id": 8,
         "action_time": at(9), "search_keyword": "kw"},
        # A repeated delivery of action 4 counts once.
        {"action_id": 4, "date": "2026-03-02", "session_id": "s", "user_id": 8,
         "action_time": at(9), "search_keyword": "kw"},
    ])
    row = sessions.session_summary(clean_actions(raw)).first()
    assert row.click_category_ids == [1, 12]
    assert row.step_length == 4
    assert row.visit_length == 9
    assert row.search_keywords == ["kw"]
    # Latest action time ties at 9 s; the higher action_id (4) names the user.
    assert row.user_id == 8


def test_length_buckets_edges(spark):
    lengths = [0, 1, 3, 4, 9, 10, 29, 30, 1799, 1800]
    steps = [3, 4, 29, 30, 59, 60, 1, 1, 1, 1]
    df = spark.createDataFrame(list(zip(lengths, steps)), "visit_length long, step_length long")
    visit = {r.bucket: r.session_count for r in sessions.visit_length_histogram(df).collect()}
    assert visit == {"1s_3s": 2, "4s_6s": 1, "7s_9s": 1, "10s_30s": 2, "30s_60s": 1,
                     "1m_3m": 0, "3m_10m": 0, "10m_30m": 1, "30m": 1}
    step = {r.bucket: r.session_count for r in sessions.step_length_histogram(df).collect()}
    assert step == {"1_3": 5, "4_6": 1, "7_9": 0, "10_30": 1, "30_60": 2, "60": 1}
    stats = sessions.session_stats(df).first()
    assert stats.session_count == 10
    assert stats.visit_length_1s_3s_ratio == 0.2
    assert stats.step_length_60_ratio == 0.1


def test_stats_of_no_sessions_is_a_row_of_zeros(spark):
    empty = spark.createDataFrame([], "visit_length long, step_length long")
    row = sessions.session_stats(empty).first().asDict()
    assert row.pop("session_count") == 0
    assert set(row.values()) == {0.0}


def test_sample_quotas_round_down(spark):
    starts = [T0] * 6 + [T0 + dt.timedelta(hours=1)] * 3 + [T0 + dt.timedelta(hours=2)]
    df = spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(starts)],
                               "session_id string, start_time timestamp")
    quotas = sorted((r.start_hour, r.quota) for r in sessions.sample_quotas(df, 5).collect())
    assert quotas == [(10, 3), (11, 1), (12, 0)]
    drawn = sessions.sample_sessions(df, 5, seed=1)
    hours = sorted(r.start_time.hour for r in drawn.collect())
    assert hours == [10, 10, 10, 11]
    again = sorted(r.session_id for r in sessions.sample_sessions(df, 5, seed=1).collect())
    assert again == sorted(r.session_id for r in drawn.collect())


def _visits(spark, visits):
    rows, aid = [], 0
    for s, pages in visits.items():
        for i, p in enumerate(pages):
            aid += 1
            rows.append({"action_id": aid, "date": "2026-03-02", "session_id": s,
                         "page_id": p, "action_time": at(i)})
    return clean_actions(action_rows(spark, rows))


def test_product_status_from_json(spark):
    df = spark.createDataFrame([('{"product_status": 0}',), ('{"product_status": 1}',), ("{}",),
                                ('{product_status: 0',), ('{"product_status": "0"}',), (None,),
                                ('"0"',)], "e string")
    got = [r.s for r in df.select(product_status("e").alias("s")).collect()]
    assert got == ["Self", "Third Party", "Third Party", "Third Party", "Self", "Third Party",
                   "Third Party"]


def _clicks(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2026, 3, d), T0, "P", "C", u, a) for d, u, a in rows],
        "date date, event_time timestamp, province string, city string, user_id long, ad_id long")


def test_blacklist_threshold_is_per_ad_and_day(spark):
    rows = [(2, 1, 1)] * 99 + [(2, 2, 1)] * 100 + [(2, 3, 1)] * 50 + [(3, 3, 1)] * 50
    blocked = spark.createDataFrame([(9,), (9,)], "user_id long")
    listed = sorted(r.user_id for r in ads.blacklist(_clicks(spark, rows), blocked).collect())
    assert listed == [2, 9]


def test_province_top_per_day(spark):
    rows = [(d, u, a) for d in (2, 3) for a in (1, 2, 3, 4) for u in range(a)]
    stats = ads.running_stats(_clicks(spark, rows), spark.createDataFrame([], "user_id long"))
    top = ads.province_top(ads.province_clicks(stats), 3).collect()
    per_day = {}
    for r in top:
        per_day.setdefault(r.date.day, []).append((r.rank, r.ad_id, r.click_count))
    assert per_day == {2: [(1, 4, 4), (2, 3, 3), (3, 2, 2)], 3: [(1, 4, 4), (2, 3, 3), (3, 2, 2)]}


def test_heavy_hitters_against_exact_counts(spark):
    # 10,000 items: item 1 has 30%, item 2 1.5%, item 3 0.95%, the rest are rare.
    items = [1] * 3000 + [2] * 150 + [3] * 95 + list(range(100, 6855))
    df = spark.createDataFrame([(i,) for i in items], "p long").repartition(7)
    got = {r.item: r.estimate for r in approx.heavy_hitters(df, "p", 0.01).collect()}
    n = len(items)
    assert {1, 2} <= set(got)
    for item, est in got.items():
        true = items.count(item)
        assert true >= 0.009 * n
        assert true - 0.001 * n <= est <= true


def test_quantiles_within_rank_tolerance(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(v,) for v in values], "visit_length long")
    got = {r.q: r.visit_length_q for r in
           approx.approx_quantiles(df, "visit_length", [0.5, 0.9, 0.99]).collect()}
    for q, v in got.items():
        assert abs(v - q * len(values)) <= 0.01 * len(values)
