"""Frequent page flows against counting every flow of every session."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from clicklens.operators import flows

SCHEMA = "action_id bigint, session_id string, action_time timestamp, page_id bigint"


def test_flows_of_any_length(spark, tmp_path):
    draw = random.Random(2)
    start = dt.datetime(2026, 3, 2)
    habit = [4, 4, 4, 2, 11, 1]
    rows, views = [], {}
    for s in range(150):
        pages = [draw.choice([1, 2, 3, 11, None]) for _ in range(draw.randrange(6))] + habit * (s % 9 == 0)
        for page in pages:
            # Equal times are ordered by action_id.
            rows.append((len(rows), str(s), start + dt.timedelta(seconds=len(rows) // 3), page))
            if page is not None:
                views.setdefault(s, []).append(page)
    counts = Counter(flow for seen in views.values() for flow in {
        tuple(seen[a:b]) for a in range(len(seen)) for b in range(a + 1, len(seen) + 1)})
    expected = {",".join(map(str, f)): (len(f), n, int(100 * n / counts[f[:-1]] + 0.5) / 100)
                for f, n in counts.items() if len(f) > 1 and 100 * n >= 10 * len(views)}
    draw.shuffle(rows)
    got = flows.frequent_flows(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "run"), 10).collect()
    assert {r.flow: (r.page_count, r.session_count, r.continue_rate) for r in got} == expected
    assert len(got) == len(expected) and max(r.page_count for r in got) == len(habit)


def test_no_actions_give_no_flows(spark, tmp_path):
    assert flows.frequent_flows(spark.createDataFrame([], SCHEMA), str(tmp_path / "run")).count() == 0
