"""Session summaries, length distributions, time-proportional sampling.

A session is the set of actions sharing the site-supplied `session_id`. All
aggregates here are declared with built-in functions, so Spark combines them
map-side before the shuffle on session_id: a session with millions of rows
costs one partial row per map task, not millions of shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import half_up_ratio

# Visit-length buckets in seconds: (label, lowest, highest or None). Length 0
# falls in no bucket.
VISIT_LENGTH_BUCKETS = (
    ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 29),
    ("30s_60s", 30, 59), ("1m_3m", 60, 179), ("3m_10m", 180, 599),
    ("10m_30m", 600, 1799), ("30m", 1800, None),
)

# Step-length (action count) buckets: (label, lowest, highest or None).
STEP_LENGTH_BUCKETS = (
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 29), ("30_60", 30, 59),
    ("60", 60, None),
)

RATIO_COLUMNS = tuple(
    [f"visit_length_{b[0]}_ratio" for b in VISIT_LENGTH_BUCKETS]
    + [f"step_length_{b[0]}_ratio" for b in STEP_LENGTH_BUCKETS]
)

SUMMARY_COLUMNS = ("session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "visit_length", "step_length")


# What a summary needs of the actions, besides action_id.
ACTION_COLUMNS = ("session_id", "user_id", "action_time", "search_keyword", "click_category_id")


def session_summary(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per session (per `keys` + session_id):

    user_id of the latest action (ties broken by the highest action_id),
    sorted distinct non-empty keywords, sorted distinct clicked categories,
    start time, visit length (last minus first time, seconds) and step length.
    """
    latest = F.max(F.struct("action_time", "action_id", "user_id"))
    keyword = F.when(F.col("search_keyword") != F.lit(""), F.col("search_keyword"))
    return actions.groupBy(*keys, "session_id").agg(
        latest.getField("user_id").alias("user_id"),
        F.array_sort(F.collect_set(keyword)).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        (F.max("action_time").cast("long") - F.min("action_time").cast("long")).alias(
            "visit_length"),
        F.count(F.lit(1)).alias("step_length"),
    )


def session_parts(actions: DataFrame, by: str = "date") -> DataFrame:
    """Summaries of the parts of each session, one per value of `by`, for `merged_sessions`."""
    keyword = F.when(F.col("search_keyword") != F.lit(""), F.col("search_keyword"))
    return actions.groupBy(by, "session_id").agg(
        F.max(F.struct("action_time", "action_id", "user_id")).alias("latest"),
        F.collect_set(keyword).alias("keywords"), F.collect_set("click_category_id").alias("categories"),
        F.min("action_time").alias("first_time"), F.count(F.lit(1)).alias("steps"))


def merged_sessions(parts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """`session_summary` per `keys` + session_id, put together from `session_parts`."""
    def together(c: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))

    latest = F.max("latest")
    return parts.groupBy(*keys, "session_id").agg(
        latest.getField("user_id").alias("user_id"),
        together("keywords").alias("search_keywords"), together("categories").alias("click_category_ids"),
        F.min("first_time").alias("start_time"),
        (latest.getField("action_time").cast("long") - F.min("first_time").cast("long")).alias("visit_length"),
        F.sum("steps").alias("step_length"))


def _in_bucket(c: str, lo: int, hi: int | None):
    cond = F.col(c) >= F.lit(lo)
    return cond if hi is None else cond & (F.col(c) <= F.lit(hi))


def _histogram(sessions: DataFrame, column: str, buckets) -> DataFrame:
    counts = sessions.agg(*[
        F.count_if(_in_bucket(column, lo, hi)).alias(f"b{i}")
        for i, (_, lo, hi) in enumerate(buckets)
    ])
    rows = F.array(*[
        F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("session_count"))
        for i, (label, _, _) in enumerate(buckets)
    ])
    return counts.select(F.inline(rows))


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket; all nine buckets, 0 where empty."""
    return _histogram(sessions, "visit_length", VISIT_LENGTH_BUCKETS)


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step-length bucket; all six buckets, 0 where empty."""
    return _histogram(sessions, "step_length", STEP_LENGTH_BUCKETS)


def _bucket_counts() -> list:
    visit = [F.count_if(_in_bucket("visit_length", lo, hi)).alias(f"visit_length_{label}_ratio")
             for label, lo, hi in VISIT_LENGTH_BUCKETS]
    step = [F.count_if(_in_bucket("step_length", lo, hi)).alias(f"step_length_{label}_ratio")
            for label, lo, hi in STEP_LENGTH_BUCKETS]
    return visit + step


def _shares(total: str = "session_count") -> list:
    return [F.coalesce(half_up_ratio(F.col(c), F.col(total)), F.lit(0.0)).alias(c)
            for c in RATIO_COLUMNS]


def session_stats(sessions: DataFrame) -> DataFrame:
    """One row: session_count and each bucket's share of all sessions,
    rounded half-up to 2 places; every column 0 when there are no sessions."""
    counts = sessions.agg(F.count(F.lit(1)).alias("session_count"), *_bucket_counts())
    return counts.select("session_count", *_shares())


def session_stats_by(sessions: DataFrame, key: str) -> DataFrame:
    """`session_stats` per value of `key` (e.g. per task)."""
    counts = sessions.groupBy(key).agg(F.count(F.lit(1)).alias("session_count"),
                                       *_bucket_counts())
    return counts.select(key, "session_count", *_shares())


def sessions_per_hour(sessions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sessions by the UTC date and hour of their start time."""
    return sessions.groupBy(
        *keys,
        F.to_date("start_time").alias("start_date"),
        F.hour("start_time").alias("start_hour"),
    ).agg(F.count(F.lit(1)).alias("session_count"))


def _int_div(a, b):
    """Exact integer division of non-negative longs as a long."""
    return ((a - a % b) / b).cast("long")


def sample_quotas(sessions: DataFrame, n: int = 100, keys: tuple[str, ...] = ()) -> DataFrame:
    """How many sessions a time-proportional sample of `n` draws per date and hour.

    per_day = n div (dates with sessions); quota = min(hour count,
    floor(hour count * per_day / day count)). Remainders are not
    redistributed. The windows run over the per-hour counts, whose size is
    bounded by the number of distinct hours, not by the session volume.
    """
    hourly = sessions_per_hour(sessions, keys)
    by_day = Window.partitionBy(*keys, "start_date")
    with_day = hourly.withColumn("day_count", F.sum("session_count").over(by_day))
    if keys:
        days = hourly.groupBy(*keys).agg(F.count_distinct("start_date").alias("days"))
        with_day = with_day.join(days, list(keys))
        day_total = F.col("days")
    else:
        # One number for the whole input: a scalar subquery, not a join.
        day_total = hourly.agg(F.count_distinct("start_date")).scalar()
    per_day = _int_div(F.lit(n).cast("long"), day_total.cast("long"))
    share = _int_div(F.col("session_count") * per_day, F.col("day_count"))
    return with_day.select(
        *keys, "start_date", "start_hour", "session_count", "day_count",
        F.least(F.col("session_count"), share).alias("quota"),
    )


# Groups that the sessions of an hour are dealt to before the sample is drawn.
SAMPLE_GROUPS = 64


def sample_sessions(sessions: DataFrame, n: int = 100, seed: int = 0,
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Exactly each hour's quota (see `sample_quotas`) of distinct sessions,
    drawn without replacement.

    Sessions are ordered within their hour by a seeded 64-bit hash of the
    session id, which is repeatable for a fixed seed and uniform within the
    hour. The sample is mergeable: each of `SAMPLE_GROUPS` groups of an hour
    keeps its size and its `n` lowest hashes, and no quota exceeds `n`. So one
    pass over the sessions gives both the quotas and the sample, and no task
    ever holds a whole hour.
    """
    placed = sessions.withColumns({
        "_date": F.to_date("start_time"), "_hour": F.hour("start_time"),
        "_order": F.xxhash64(F.lit(seed), F.col("session_id")),
        "_group": F.pmod(F.xxhash64("session_id"), F.lit(SAMPLE_GROUPS))})
    hour, day = Window.partitionBy(*keys, "_date", "_hour"), Window.partitionBy(*keys, "_date")
    group = Window.partitionBy(*keys, "_date", "_hour", "_group")

    def total(counted: str, draw: str, over) -> Column:
        """Sum of `counted` over groups, of which the row with draw 1 stands for its group."""
        return F.sum(F.when(F.col(draw) == 1, F.col(counted)).otherwise(0)).over(over)

    in_group = placed.withColumns({
        "_in_group": F.count(F.lit(1)).over(group),
        "_draw": F.row_number().over(group.orderBy("_order", "session_id"))}).where(F.col("_draw") <= n)
    in_hour = in_group.withColumns({
        "_in_hour": total("_in_group", "_draw", hour),
        "_rank": F.row_number().over(hour.orderBy("_order", "session_id"))}).where(F.col("_rank") <= n)
    in_day = in_hour.withColumns({
        "_in_day": total("_in_hour", "_rank", day),
        "_new_day": (F.row_number().over(day.orderBy("_hour", "_rank")) == 1).cast("long")})
    # An hour draws at most its share of n; one row of each day stays to count the days.
    likely = in_day.where((F.col("_rank") <= _int_div(F.col("_in_hour") * n, F.col("_in_day")))
                          | (F.col("_new_day") == 1))
    per_day = _int_div(F.lit(n).cast("long"), F.sum("_new_day").over(Window.partitionBy(*keys)))
    drawn = likely.withColumn("_per_day", per_day).where(
        F.col("_rank") <= _int_div(F.col("_in_hour") * F.col("_per_day"), F.col("_in_day")))
    return drawn.select(*sessions.columns)


def with_user_profile(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, professional, city and sex.

    Sessions whose user is null or unknown drop out (inner join).
    """
    profile = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.join(profile, "user_id", "inner")
