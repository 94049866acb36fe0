"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Action log time format: the hour may have one or two digits.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
# The same format as a pattern; text with padding or other separators fails.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
# An integer element of an id list once surrounding spaces are trimmed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Area tiers used by the product report: area name -> tier label.
AREA_TIERS = {
    "华北": "A级",
    "华东": "A级",
    "华南": "B级",
    "华中": "B级",
    "西北": "C级",
    "西南": "C级",
}
# Tier for every other area, null and padded names included.
DEFAULT_AREA_TIER = "D级"

SELF_OPERATED = "Self"
THIRD_PARTY = "Third Party"


def parse_action_time(c: Column | str) -> Column:
    """Timestamp from a `yyyy-MM-dd H:mm:ss` string; null when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ACTION_TIME_PATTERN),
                  F.try_to_timestamp(col, F.lit(ACTION_TIME_FORMAT)))


def integer_or_null(text: Column) -> Column:
    """bigint of space-trimmed integer text; null for anything else or overflow."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_id_list(c: Column | str) -> Column:
    """Comma-separated ids -> array<bigint>.

    Elements are trimmed; empty or non-integer elements are dropped; order and
    repeats are kept; a null list stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.transform(F.split(col, ","), integer_or_null)
    return F.filter(parsed, lambda x: x.isNotNull())


def half_up_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half-up to 2 places, computed exactly in integers.

    Both inputs are non-negative counts. Returns null when den is 0; callers
    decide what a zero denominator means for them.
    """
    a = num.cast("bigint") * F.lit(200) + den.cast("bigint")
    b = den.cast("bigint") * F.lit(2)
    hundredths = (a - a % b) / b
    return F.when(den != 0, hundredths / F.lit(100.0))


def area_level(area: Column | str, tiers: dict[str, str] | None = None,
               default: str = DEFAULT_AREA_TIER) -> Column:
    """Tier of an area name by exact match; anything unmatched gets `default`."""
    tiers = AREA_TIERS if tiers is None else tiers
    col = F.col(area) if isinstance(area, str) else area
    expr = None
    for label in dict.fromkeys(tiers.values()):
        names = [k for k, v in tiers.items() if v == label]
        cond = col.isin(names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parsed_json(text: Column) -> Column:
    """The JSON value a text holds, as a variant; null if anything else is in the text.

    The parser stops after the first value, so the text is read as the only
    element of an array, where whatever follows is an error.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def product_status(extend_info: Column | str) -> Column:
    """'Self' when the JSON object's top-level product_status is 0, else 'Third Party'.

    Broken JSON, non-objects, a missing key and null all give 'Third Party'.
    The value may be the number 0 or the text "0".
    """
    col = F.col(extend_info) if isinstance(extend_info, str) else extend_info
    value = F.try_variant_get(parsed_json(col), "$.product_status", "variant")
    kind = F.schema_of_variant(value)
    is_zero = F.when(kind == "STRING", F.try_variant_get(value, "$", "string") == F.lit("0")).when(
        kind != "BOOLEAN", F.try_variant_get(value, "$", "double") == F.lit(0.0))
    return F.when(F.coalesce(is_zero, F.lit(False)), F.lit(SELF_OPERATED)).otherwise(
        F.lit(THIRD_PARTY))


def city_label(city_id: Column | str, city_name: Column | str) -> Column:
    """`id:name` label of a city."""
    cid = F.col(city_id) if isinstance(city_id, str) else city_id
    name = F.col(city_name) if isinstance(city_name, str) else city_name
    return F.concat_ws(":", cid.cast("string"), name)


def sorted_distinct_join(c: Column | str, sep: str = ",") -> Column:
    """Aggregate: distinct non-null strings of a group, sorted and joined by `sep`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_set(col)), sep)


def with_time_keys(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Adds the UTC grouping keys of timestamp column `ts`: date, hour, minute
    and minute_start (the timestamp cut to the minute)."""
    minute_start = F.date_trunc("minute", F.col(ts))
    return df.withColumns({
        f"{prefix}minute_start": minute_start,
        f"{prefix}date": F.to_date(minute_start),
        f"{prefix}hour": F.hour(minute_start),
        f"{prefix}minute": F.minute(minute_start),
    })
