"""Ad-click messages: parsing, validation and de-duplication.

A message's `line` is `epoch_ms province city user_id ad_id` separated by
single spaces. A line is valid when it splits into exactly five non-empty
fields and the three numbers are integers; an epoch outside the years 1 to 9999 is invalid. A redelivered click repeats the
same line text under a new message id, so a click is a distinct valid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]+\z"
# The shape of a click, and of one whose numbers are too short to exceed any limit.
_CLICK = r"\A-?[0-9]+ [^ ]+ [^ ]+ -?[0-9]+ -?[0-9]+\z"
_PLAIN_CLICK = r"\A[0-9]{1,14} [^ ]+ [^ ]+ -?[0-9]{1,18} -?[0-9]{1,18}\z"
# Milliseconds of 0001-01-01 and of the end of 9999-12-31, the dates that tables can hold.
_FIRST_EPOCH, _LAST_EPOCH = -62_135_596_800_000, 253_402_300_799_999

CLICK_COLUMNS = ("date", "event_time", "province", "city", "user_id", "ad_id")


def _integer(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def _epoch(c: Column) -> Column:
    number = _integer(c)
    return F.when(number.between(_FIRST_EPOCH, _LAST_EPOCH), number)


def line_is_valid(line: Column | str = "line") -> Column:
    """True when a message line is a valid click (see the module docstring).

    Nearly every click matches one plain pattern; only other lines are split and
    their numbers compared with the limits, which costs many times as much.
    """
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, " ")
    ok = ((F.size(parts) == 5)
          & (F.length(F.get(parts, 1)) > 0) & (F.length(F.get(parts, 2)) > 0)
          & _epoch(F.get(parts, 0)).isNotNull() & _integer(F.get(parts, 3)).isNotNull()
          & _integer(F.get(parts, 4)).isNotNull())
    return F.coalesce(col.rlike(_PLAIN_CLICK) | (col.rlike(_CLICK) & ok), F.lit(False))


def with_parsed_line(df: DataFrame, line: str = "line") -> DataFrame:
    """`df` plus `valid`, `event_time`, `date`, `province`, `city`, `user_id`
    and `ad_id` parsed from its message line; the fields are null when the
    line is invalid.

    Whether a line is valid depends on its text alone, so a filter on it runs
    in the scan without taking the line apart.
    """
    flagged = df.withColumn("valid", line_is_valid(line))
    fields = flagged.withColumn("_parts", F.when(F.col("valid"), F.split(F.col(line), " ")))
    number = {i: F.get("_parts", i).try_cast("bigint") for i in (0, 3, 4)}
    timed = fields.withColumn("event_time", F.timestamp_millis(number[0]))
    return timed.select(
        *df.columns, "valid", "event_time", F.to_date("event_time").alias("date"),
        F.get("_parts", 1).alias("province"), F.get("_parts", 2).alias("city"),
        number[3].alias("user_id"), number[4].alias("ad_id"))


def parse_messages(lines: DataFrame) -> DataFrame:
    """Every message with its parsed fields and a `valid` flag; msg columns kept."""
    return with_parsed_line(lines)


def valid_messages(lines: DataFrame) -> DataFrame:
    """Messages whose line is valid, one row per message (redeliveries kept)."""
    return parse_messages(lines).where(F.col("valid")).drop("valid")


def malformed_messages(lines: DataFrame) -> DataFrame:
    """Messages whose line is not a valid click, for the quarantine."""
    return parse_messages(lines).where(~F.col("valid")).select(
        "msg_id", "topic_partition", "topic_offset", "received_at", "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct valid line: copies and first_received_at.

    The aggregate on the line text combines map-side first, so a line that is
    delivered very often costs one row per map task in the shuffle.
    """
    return lines.where(line_is_valid("line")).groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
    )


def ad_clicks(lines: DataFrame) -> DataFrame:
    """One typed click per distinct valid line:
    date, event_time, province, city, user_id, ad_id (plus `line`)."""
    distinct = lines.select("line").where(line_is_valid("line")).distinct()
    parsed = with_parsed_line(distinct)
    # Valid lines always carry a user; stating it keeps every use of this
    # frame identical, so Spark can reuse one shuffle for all of them.
    return parsed.where(F.col("user_id").isNotNull()).select("line", *CLICK_COLUMNS)


def arrived_clicks(lines: DataFrame) -> DataFrame:
    """`ad_clicks` with `first_received_at`, the arrival of each click's first message."""
    parsed = with_parsed_line(distinct_lines(lines))
    return parsed.select("line", *CLICK_COLUMNS, "first_received_at")
