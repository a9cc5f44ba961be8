"""Raw app collector lines: JSON text to typed action rows, with a quarantine.

Each line is trimmed and read with an explicit schema (never inferred). A
line is bad when it is not a complete JSON object, or lacks ``uid`` or
``ts``, or its ``ts`` is not a ``yyyy-MM-dd HH:mm:ss`` time. Re-sent lines
repeat a ``log_id`` and are one line; de-duplication runs on the compact
parsed rows, after the raw text (and any large ``ext`` payload) is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.functions.numbers import decimal_text_to_double

# Fields read from each line. Everything is read as text so that numbers
# written as strings ("cat":"283") are accepted, then typed below.
LINE_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("act", T.StringType()),
    T.StructField("n", T.StringType()),
    T.StructField("amt", T.StringType()),
    T.StructField("stay", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ts", T.StringType()),
])

TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

PARSED_COLUMNS = ["log_id", "recv_time", "userid", "category", "act", "n", "amt", "stay_sec", "os",
                  "event_time"]


def local_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone; null if invalid."""
    def part(i):
        return F.regexp_extract(text, TS_PATTERN, i).cast("int")
    ok = text.rlike(TS_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                               part(6).cast("decimal(16,6)")))


def whole_number(text: Column) -> Column:
    """Numeric text (``12``, ``"12"``, ``12.0``) as int; null otherwise."""
    return text.try_cast("double").try_cast("int")


def json_object(line: str | Column) -> Column:
    """The fields of a line that is exactly one JSON object; null for anything else.

    The reader stops after the first value, so the line is read as the only
    element of an array: text after the object then makes the array invalid.
    """
    text = F.trim(line)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(LINE_SCHEMA))
    return F.when(text.rlike(r"\}\s*$") & (F.size(found) == 1), F.get(found, F.lit(0)))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed fields and ``bad_reason`` (null for good lines)."""
    parsed = raw.select("log_id", "recv_time", "line", json_object("line").alias("j"))
    event_time = local_time(F.col("j.ts"))
    reason = (F.when(F.col("j").isNull(), F.lit("not_json_object"))
              .when(F.col("j.uid").isNull(), F.lit("missing_uid"))
              .when(F.col("j.ts").isNull(), F.lit("missing_ts"))
              .when(event_time.isNull(), F.lit("bad_ts")))
    return parsed.select(
        "log_id", "recv_time", "line",
        F.col("j.uid").alias("userid"),
        whole_number(F.col("j.cat")).alias("category"),
        F.lower(F.trim(F.col("j.act"))).alias("act"),
        whole_number(F.col("j.n")).alias("n"),
        F.col("j.amt").try_cast("double").alias("amt"),
        decimal_text_to_double(F.col("j.stay")).alias("stay_sec"),
        F.col("j.os").alias("os"),
        event_time.alias("event_time"),
        reason.alias("bad_reason"))


def good_actions(lines: DataFrame) -> DataFrame:
    """Parsed action rows, one per log_id."""
    return lines.where(F.col("bad_reason").isNull()).select(*PARSED_COLUMNS).dropDuplicates(["log_id"])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines with log_id, receipt time, raw text and reason, one per log_id."""
    return (lines.where(F.col("bad_reason").isNotNull())
            .select("log_id", "recv_time", "line", F.col("bad_reason").alias("reason"))
            .dropDuplicates(["log_id"]))


def line_uids(raw: DataFrame) -> DataFrame:
    """Distinct uid values of the lines that parse as JSON objects."""
    uids = raw.select(json_object("line").getField("uid").alias("userid"))
    return uids.distinct().where(F.col("userid").isNotNull())
