"""Container log analytics: labels, selection, search, JSON fields, trace ids.

Each function is a native column expression over a log DataFrame
``(ts, container_name, log_stream, line)`` or its labelled form
``(ts, container, stream, line)``.  Arguments are Python values, not a
query language.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.operators.traffic import as_of_seconds, ts_literal

LABELS = ("container", "stream")

# Severity words recognised inside the first [...] of a plain-text line.
LEVEL_NAMES = ["DEBUG", "INFO", "WARNING", "WARN", "ERROR", "CRITICAL", "FATAL"]
ERROR_LEVELS = ["ERROR", "CRITICAL"]


def label_logs(raw: DataFrame) -> DataFrame:
    """Derive ``container`` (name without one leading '/') and ``stream`` labels."""
    name = F.regexp_replace(F.col("container_name"), r"^/", "")
    return raw.select(
        "ts",
        F.when(name != "", name).alias("container"),
        F.when(F.col("log_stream") != "", F.col("log_stream")).alias("stream"),
        "line",
    )


def select_logs(logs: DataFrame, equals: dict | None = None, matches: dict | None = None) -> DataFrame:
    """Keep rows whose labels equal the given values and fully match the given regexes.

    A null label never matches.  A label regex must match the whole value, as
    label matchers do in log query languages.
    """
    out = logs
    for label, value in (equals or {}).items():
        _check_label(label)
        out = out.filter(F.col(label).isNotNull() & (F.col(label) == F.lit(value)))
    for label, pattern in (matches or {}).items():
        _check_label(label)
        re.compile(pattern)
        out = out.filter(F.col(label).isNotNull() & F.col(label).rlike(f"^(?:{pattern})\\z"))
    return out


def _check_label(label: str) -> None:
    if label not in LABELS:
        raise ValueError(f"unknown label {label!r}; labels are {LABELS}")


def search_logs(logs: DataFrame, contains=(), pattern: str | None = None) -> DataFrame:
    """Keep lines holding every substring (case-sensitive) and matching ``pattern`` anywhere."""
    out = logs
    for needle in contains:
        out = out.filter(F.col("line").contains(F.lit(needle)))
    if pattern is not None:
        re.compile(pattern)
        out = out.filter(F.col("line").rlike(pattern))
    return out


def json_object(text: Column) -> Column:
    """The text if it is one strict JSON object and nothing else, else null.

    Within brackets, a second value or other text after the object shows as a
    longer or broken array.  Objects that repeat a name count as broken.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).cast("array<variant>")
    return F.when(text.startswith("{") & text.endswith("}") & (F.size(items) == 1), text)


def json_whole_number(line: Column, field: str) -> Column:
    """A top-level JSON field read as a whole number (JSON integer or digit string); else null.

    ``get_json_object`` returns numbers and strings as text; the text must be
    an optional sign and decimal digits that fit a bigint.
    """
    raw = F.get_json_object(json_object(F.trim(line, F.lit(" \t\r\n"))), f"$.{field}")
    return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("bigint"))


_COMPARE = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def filter_log_fields(logs: DataFrame, field: str = "status", comparison: str = ">", number: int = 400) -> DataFrame:
    """Keep JSON-object lines whose whole-number ``field`` satisfies the comparison; add it as ``value``."""
    if comparison not in _COMPARE:
        raise ValueError(f"comparison must be one of {sorted(_COMPARE)}")
    value = json_whole_number(F.col("line"), field)
    return logs.withColumn("value", value).filter(_COMPARE[comparison](F.col("value"), F.lit(number)))


def agent_error_status_logs(logs: DataFrame) -> DataFrame:
    """Agent lines containing 'error' (case-sensitive) whose JSON status is above 400."""
    status = json_whole_number(F.col("line"), "status")
    return (
        logs.filter(F.col("container").startswith("flow-agent") & F.col("line").contains("error"))
        .withColumn("status", status)
        .filter(F.col("status") > 400)
        .select("ts", "container", "line", "status")
    )


def trace_id(line: Column) -> Column:
    """Word characters right after the first 'trace_id=' of a line; null when none."""
    word = F.regexp_extract(line, r"trace_id=([A-Za-z0-9_]*)", 1)
    return F.when(word != "", word)


def extract_trace_ids(logs: DataFrame) -> DataFrame:
    return logs.select("ts", "container", "line", trace_id(F.col("line")).alias("trace_id"))


def most_frequent_trace(logs: DataFrame) -> DataFrame:
    """One row holding the most frequent non-null trace id (ties: smallest text)."""
    counts = extract_trace_ids(logs).filter(F.col("trace_id").isNotNull()).groupBy("trace_id").count()
    return counts.orderBy(F.desc("count"), F.asc("trace_id")).limit(1).select("trace_id")


def trace_log_lookup(logs: DataFrame, trace: str | DataFrame) -> DataFrame:
    """All lines of one trace across containers, ordered by ts then line.

    ``trace`` is an id, or a one-row DataFrame with a ``trace_id`` column so
    the id can be chosen by a distributed query without collecting it.
    """
    tagged = extract_trace_ids(logs)
    if isinstance(trace, DataFrame):
        hits = tagged.join(trace.select("trace_id"), "trace_id", "left_semi")
    else:
        hits = tagged.filter(F.col("trace_id") == F.lit(trace))
    return hits.select("ts", "container", "line").orderBy("ts", "line")


def log_level(line: Column) -> Column:
    """Severity of a line: JSON 'level' or else 'levelname', upper-cased; else a [LEVEL] word."""
    obj = json_object(F.trim(line, F.lit(" \t\r\n")))
    json_level = F.upper(F.coalesce(F.get_json_object(obj, "$.level"), F.get_json_object(obj, "$.levelname")))
    bracket = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    return F.when(obj.isNotNull(), json_level).when(bracket.isin(LEVEL_NAMES), bracket)


def is_error_line(line: Column) -> Column:
    """Whether a line's level is ERROR or CRITICAL; null for lines without a level."""
    return log_level(line).isin(ERROR_LEVELS)


def error_lines(logs: DataFrame) -> DataFrame:
    """Lines of level ERROR or CRITICAL."""
    return logs.filter(is_error_line(F.col("line")))


def error_log_counts(logs: DataFrame) -> DataFrame:
    """Hourly count of ERROR/CRITICAL lines per container."""
    return (
        error_lines(logs)
        .groupBy("container", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def expire_logs(raw: DataFrame, as_of=None, hours: int = 168) -> DataFrame:
    """Log rows with ts >= as_of minus ``hours``; no upper bound."""
    if hours <= 0:
        raise ValueError("hours must be positive")
    cutoff = as_of_seconds(as_of) - dt.timedelta(hours=hours)
    return raw.filter(F.col("ts") >= ts_literal(cutoff))


def request_stats(requests: DataFrame) -> DataFrame:
    """Request count and summed latency per exact path text."""
    return requests.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("latency_s").alias("latency_sum_s")
    )


def request_error_rates(requests: DataFrame) -> DataFrame:
    """Per path and UTC day: requests, 4xx and 5xx counts and mean latency."""
    status = F.col("status_code")
    return requests.groupBy("path", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"),
        F.avg("latency_s").alias("mean_latency_s"),
    )


def approx_request_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per path (mergeable quantile sketch)."""
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.groupBy("path")
        .agg(q.alias("q"))
        .select("path", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))
    )
