"""The daily health report against SQL, the reject report and a brute-force percentile."""

import datetime as dt
import math
import random

from compare import assert_same_rows, duck, duck_rows, spark_rows
from flowtide.operators.health import delay_percentile
from flowtide.plans import insight_reports, log_reports, wire_reports


def test_report_matches_sql_and_the_reject_report(spark, sf01):
    report = insight_reports.daily_health_report(spark, sf01).cache()
    sql = insight_reports.DAILY_HEALTH_SQL.format(error_hours=log_reports.HOURLY_ERROR_LINES_SQL)
    assert_same_rows(spark_rows(report.drop("rejected")), duck_rows(duck(sf01), sql))
    rejects = {r["day"]: r["n"] for r in wire_reports.reject_summary(spark, sf01).groupBy("day").agg({"rejects": "sum"}).toDF("day", "n").collect()}
    assert {r["day"]: r["rejected"] for r in report.collect() if r["rejected"]} == rejects


def test_percentile_equals_sorting_all_delays(spark):
    pick = random.Random(4)
    days = [dt.date(2026, 3, d) for d in range(1, 8)] + [None]
    delays = {day: [pick.choice([-1, 1]) * int(10 ** pick.uniform(0, 9)) for _ in range(n)] for day, n in zip(days, (1, 2, 19, 20, 21, 100, 333, 40))}
    delays[days[2]] = [60_000] * 19
    rows = [(day, ms) for day, all_ms in delays.items() for ms in all_ms] + [(dt.date(2026, 4, 1), None)]
    counted = spark.createDataFrame(rows, "day date, delay_ms bigint").groupBy("day", "delay_ms").count().withColumnRenamed("count", "flows")
    got = {r["day"]: r["delay_ms"] for r in delay_percentile(counted).collect()}
    assert got == {day: sorted(ms)[math.ceil(len(ms) * 95 / 100) - 1] for day, ms in delays.items()}
