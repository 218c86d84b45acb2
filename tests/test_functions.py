"""Scalar rules: billing, runner classes, rates, rounding, timestamp parsing and patterns."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cimeter.functions import billing, numeric, patterns, timestamps


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_billed_minutes_round_up_with_floor(spark):
    got = one_column(spark, [None, -1, 0, 1, 60, 61, 120, 121], "int", billing.billed_minutes)
    assert got == [1, 1, 1, 1, 1, 2, 2, 3]


def test_os_category_first_branch_wins(spark):
    got = one_column(spark, ["windows-2022", "windows-linux", "MacOS-14", "Ubuntu-SLIM", None, "self-hosted"],
                     "string", billing.os_category)
    assert got == ["Windows", "Linux", "macOS", "Linux", "Other", "Other"]


def test_slim_flag_is_case_sensitive(spark):
    got = one_column(spark, ["ubuntu-slim", "gpu;slim", "Ubuntu-SLIM", None], "string", billing.is_slim)
    assert got == [True, True, False, False]


def test_rates_by_class(spark):
    df = spark.createDataFrame([("Windows", True), ("Other", True), ("Linux", True), ("Linux", False),
                                ("macOS", False)], "os_category string, is_slim boolean")
    got = [r[0] for r in df.select(billing.cost_per_minute()).collect()]
    assert got == [Decimal("0.010000"), Decimal("0.006000"), Decimal("0.002000"), Decimal("0.006000"),
                   Decimal("0.062000")]


def test_half_even_integer_rounding(spark):
    got = one_column(spark, [0.5, 1.5, 2.5, 3.5, 30.5, 45.5], "double", numeric.round_half_even_int)
    assert got == [0, 2, 2, 4, 30, 46]


def test_half_up_rounding_of_a_mean(spark):
    # 199 jobs billed one minute and one billed two: the mean is 1.005 exactly.
    df = spark.createDataFrame([(1,)] * 199 + [(2,)], "b int")
    assert df.agg(numeric.round_half_up(F.avg("b"), 2)).first()[0] == 1.01


def test_iso_parsing(spark):
    values = ["2025-01-31T23:59:00Z", "2025-01-31T23:59:00", "2025-01-31T23:59:00.250Z", "not-a-time",
              "2025-13-01T00:00:00Z", "0000-01-01T00:00:00Z", "2025-01-31", "", None, "2025-01-31T23:59:00+02:00"]
    got = one_column(spark, values, "string", timestamps.parse_iso_utc)
    assert got[:3] == [dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 1, 31, 23, 59),
                       dt.datetime(2025, 1, 31, 23, 59, 0, 250000)]
    assert got[3:] == [None] * 7


def test_duration_between_iso_texts(spark):
    df = spark.createDataFrame([("2025-01-31T23:59:30Z", "2025-02-01T00:00:31Z"), ("2025-01-01T00:00:10Z", None),
                                ("2025-01-01T00:00:10Z", "2025-01-01T00:00:05Z")], "a string, b string")
    got = [r[0] for r in df.select(timestamps.iso_seconds_between("a", "b")).collect()]
    assert got == [61, 0, -5]


def test_like_treats_backslash_and_dots_literally(spark):
    df = spark.createDataFrame([("a\\b",), ("axb",), ("a.b",), ("acme/api",), (None,)], "s string")
    assert [r.s for r in df.filter(patterns.sql_like("s", "a\\b")).collect()] == ["a\\b"]
    assert [r.s for r in df.filter(patterns.sql_like("s", "a_b")).collect()] == ["a\\b", "axb", "a.b"]
    assert [r.s for r in df.filter(patterns.sql_like("s", "a.b")).collect()] == ["a.b"]
    assert [r.s for r in df.filter(patterns.sql_like("s", "acme/%")).collect()] == ["acme/api"]


def test_glob_matches_whole_label(spark):
    df = spark.createDataFrame([("2025-01-31",), ("2025-01-01_2025-01-31",), ("2025-02-01",)], "s string")
    assert [r.s for r in df.filter(F.col("s").rlike(patterns.glob_regex("2025-01*"))).collect()] == [
        "2025-01-31", "2025-01-01_2025-01-31"]
    assert df.filter(F.col("s").rlike(patterns.glob_regex("2025-01-3?"))).count() == 1


def test_price_list_join_matches_rate_rule(spark):
    from cimeter.functions.billing import pricing_table
    from cimeter.operators.runners import join_rates
    df = spark.createDataFrame([("Windows", True), ("Other", True), ("Linux", True), ("Linux", False),
                                ("macOS", False)], "os_category string, is_slim boolean")
    joined = join_rates(df, pricing_table(spark)).withColumn("rule", billing.cost_per_minute())
    assert joined.filter(F.col("rule") != F.col("cost_per_min")).count() == 0


def test_custom_price_list_falls_back_to_standard_linux(spark):
    from cimeter.operators.runners import join_rates
    # A made-up price list that prices only Windows.
    prices = spark.createDataFrame([("Windows", "standard", Decimal("0.008"))],
                                   "os_category string, runner_type string, cost_per_min decimal(10,6)")
    df = spark.createDataFrame([("Windows", False), ("macOS", False)], "os_category string, is_slim boolean")
    got = {r.os_category: r.cost_per_min for r in join_rates(df, prices).collect()}
    assert got == {"Windows": Decimal("0.008000"), "macOS": Decimal("0.006000")}


def test_percentages_on_a_rounding_edge(spark):
    # 440 to 566.5 is a rise of 28.75 per cent, 560 to 847 one of 51.25.
    df = spark.createDataFrame([(440.0, 566.5), (560.0, 847.0), (0.0, 1.0), (80.0, 103.0)], "base double, new double")
    assert [r[0] for r in df.select(numeric.pct_change("new", "base")).collect()] == [28.8, 51.3, None, 28.8]


def test_failure_rate_on_a_rounding_edge(spark):
    from cimeter.operators.reports import failure_rates
    jobs = spark.createDataFrame([("lint", "failure")] * 23 + [("lint", None)] * 57, "job_name string, conclusion string")
    assert failure_rates(jobs).first()["fail_pct"] == 28.8
