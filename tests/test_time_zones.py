"""Results do not depend on the session time zone: all times are UTC wall clocks."""

import pytest

from cimeter.operators import  reports
from cimeter.operators.jobs import jobs_from_rows
from cimeter.sources.requests import collection_windows
from cimeter.sources.tables import fetch_requests, snapshot_rows

QUERIES = {
    "monthly_trend": reports.monthly_trend,
}


def collect_in_zone(spark, zone, fn):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(map(tuple, fn().collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_another_zone(spark, sf0001, name):
    def run():
        return QUERIES[name](jobs_from_rows(snapshot_rows(spark, sf0001)))
    assert collect_in_zone(spark, "UTC", run) == collect_in_zone(spark, "America/New_York", run)


def test_collection_windows_in_another_zone(spark, sf0001):
    import datetime as dt

    def run():
        return collection_windows(fetch_requests(spark, sf0001), today=dt.date(2025, 7, 1))
    assert collect_in_zone(spark, "UTC", run) == collect_in_zone(spark, "Asia/Kolkata", run)
