"""Merging deliveries by day ends in the county table; stops and reruns are safe."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidystage.plans import county
from tidystage.streaming.county import delivery_days, last_merged_delivery, upsert_county_table


def test_upsert_resumes_and_equals_county_table(spark, sf001):
    daily, masks = county.read_inputs(spark, sf001)
    store = tempfile.mkdtemp(prefix="upsert-") + "/store"
    upsert_county_table(spark, daily, masks, store, stop_after=40).count()
    stopped_at = last_merged_delivery(spark, store)
    assert stopped_at is not None
    final = upsert_county_table(spark, daily, masks, store, days_per_commit=120)
    assert last_merged_delivery(spark, store) > stopped_at
    assert_same(final, county.COUNTY_TABLE_SQL, sf001)
    again = upsert_county_table(spark, daily, masks, store)
    assert_same(again, county.COUNTY_TABLE_SQL, sf001)


def test_each_day_commit_equals_the_table_so_far(spark, sf0001):
    daily, masks = county.read_inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="upsert-") + "/store"
    days = delivery_days(daily)
    for n in (1, 2, 3):
        got = upsert_county_table(spark, daily, masks, store, days_per_commit=1, stop_after=1)
        end = dt.datetime.combine(days[n - 1], dt.time()) + dt.timedelta(days=1)
        want = county.build_county_table(daily.where(F.col("loaded_at") < F.lit(end)), masks)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        assert last_merged_delivery(spark, store) == int(days[n - 1].strftime("%Y%m%d"))


def test_rows_that_arrive_later_on_a_merged_day_count(spark, sf0001):
    daily, masks = county.read_inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="upsert-") + "/store"
    days = delivery_days(daily)
    last = days[len(days) // 2]
    daily = daily.where(F.to_date("loaded_at") <= F.lit(last))
    late = (F.to_date("loaded_at") == F.lit(last)) & (F.xxhash64("county") % 2 == 0)
    assert daily.where(late).count()
    upsert_county_table(spark, daily.where(~late), masks, store).count()
    got = upsert_county_table(spark, daily, masks, store)
    want = county.build_county_table(daily, masks)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
