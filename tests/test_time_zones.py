"""Results do not depend on the session time zone."""

import datetime

import pytest

from conftest import duck, frames_equal
from ordermill.functions.columns import (
    epoch_micros, instant_to_ntz, micros_between, ntz_to_instant,
)
from ordermill.plans import analysis
from ordermill.operators import trends


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_arithmetic_ignores_the_zone(los_angeles):
    # 02:30 on 2017-03-12 does not exist in Los Angeles (clocks jump to 03:00).
    df = los_angeles.createDataFrame(
        [(datetime.datetime(2017, 3, 12, 2, 30), datetime.datetime(2017, 3, 13, 2, 30))],
        "a timestamp_ntz, b timestamp_ntz")
    row = df.select(micros_between("a", "b").alias("d"), epoch_micros("a").alias("e"),
                    instant_to_ntz(ntz_to_instant("a")).alias("back")).first()
    assert row.d == 86_400_000_000
    assert row.e == int((datetime.datetime(2017, 3, 12, 2, 30)
                         - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert row.back == datetime.datetime(2017, 3, 12, 2, 30)


def test_ship_lag_in_another_zone(los_angeles, folder):
    got = analysis.ship_lag_by_priority(los_angeles, folder).toPandas()
    frames_equal(got, duck(folder).sql(trends.SHIP_LAG_BY_PRIORITY_SQL).df())
