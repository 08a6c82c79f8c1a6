"""Edge case tests for column expressions and date ranges."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelflift.functions.dates import DayRange, day_type
from shelflift.functions.vocabulary import age_group
from shelflift.functions.web import viewed_product
from tests.support.tables import day, create_dataframe


def _evaluate(spark, data_type, expression, inputs):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", expression("value")).collect())


def test_age_groups(spark):
    expected = {
        -1: "<19",
        19: "<19",
        20: "20 - 29",
        29: "20 - 29",
        30: "30 - 39",
        39: "30 - 39",
    }
    expected |= {40: "40 - 59", 59: "40 - 59", 60: "60+", None: None}
    assert _evaluate(spark, "bigint", age_group, expected) == expected


def test_viewed_product_extracts_product_segment_from_uri(spark):
    expected = {
        "/product/12": "12",
        "/product/12/reviews/2": "12",
        "/product/": "",
        "/product/12?x": "12?x",
    }
    expected |= {"/home": None, "": None, None: None}
    assert _evaluate(spark, "string", viewed_product, expected) == expected


def test_holiday_day_type_applies_only_friday_through_sunday(spark):
    expected = {
        date(2024, 12, 25): "weekday",
        date(2024, 3, 29): "holiday",
        date(2024, 3, 22): "friday",
        date(2024, 3, 23): "weekend",
        date(2024, 3, 24): "weekend",
    }
    assert _evaluate(spark, "date", day_type, expected) == expected


def test_day_range_includes_full_days_regardless_of_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    expected = {
        "2025-02-28 23:59:59.999999": False,
        "2025-03-01 00:00:00": True,
        "2025-03-02 23:59:59.999999": True,
        "2025-03-03 00:00:00": False,
    }
    timestamps_df = create_dataframe(
        auckland_session, "text string", [(text,) for text in expected]
    )
    timestamps_df = timestamps_df.selectExpr(
        "text", "CAST(text AS timestamp_ntz) AS moment"
    )
    assert (
        dict(
            timestamps_df.select(
                "text", DayRange(day(1), day(2)).holds_time("moment")
            ).collect()
        )
        == expected
    )


@given(st.integers(1, 60), st.integers(1, 70))
def test_day_range_split_covers_each_day_exactly_once(end_day, chunk_size):
    days = DayRange(day(1), day(end_day))
    chunks = days.split(chunk_size)
    assert [chunk_day for chunk in chunks for chunk_day in chunk] == list(days)
    assert max(map(len, chunks)) <= chunk_size


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DayRange(day(2), day(1))
