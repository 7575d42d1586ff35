"""Run-day helpers: validation before any path, neighbours across month ends, publish times."""

import datetime as dt

import pytest

from catalog_docs.functions.days import previous_day, publish_time, shift_day, validate_day
from catalog_docs.plans.detail import resource_detail


@pytest.mark.parametrize("day", ["2024-02-29", "2024-03-01", "1999-12-31"])
def test_valid_days_pass(day):
    assert validate_day(day) == day


@pytest.mark.parametrize("bad", ["2023-02-29", "2024-00-10", "24-03-01", "2024-03-01 ", "2024/03/01", "", None, 20240301,
                                 "2024-03-01/../../x"])
def test_invalid_days_fail(bad):
    with pytest.raises(ValueError):
        validate_day(bad)


def test_neighbours_cross_month_and_leap_day():
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2023-03-01") == "2023-02-28"
    assert shift_day("2024-12-31", 1) == "2025-01-01"


def test_publish_time_is_next_midnight_plus_delay():
    assert publish_time("2024-03-01") == dt.datetime(2024, 3, 2, 6, 0, 0)
    assert publish_time("2024-02-29", 0.5) == dt.datetime(2024, 3, 1, 0, 30, 0)


def test_a_day_without_rows_gives_an_empty_table(spark, sf001):
    df = resource_detail(spark, sf001, "2030-01-01")
    assert df.columns == ["gdid", "gdid_md5", "resource_name", "resource_type", "category", "json_detail", "p_day"]
    assert df.count() == 0
