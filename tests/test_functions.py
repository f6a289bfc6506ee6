import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsanalytics.functions import (
    parse_day_month_name, parse_iso_or_month_name, parse_mixed_date, part_from_right, percent_of, price_number,
    question_stem, release_year, serial_to_timestamp, split_first, strip_separators,
)
from opsanalytics.functions.dates import add_lead_time, calendar_parts


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_serial_to_timestamp(spark):
    got = one_col(spark, ["45002", "44911.382", " 45002 ", "1", "20240304", "abc", "", None, "12.0", "-5"],
                  serial_to_timestamp)
    assert got[:3] == [dt.datetime(2023, 3, 17), dt.datetime(2022, 12, 16, 9, 10, 4, 800000), dt.datetime(2023, 3, 17)]
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(1900, 1, 11)
    assert got[9] is None


def test_parse_mixed_date(spark):
    got = one_col(spark, ["04/03/2024", "2024-03-04", "Monday, March 4, 2024", "03/14/2024", "`", "20240304",
                          "march 4, 2024", "31/04/2024", "", None, "Funday, March 4, 2024"], parse_mixed_date)
    march4 = dt.datetime(2024, 3, 4)
    assert got[:3] == [march4] * 3
    assert got[3] == dt.datetime(2024, 3, 14)
    assert got[4:6] == [None, None]
    assert got[6] == march4
    assert got[7:] == [None] * 4


def test_open_order_dates(spark):
    assert one_col(spark, ["Friday, March 3, 2023", "Monday, March 3, 2023", "nonsense", None],
                   parse_day_month_name) == [dt.date(2023, 3, 3), dt.date(2023, 3, 3), None, None]
    assert one_col(spark, ["March 25, 2018", "2015-07-12", "25/03/2018", None],
                   parse_iso_or_month_name) == [dt.date(2018, 3, 25), dt.date(2015, 7, 12), None, None]


def test_strip_separators(spark):
    got = one_col(spark, ["1,234", "1.234", "12.0", "77", "", None, "12a", "-5", "99999999999999999999"],
                  strip_separators)
    assert got == [1234, 1234, 120, 77, None, None, None, None, None]


def test_split_first_and_from_right(spark):
    df = spark.createDataFrame([("1 Elm St, Avon",), ("1 Elm St",), (None,), (" a ,b, c",)], "a string")
    street, city = split_first("a")
    assert [tuple(r) for r in df.select(street, city).collect()] == [
        ("1 Elm St", "Avon"), ("1 Elm St", None), (None, None), ("a", "b, c")]
    df = spark.createDataFrame([("1 St. Ann Rd, Avon, TN",), (None,), ("TN",)], "a string")
    rows = df.select(part_from_right("a", 3), part_from_right("a", 1), part_from_right("a", 4)).collect()
    assert [tuple(r) for r in rows] == [("1 St. Ann Rd", "TN", None), (None, None, None), (None, "TN", None)]


def test_release_year_and_stem(spark):
    assert one_col(spark, ["May 2, 1999 (Peru)", "1999 (Peru)", "1999", None], release_year) == [
        "1999", "(Peru)", None, None]
    assert one_col(spark, ["Work - Segment", "Home", "a-b-c"], question_stem) == ["Work ", "Home", "a"]


def test_percent_and_price(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 0.0), (None, 2.0), (2.0, None)], "n double, d double")
    assert [r[0] for r in df.select(percent_of("n", "d", 2)).collect()] == [33.33, None, None, None]
    assert one_col(spark, ["$72,900", "553000", "n/a", None], price_number) == [72900.0, 553000.0, None, None]


def test_lead_time_and_calendar(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1), "VN49"), (dt.date(2022, 1, 1), "VNT0"),
                                (dt.date(2022, 1, 1), "VN51"), (None, "VN49")], "d date, p string")
    assert [r[0] for r in df.select(add_lead_time("d", "p")).collect()] == [
        dt.date(2022, 1, 29), dt.date(2022, 2, 5), dt.date(2022, 1, 1), None]
    parts = calendar_parts(F.lit(dt.date(2022, 1, 1)))
    row = spark.range(1).select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row.day_name, row.month_name, row.quarter, row.is_weekend, row.year) == (
        "Saturday", "January", "Q1", True, 2022)


@pytest.mark.parametrize("text", ["45002", "2023-03-17", "17/3/2023", "Friday, March 17, 2023"])
def test_every_form_reaches_the_same_day(spark, text):
    assert one_col(spark, [text], parse_mixed_date) == [dt.datetime(2023, 3, 17)]


def test_splits_take_separators_literally_and_trim_all_white_space(spark):
    from opsanalytics.functions.text import part_from_right, split_first

    df = spark.createDataFrame([("\tab .\n cd. e\t",)], "s string")
    first, rest = split_first("s", ".")
    assert tuple(df.select(first, rest, part_from_right("s", 1, ".")).first()) == ("ab", "cd. e", "e")
