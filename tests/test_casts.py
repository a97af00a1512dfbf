from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from dimsync.functions.casts import MONEY_TYPE, from_epoch_seconds, safe_cast
from dimsync.functions.times import to_utc_date
from tests.model.values import utc
from tests.support.compare import assert_rows, create_dataframe

CASES = {
    "INT": ({"7": 7, "-007": -7}, ["7.0", " 7", "7\n", "1e3", "2147483648", "٣"]),
    MONEY_TYPE: (
        {"10.5": Decimal("10.50"), "1.005": Decimal("1.01"), "2.5E1": Decimal(25)},
        ["NaN", "1,5", "100000000000000", "1e99999999999"],
    ),
    "BOOLEAN": ({"true": True, "false": False}, ["TRUE", "yes", "1"]),
    "DATE": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "0000-00-00", "2025", "2025-3-4"],
    ),
    "TIMESTAMP": (
        {"2025-03-04 23:59:59": utc(2025, 3, 4, 23, 59, 59)},
        ["2025-03-04", "2025-03-04 24:00:00", "now"],
    ),
}


@pytest.mark.parametrize("sql_type", CASES)
def test_safe_cast_accepts_only_valid_literals(spark, sql_type):
    valid, invalid = CASES[sql_type]
    expected = valid | dict.fromkeys([None, "", *invalid])
    df = create_dataframe(spark, [(text,) for text in expected], "text STRING")
    assert_rows(df.select("text", safe_cast(col("text"), sql_type)), expected.items())


def test_safe_cast_accepts_any_exponent_unless_value_overflows(spark):
    expected = {
        "1e00002": 100,
        "25E-000000000000000000001": Decimal("2.5"),
        f"0.{'0' * 20_000}7e+20002": 70,
        "0e99999999999999999999": 0,
        "-1e-999999999": 0,
        "1e00014": None,
    }
    df = create_dataframe(spark, [(text,) for text in expected], "text STRING")
    assert_rows(df.select("text", safe_cast(col("text"), MONEY_TYPE)), expected.items())
    double_cols = (safe_cast(lit(text), "DOUBLE") for text in ("1e00002", "1e99999"))
    assert tuple(spark.range(1).select(*double_cols).first()) == (100.0, None)


def test_safe_cast_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="cannot read text as BINARY"):
        safe_cast(col("text"), "BINARY")


def test_dates_are_utc_before_and_after_epoch(spark):
    dates = {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        86400: date(1970, 1, 2),
        2**62: None,
    }
    df = create_dataframe(spark, [(ts,) for ts in dates], "ts BIGINT")
    assert_rows(
        df.select("ts", to_utc_date(from_epoch_seconds(col("ts")))), dates.items()
    )
