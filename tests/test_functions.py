"""Edge-case and property-based tests for column expressions."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import casts
from starloom.functions.addresses import address_columns
from starloom.functions.calendar import day_id, day_of, whole_seconds
from starloom.functions.keys import VERSION_PREFIX, format_key, key_number
from starloom.functions.text import match_key, title_case
from tests.helpers import frame

PROPERTY_TEST_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, {"n": "int", "value": data_type}, enumerate(values))
    return [
        result for _, result in sorted(df.select("n", expression("value")).collect())
    ]


# The malformed inputs below are synthetic test data.
EXAMPLES = {
    casts.to_order_id: {
        "007": 7,
        " -5 ": -5,
        "9" * 18: 10**18 - 1,
        "0" * 19: None,
        "7\t": None,
        "7\n": None,
        "1.0": None,
        "٧": None,
        "": None,
        None: None,
    },
    casts.to_quantity: {"-2147483648": -(2**31), "2147483648": None, "0" * 40 + "1": 1},
    casts.to_price: {
        "600": Decimal("600.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e2": None,
        ".": None,
    },
    casts.to_moment: {
        "04/19/19 08:46": datetime(2019, 4, 19, 8, 46),
        "4/9/2019 8:6:7": datetime(2019, 4, 9, 8, 6, 7),
        "1/1/69": datetime(2069, 1, 1),
        "1/1/70": datetime(1970, 1, 1),
        "1/1/0069": datetime(69, 1, 1),
        "3/12/23 02:30": datetime(2023, 3, 12, 2, 30),
        "02/30/19 10:00": None,
        "1/1/19 24:00": None,
        "1/1/19 23:59:60": None,
        "1/1/19  10:00": None,
        "1/1/19 10": None,
        "1/1/019": None,
        "1/1/0000": None,
    },
    casts.canonical_price: {
        "0600": "600.00",
        "0.5": "0.50",
        "000": "0.00",
        "9" * 60: "9" * 60 + ".00",
        "1.005": "1.005",
        "5 ": "5 ",
        None: None,
    },
    title_case: {
        "usb-c 4K HUB": "Usb-C 4k Hub",
        "éCLAIR d'or": "Éclair D'Or",
        "": "",
        None: None,
    },
    match_key: {" ÅBY ": "åby", "\tA ": "\ta "},
    key_number: {"PK_0009": 9, "PID_10000": 10000},
    day_of: {
        "D202301020419": date(2023, 4, 19),
        "D202301010230": None,
        "MO2023010204": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = EXAMPLES[function]
    assert dict(zip(examples, evaluate(spark, function, examples))) == examples


def test_format_key_supports_more_than_four_digits(spark):
    keys = evaluate(
        spark, lambda name: format_key(VERSION_PREFIX, F.col(name)), [7, 10000], "int"
    )
    assert keys == ["PK_0007", "PK_10000"]


def test_dst_gap_and_pre_epoch_timestamps_are_preserved(spark):
    timestamps = ["2023-03-12 02:30:15.999999", "1969-12-31 23:59:59.5"]
    assert evaluate(spark, whole_seconds, timestamps, "timestamp_ntz") == [
        datetime(2023, 3, 12, 2, 30, 15),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert evaluate(spark, day_id, timestamps, "timestamp_ntz") == [
        "D202301010312",
        "D196902041231",
    ]


@PROPERTY_TEST_SETTINGS
@given(texts=st.lists(st.text("0459.-+ ", max_size=13), min_size=100, max_size=150))
def test_price_parsing_matches_python_reference(spark, texts):
    def parse_price(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
            return None
        price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return price if abs(price) < 10**8 else None

    assert evaluate(spark, casts.to_price, texts) == [
        parse_price(text) for text in texts
    ]


@PROPERTY_TEST_SETTINGS
@given(texts=st.lists(st.text("aé, \t", max_size=14), min_size=100, max_size=150))
def test_address_parsing_matches_python_reference(spark, texts):
    def parse_address(text):
        street, city, region, *_ = text.strip(" ").split(",") + ["", ""]
        _, state, zip_code, *_ = region.split(" ") + ["", ""]
        return [street, city.lstrip(" "), state, zip_code]

    actual = evaluate(
        spark, lambda name: F.array(*address_columns(name).values()), texts
    )
    assert actual == [parse_address(text) for text in texts]
