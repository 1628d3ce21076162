"""Tests for column expressions, using known cases and random strings."""

import random
from datetime import date

import pytest
import regex
from pyspark.sql import functions as F

from starload.functions import months, text
from starload.scratch import create_local_df
from tests.support import by_hand


def apply_to_texts(spark, function, texts):
    df = create_local_df(spark, [(value,) for value in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.industry_code,
            {
                "All [31-33]": "31-33",
                "Tight[9]": None,
                "Open [3": None,
                "A [1] mid [2] end": "1",
                "Empty []": "",
            },
        ),
        (
            text.industry_label,
            {
                "All [31-33]": "All",
                "Tight[9]": "Tight[9]",
                "A [1] mid [2] end": "A end",
                "\tPad\xa0 [1] ": "Pad",
            },
        ),
        (
            text.province_key,
            {
                "2016A000235": 35,
                "A07": 7,
                "7": 7,
                "AXX": None,
                "A-1": None,
                "": None,
                None: None,
            },
        ),
        (
            text.amount,
            {
                " 12": 12.0,
                "1E3": 1000.0,
                "1,000": None,
                "12d": None,
                "Infinity": None,
                "1e999": None,
            },
        ),
        (
            text.is_missing,
            {None: True, "": True, "N/A": True, " ": False, "na": False, "..": False},
        ),
        (
            months.next_month,
            {
                "2020-12": "2021-01",
                "2020-01": "2020-02",
                "2020-13": None,
                "0000-00": None,
            },
        ),
        (
            months.month_to_date,
            {"1582-10": date(1582, 10, 1), "2020-01-15": None, "2020-01\n": None},
        ),
        (months.file_period, {"2022-01_late.csv": "2022-01", "a.csv": "a.csv"}),
    ],
)
def test_known_inputs_return_expected_values(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


@pytest.mark.parametrize(
    ("function", "plain", "alphabet"),
    [
        (
            text.industry_code,
            by_hand.code,
            [" [", "]", "[", " ", "a", "\n", "\r", "\x85"],
        ),
        (
            text.industry_label,
            by_hand.label,
            [" [", "]", " ", "é", "\n", "\r", "\x1f", "\xa0", "\N{EM SPACE}"],
        ),
        (text.amount, by_hand.amount, "0019..eE+- d"),
        (text.province_key, by_hand.province_key, "019 -+aé\n"),
        (months.month_to_date, by_hand.month, ["20", "09", "13", "00", "-", " "]),
    ],
)
def test_matches_python_reference_on_random_text(spark, function, plain, alphabet):
    rng = random.Random(3)
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(5000)}
    assert apply_to_texts(spark, function, texts) == {
        value: plain(value) for value in texts
    }


def test_whitespace_matches_unicode_property():
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


def test_long_whitespace_runs_parse_in_linear_time(spark):
    padded = "a" + " " * 500_000 + "b"
    assert apply_to_texts(spark, text.industry_label, [padded + " [1]"]) == {
        padded + " [1]": padded
    }
