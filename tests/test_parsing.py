"""DATE and punch cells: literal texts with the values they stand for."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from timepay.functions import parsing
from timepay.functions.parsing import parse_date_text, with_punch_seconds

DATES = {
    "2026-05-20": dt.date(2026, 5, 20), " 5/20/2026 ": dt.date(2026, 5, 20),
    "2026/5/2": dt.date(2026, 5, 2), "2026-05-20 00:00:00": dt.date(2026, 5, 20),
    "5/20/2026 8:15 AM": dt.date(2026, 5, 20), "2026-05-20 junk": None, "5/20/2026 OFF": None,
    "2026-02-30": None, "2026-13-45": None, "TOTAL": None, "": None, None: None,
}
PUNCHES = {
    "08:15": 29700, "8:15:30 pm": 72930, "0.5": 43200, "46162.5": 0, "-0.25": None, "25:00": None,
    "12:61": None, "2026-05-20": 0, "2026-05-20 08:15": 29700, "1899-12-30 08:15:00": 29700,
    "2026-13-45": None, "2026-02-30": None, "2026-02-30 08:15": None, "OFF": None, "NaN": None,
    " - ": None, "13:00 PM": None, None: None,
}


@pytest.fixture(scope="module")
def cells(spark):
    return lambda texts: spark.createDataFrame([(t,) for t in texts], "cell string")


def test_dates(cells):
    got = cells(DATES).select("cell", parse_date_text(F.col("cell"))).collect()
    assert {text: day for text, day in got} == DATES


def test_punches(cells):
    got = with_punch_seconds(cells(PUNCHES), "cell", "seconds").select("cell", "seconds").collect()
    assert {text: seconds for text, seconds in got} == PUNCHES


def test_a_text_that_comes_again_is_parsed_once():
    parsing._punch_seconds.cache_clear()
    for _ in range(2):
        found = parsing._punches(pa.array(["08:15", None, "8:15:30 pm", "08:15", "x" * 2_000] * 50))
        assert found.to_pylist() == [29_700, None, 72_930, 29_700, None] * 50
    assert parsing._punch_seconds.cache_info().misses == 2


def test_years_of_four_digits_and_bytes_that_are_no_text():
    cells = pa.array([b"0000-02-29", b"9999-12-31", b"1900-2-29", b"\xff"], pa.binary())
    days = parsing._dates(cells).cast(pa.int32()).to_pylist()
    assert days == [-719_469, 2_932_896, None, None]
