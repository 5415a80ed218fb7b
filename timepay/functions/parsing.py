"""Column expressions that turn exported DTR text into typed values.

Dates and punches come in many layouts, but the same texts come again and again. Arrow
batches of cells are therefore reduced to their distinct texts, and only these are parsed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
    0x202F, 0x205F, 0x3000]))

# Accepted date layouts: yyyy-M-d, M/d/yyyy and yyyy/M/d (one separator kind
# per date), optionally followed by a time of day that is ignored.
_DATE_BODY = r"(?:(\d{4})([-/])(\d{1,2})\2(\d{1,2})|(\d{1,2})/(\d{1,2})/(\d{4}))"
_DATE_TEXT = re.compile(rf"{_DATE_BODY}(?:[ T]+\d{{1,2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?\s*(?:[AaPp][Mm])?)?", re.ASCII)

_SIXTY = r"([0-5]\d)"
_CLOCK_24 = rf"([01]?\d|2[0-3]):{_SIXTY}(?::{_SIXTY})?"
_CLOCK_12 = rf"(0?[1-9]|1[0-2]):{_SIXTY}(?::{_SIXTY})?\s*(?:[Aa]|([Pp]))[Mm]"
# A date, a clock reading, or both.
_PUNCH_TEXT = re.compile(rf"(?:{_DATE_BODY}(?:[ T]+(?=\d)|\Z))?(?:{_CLOCK_24}|{_CLOCK_12})?", re.ASCII)
_NUMBER = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)", re.ASCII)

# Parsed texts that a worker remembers, and the longest text worth it.
_REMEMBERED, _LONGEST = 500_000, 40
_EPOCH = dt.date(1970, 1, 1).toordinal()
_ERA_YEARS, _ERA_DAYS = 400, 146_097  # the calendar repeats after so many years and days

SECONDS_PER_DAY = 86400


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def normalize_header(col: Column) -> Column:
    """Header text as matched against required column names: stripped, upper case."""
    return F.upper(strip_text(col))


def _days(parts: Sequence[str | None]) -> int | None:
    """Days from 1970-01-01 to the date in the groups of ``_DATE_BODY``; null when it is not a real date."""
    year, month, day = (int(a or b) for a, b in ((parts[0], parts[6]), (parts[2], parts[4]), (parts[3], parts[5])))
    eras, year = divmod(year, _ERA_YEARS)
    try:
        return dt.date(year + 5 * _ERA_YEARS, month, day).toordinal() - _EPOCH + (eras - 5) * _ERA_DAYS
    except ValueError:
        return None


@lru_cache(_REMEMBERED)
def _date_days(cell: bytes) -> int | None:
    found = _DATE_TEXT.fullmatch(cell.decode(errors="replace").strip())
    return found and _days(found.groups())


@lru_cache(_REMEMBERED)
def _punch_seconds(cell: bytes) -> int | None:
    text = cell.decode(errors="replace").strip()
    if _NUMBER.fullmatch(text):
        fraction = float(text)
        return None if fraction < 0 else 0 if fraction >= 1 else round(fraction * SECONDS_PER_DAY) % SECONDS_PER_DAY
    found = _PUNCH_TEXT.fullmatch(text)
    if not found:
        return None
    *date, hour, minute, second, hour_of_12, minute_12, second_12, afternoon = found.groups()
    dated = date[0] or date[6]
    if dated and _days(date) is None:
        return None
    if hour:
        return int(hour) * 3600 + int(minute) * 60 + int(second or 0)
    if hour_of_12:
        return (int(hour_of_12) % 12 + (12 if afternoon else 0)) * 3600 + int(minute_12) * 60 + int(second_12 or 0)
    return 0 if dated else None


def _each_distinct(parse: Callable[[bytes], int | None], cells: pa.Array) -> pa.Array:
    """``parse``, which remembers short texts between batches, once for each distinct text of ``cells``."""
    coded = cells.cast(pa.binary()).dictionary_encode()
    texts = coded.dictionary.to_numpy(zero_copy_only=False)  # many times as fast as to_pylist
    values = [parse(text) if len(text) <= _LONGEST else parse.__wrapped__(text) for text in texts]
    return pa.array(values, pa.int32()).take(coded.indices)


def _dates(cells: pa.Array) -> pa.Array:
    return _each_distinct(_date_days, cells).cast(pa.date32())


def _punches(cells: pa.Array) -> pa.Array:
    return _each_distinct(_punch_seconds, cells)


def _parsed_once(parse: Callable[[pa.Array], pa.Array], kind: str, col: Column) -> Column:
    # A filter on the result of a deterministic function would move below a join, and parse every cell a second time.
    return F.arrow_udf(parse, kind).asNondeterministic()(col)


def parse_date_text(col: Column) -> Column:
    """Parse an exported DATE cell to a date, or null when it is not a real date."""
    return _parsed_once(_dates, "date", col)


def punch_seconds(col: Column) -> Column:
    """The seconds after midnight that a TIME IN / TIME OUT cell records, or null.

    Accepted: a day fraction (0 <= x < 1, rounded half to even to the second;
    a number >= 1 reads as midnight, a negative one as missing), 24-hour or
    AM/PM clock text, and a real date with such a time after it (a bare date is
    midnight). Anything else, such as "-" or "None", gives null; nothing fails.
    """
    return _parsed_once(_punches, "int", col)


def with_punch_seconds(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: :func:`punch_seconds` of ``text_col``."""
    return df.withColumn(out_col, punch_seconds(F.col(text_col)))


def at_seconds(day: Column, seconds: Column) -> Column:
    """Wall-clock timestamp (timestamp_ntz) ``seconds`` after midnight of ``day``."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def hhmm(minutes: Column) -> Column:
    """Zero-padded HH:MM of a minute count; empty text when null."""
    # format_string, not lpad: lpad would cut 100 hours down to "10".
    whole = minutes.cast("bigint")
    return F.when(whole.isNull(), F.lit("")).otherwise(
        F.format_string("%02d:%02d", F.floor(whole / 60), F.pmod(whole, F.lit(60))))


def clock_text(ts: Column) -> Column:
    """HH:mm:ss of a timestamp, null when absent."""
    return F.date_format(ts, "HH:mm:ss")


def datetime_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss of a timestamp, null when absent."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
