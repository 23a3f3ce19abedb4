"""Column expressions used across the jobs. All of them stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade time layouts of the exports: a day-first date with minutes ('dd-MM-yyyy HH:mm'),
# a statement time ('yyyy-MM-dd, HH:mm:ss') and a plain ISO date ('yyyy-MM-dd').
_DAY_FIRST_MINUTES = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$"
_STATEMENT_SECONDS = r"^\d{4}-\d{2}-\d{2}, \d{2}:\d{2}:\d{2}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

# One CSV field with the comma before it: a double-quoted field ("" escapes a quote) or
# a run without commas, in which quotes are ordinary. A comma is put before the line so every
# field has one. Possessive runs keep the match from recursing, however long the field is.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def parse_decimal(text: Column, scale: int = 6, precision: int = 18, thousands: bool = False) -> Column:
    """Decimal read from text, rounded half-even to `scale` places; null when unreadable."""
    if thousands:
        text = F.replace(text, F.lit(","), F.lit(""))
    raw = F.trim(text).try_cast("decimal(38,18)")
    return F.bround(raw, scale).try_cast(f"decimal({precision},{scale})")


def _parts(text: Column, *places: tuple[int, int]) -> list[Column]:
    """Numbers at the given places (first character and length), as the layouts have fixed widths."""
    return [F.substring(text, start, length).try_cast("int") for start, length in places]


def parse_timestamp(text: Column, layout: str) -> Column:
    """Naive timestamp from text in one of the export layouts; null when it does not parse.

    layout 'day_first_minutes' reads 'dd-MM-yyyy HH:mm'; 'statement' reads
    'yyyy-MM-dd, HH:mm:ss'. Parsing goes through the parts, so no time zone is involved
    and an impossible date such as 31 February gives null.
    """
    if layout == "day_first_minutes":
        pattern = _DAY_FIRST_MINUTES
        y, mo, d, h, mi = _parts(text, (7, 4), (4, 2), (1, 2), (12, 2), (15, 2))
        ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0))
    elif layout == "statement":
        pattern = _STATEMENT_SECONDS
        y, mo, d, h, mi, s = _parts(text, (1, 4), (6, 2), (9, 2), (13, 2), (16, 2), (19, 2))
        ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    else:
        raise ValueError(f"unknown timestamp layout {layout!r}")
    return F.when(text.rlike(pattern), ts)


def parse_date(text: Column) -> Column:
    """Date from 'yyyy-MM-dd' text; null when it does not parse."""
    y, mo, d = _parts(text, (1, 4), (6, 2), (9, 2))
    zero = F.lit(0)
    return F.when(text.rlike(_ISO_DATE), F.try_make_timestamp_ntz(y, mo, d, zero, zero, zero)).cast("date")


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line with double quotes: split outside quotes, unquote, unescape.

    A single left-to-right scan of the line, so long lines cost linear time.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    # A field that starts with a quote was matched as a whole quoted field.
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def whole_days(start: Column, end: Column) -> Column:
    """24-hour periods from `start` to `end`, rounded down: an hour back is -1."""
    day = F.lit(86_400_000_000).cast("bigint")
    passed = F.timestamp_diff("MICROSECOND", start, end)
    return ((passed - F.pmod(passed, day)) / day).cast("bigint")


def exact_sum(value: Column) -> Column:
    """Sum that is null as soon as any summed value is null (a missing rate must not vanish)."""
    return F.when(F.count_if(value.isNull()) > 0, F.lit(None)).otherwise(F.sum(value))
