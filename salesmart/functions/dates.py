"""Date rules: lenient repair of hand-typed dates, ISO formatting and calendar parts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.functions.numbers import INTEGER_PATTERN
from salesmart.functions.text import col, normalize_dashes

# A trailing time of day, as in '2021-03-05 10:30:00'.
TIME_SUFFIX = r" [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# An ISO date, optionally followed by a time, as approval dates are written.
ISO_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"


def _parse_layouts(text: Column, formats: Iterable[str]) -> Column:
    tries = []
    for f in formats:
        shape = rules.DATE_SHAPES.get(f)
        # An ISO-shaped text parses exactly as the plain date cast reads it, only faster.
        parsed = text.try_cast("date") if f == "yyyy-M-d" else F.try_to_date(text, f)
        tries.append(F.when(text.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*tries)


def repair_dates(c: Column | str, formats: Iterable[str] = rules.DATE_FORMATS) -> Column:
    """Date text to a date: trim, '/' to '-', drop a time suffix, then try each layout.

    The first layout that yields a valid calendar date wins; impossible dates such as
    30 February, two-digit years and trailing junk give NULL. Each layout is tried only
    on text of its shape, which keeps failed parses (costly) rare.

    The prepared text is bound once through a one-element ``transform``: filters on the
    repaired date are evaluated without common-subexpression elimination, and would
    otherwise prepare the text again for every layout test.
    """
    formats = tuple(formats)
    dashed = F.translate(F.trim(col(c)), "/", "-")
    text = F.when(dashed.contains(":"), F.regexp_replace(dashed, TIME_SUFFIX, "")).otherwise(dashed)
    return F.transform(F.array(text), lambda t: _parse_layouts(t, formats))[0]


def format_iso_date(c: Column | str) -> Column:
    """An ISO date, optionally with a time, as 'yyyy-MM-dd' text; other layouts give NULL."""
    c = col(c)
    day = F.regexp_extract(c, ISO_DATE_TIME, 1)
    return F.when(c.rlike(ISO_DATE_TIME), F.date_format(F.try_to_date(day, "yyyy-MM-dd"), "yyyy-MM-dd"))


def month_key(c: Column | str) -> Column:
    """Date to its 'yyyy-MM' month key."""
    return F.date_format(col(c), "yyyy-MM")


def month_name(c: Column | str) -> Column:
    """Full English month name of a date."""
    return F.date_format(col(c), "MMMM")


def date_only(c: Column | str) -> Column:
    """Drop the time of day."""
    return col(c).cast("date")


def range_start_year(c: Column | str) -> Column:
    """First year of a compatibility range: the first four characters when they are digits."""
    x = normalize_dashes(c)
    head = F.substr(x, F.lit(1), F.lit(4))
    return F.when((F.length(x) >= 4) & head.rlike("^[0-9]{4}$"), head.try_cast("int"))


def range_end_year(c: Column | str, strict: bool = False) -> Column:
    """Last year of a compatibility range: up to four characters after the first '-'.

    Cut by position, so '1999 - 2002' gives 200 and '1999-02' gives 2; without a '-'
    the result is NULL. ``strict=True`` skips spaces and requires four digits.
    """
    x = normalize_dashes(c)
    pos = F.instr(x, "-")
    if strict:
        tail = F.trim(F.substring_index(x, "-", -1))
        return F.when(pos > 0, F.when(tail.rlike("^[0-9]{4}$"), tail.try_cast("int")))
    piece = F.trim(F.substr(x, pos + 1, F.lit(4)))
    return F.when(pos > 0, F.when(piece.rlike(INTEGER_PATTERN), piece.try_cast("int")))


def year_spans(years: Iterable[int]) -> list[tuple[int, int]]:
    """Consecutive years merged into (first, last) spans: 2021, 2022, 2024 -> (2021, 2022), (2024, 2024)."""
    spans: list[tuple[int, int]] = []
    for y in sorted(set(years)):
        if spans and y == spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], y)
        else:
            spans.append((y, y))
    return spans


def in_years(c: Column | str, years: Iterable[int]) -> Column:
    """Date falls in one of ``years``, written as date ranges so Parquet scans can prune."""
    c = col(c)
    cond = None
    for lo, hi in year_spans(years):
        part = (c >= F.lit(f"{lo:04d}-01-01").cast("date")) & (c < F.lit(f"{hi + 1:04d}-01-01").cast("date"))
        cond = part if cond is None else (cond | part)
    return cond


def date_parts(c: Column | str) -> dict[str, Column]:
    """Full English month name and year of a date."""
    return {"month": month_name(c), "year": F.year(col(c))}
