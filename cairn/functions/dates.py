"""Column expressions that parse dates written in many shapes, and calendar parts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import ident, is_marker_sql, lit_sql

# Day-precision shapes accepted only when the parsed date formats back to the same text.
ROUND_TRIP_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "MM/dd/yyyy")
# Day-precision shapes with a month abbreviation (case ignored).
NAMED_MONTH_FORMATS = ("d MMM yyyy", "MMM d, yyyy")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_YEAR_SHAPE = r"^([A-Za-z]{3})-([0-9]{2})$"
TWO_DIGIT_YEAR_PIVOT = 70  # two-digit years from 70 are 19xx, below it 20xx


def flexible_date(c: str, round_trip=ROUND_TRIP_FORMATS, named=NAMED_MONTH_FORMATS,
                  month_year: bool = True) -> Column:
    """Parse the first shape that fits; impossible or unlisted shapes give NULL.

    Round-trip shapes must format back to exactly the trimmed text; named
    months ignore case; ``Mon-YY`` means day 1 of that month.
    """
    x = ident(c)
    t = f"trim({x})"
    candidates = [f"CASE WHEN date_format(try_to_date({t}, {lit_sql(f)}), {lit_sql(f)}) = {t} "
                  f"THEN try_to_date({t}, {lit_sql(f)}) END" for f in round_trip]
    candidates += [f"try_to_date(initcap(lower({t})), {lit_sql(f)})" for f in named]
    if month_year:
        months = "CASE lower(regexp_extract({t}, {p}, 1)) ".format(t=t, p=lit_sql(MONTH_YEAR_SHAPE)) + " ".join(
            f"WHEN {lit_sql(m)} THEN {i + 1}" for i, m in enumerate(MONTH_ABBREVIATIONS)) + " END"
        yy = f"CAST(regexp_extract({t}, {lit_sql(MONTH_YEAR_SHAPE)}, 2) AS INT)"
        year = f"CASE WHEN {yy} >= {TWO_DIGIT_YEAR_PIVOT} THEN {yy} + 1900 ELSE {yy} + 2000 END"
        candidates.append(f"CASE WHEN {t} RLIKE {lit_sql(MONTH_YEAR_SHAPE)} AND ({months}) IS NOT NULL "
                          f"THEN make_date({year}, {months}, 1) END")
    return F.expr(f"CASE WHEN NOT {is_marker_sql(x)} THEN coalesce({', '.join(candidates)}) END")


def date_precision(c: str) -> Column:
    """'month' for the Mon-YY shape, 'unknown' when missing, else 'day'."""
    x = ident(c)
    return F.expr(f"CASE WHEN {is_marker_sql(x)} THEN 'unknown' "
                  f"WHEN trim({x}) RLIKE {lit_sql(MONTH_YEAR_SHAPE)} THEN 'month' ELSE 'day' END")


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    angle = value.cast("double") * F.lit(2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Attributes of a calendar dimension for one date column."""
    d = date_col
    m = F.month(d)
    return {
        "date_key": F.date_format(d, "yyyyMMdd").cast("int"),
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "iso_week": F.weekofyear(d),
        "quarter": F.quarter(d),
        "month_start": F.trunc(d, "month"),
        "month_end": F.last_day(d),
        "is_month_end": d == F.last_day(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "year_month": F.date_format(d, "yyyy-MM"),
        "year_month_sort": F.year(d) * 100 + m,
        "fiscal_year": F.when(m >= 7, F.year(d) + 1).otherwise(F.year(d)),
        "fiscal_quarter": (F.floor(((m + 5) % 12) / 3) + 1).cast("int"),
    }
