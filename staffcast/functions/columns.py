"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight segment columns of the weekly headcount fact, in table order.
SEGMENT_COLUMNS = (
    "job_profile",
    "job_family",
    "cost_center",
    "worker_type",
    "management_level",
    "time_type",
    "location",
    "location_state",
)

# Date layouts accepted for week text in spreadsheet uploads.
UPLOAD_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd' 00:00:00'")

# Flag spellings in uploads (compared after trimming and lower-casing).
TRUE_FLAGS = ("1", "true", "y", "yes", "1.0")
FALSE_FLAGS = ("0", "false", "n", "no", "0.0")


def col_or_zero(name: str) -> Column:
    """A nullable 0/1 flag with NULL read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def rate(numerator: Column, denominator: Column, scale: float = 100.0, digits: int = 3) -> Column:
    """``numerator / denominator * scale`` rounded half-even; NULL when the denominator is 0.

    Division happens first, then the scaling, then banker's rounding, which is
    how the reported rates are defined. ``try_divide`` turns a zero
    denominator into NULL instead of raising under ANSI mode.
    """
    return F.bround(F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(scale), digits)


def turnover_rate(terminated: str = "terminated", active: str = "active") -> Column:
    """Weekly turnover rate in percent, three decimals, NULL for zero actives."""
    return rate(F.col(terminated), F.col(active))


def iso_week(c: Column) -> Column:
    return F.weekofyear(c).cast("int")


def calendar_parts(date_col: str = "date") -> dict[str, Column]:
    """ISO week, month, quarter and calendar year as integer columns.

    The calendar year is paired with the ISO week as the reports do, so
    2019-12-30 is year 2019, week 1.
    """
    d = F.col(date_col)
    return {
        "week_num": iso_week(d),
        "month_num": F.month(d).cast("int"),
        "quarter_num": F.quarter(d).cast("int"),
        "year_num": F.year(d).cast("int"),
    }


def is_monday(c: Column) -> Column:
    """True for Mondays (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(c) == 2


def parse_date_text(text: Column, formats=UPLOAD_DATE_FORMATS) -> Column:
    """Trim and parse date text against several layouts; NULL when none fits.

    ``try_to_date`` rejects impossible dates such as 2021-02-30 instead of
    rolling them over.
    """
    t = F.trim(text)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def parse_flag(text: Column) -> Column:
    """Read a 0/1 flag written as 1/0, true/false, y/n, yes/no or 1.0/0.0."""
    t = F.lower(F.trim(text))
    return (
        F.when(t.isin(*TRUE_FLAGS), F.lit(1))
        .when(t.isin(*FALSE_FLAGS), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def parse_digits(text: Column, type_name: str = "bigint") -> Column:
    """Trimmed text of digits only, as a number (leading zeros ignored); else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(type_name))


def model_version(p: Column, d: Column, q: Column) -> Column:
    """``"1."`` followed by the digits of p, d and q read as one integer.

    Leading zeros vanish: (0, 1, 1) gives ``1.11`` and (0, 0, 0) gives ``1.0``.
    """
    digits = F.concat(p.cast("string"), d.cast("string"), q.cast("string"))
    return F.concat(F.lit("1."), digits.cast("bigint").cast("string"))


def segment_label(keys: list[str] | tuple[str, ...], sep: str = " | ") -> Column:
    """One text label for a combination of segment columns."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws(sep, *[F.col(k).cast("string") for k in keys])
