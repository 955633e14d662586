"""Column expressions used by the silver jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date text, after trimming: a calendar date yyyy-MM-dd, optionally followed by
# a space or 'T' and a time HH:mm:ss with an optional fraction, optionally followed by 'Z' or a
# +HH:mm / -HH:mm offset. Anything else is not a date.
ORDER_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: str | Column) -> Column:
    """Text to a TIMESTAMP instant, or NULL when the text is not a valid date/time.

    White space around the text is ignored and it must match ``ORDER_DATE_PATTERN``; impossible calendar values
    (e.g. 2023-02-30) give NULL. A fraction is cut to microseconds. Text without a zone is read in the session zone (UTC).
    """
    text = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    # only text this long can hold a fraction of more than six digits
    cut = F.when(F.length(text) > 26, F.regexp_replace(text, r"(\.\d{6})\d+", "$1")).otherwise(text)
    return F.when(text.rlike(ORDER_DATE_PATTERN), cut.try_cast("timestamp"))


def year_of(c: str | Column) -> Column:
    """Calendar year (INT) of an instant in the session zone (UTC)."""
    return F.year(_col(c))


def month_start(c: str | Column) -> Column:
    """First day (DATE) of the calendar month of an instant."""
    return F.trunc(F.to_date(_col(c)), "month")


def email_domain(c: str | Column) -> Column:
    """Second piece of the text split on '@': NULL without an '@', '' when nothing follows the
    first '@', 'b' for 'a@b@c'. No trimming or case folding."""
    return F.get(F.split(_col(c), "@"), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, exactly as stored; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
