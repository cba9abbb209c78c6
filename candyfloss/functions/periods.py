"""Periods that reports cover: months (``YYYY-MM``) and ISO weeks (``YYYY-Www``)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Calendar(NamedTuple):
    """One kind of period.  Its labels sort in time."""

    unit: str
    label: Callable[[Column], Column]
    """The label of the period that holds a day."""
    first_day: Callable[[Column], Column]
    """The first day of a labelled period."""


def month_start(period: Column) -> Column:
    """First day of a ``YYYY-MM`` month."""
    return F.to_date(F.concat(period, F.lit("-01")))


def iso_week(day: Column) -> Column:
    """ISO week of a day, with the ISO week-year."""
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))


def week_start(week: Column) -> Column:
    """Monday of an ISO week.  The fourth of January always lies in the first week."""
    fourth = F.make_date(F.substring(week, 1, 4).cast("int"), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(fourth, "week"), (F.substring(week, 7, 2).cast("int") - 1) * 7)


MONTHS = Calendar("month", lambda day: F.date_format(day, "yyyy-MM"), month_start)
WEEKS = Calendar("week", iso_week, week_start)
