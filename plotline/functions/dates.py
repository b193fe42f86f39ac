"""ROC dates written as text: building age and the quarter of a trade date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotline.functions.units import ROC_OFFSET

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def building_age(completed: Column, as_of_year: int) -> Column:
    """Age in years at `as_of_year` from an ROC completion date such as 0850315.

    The year is the text without its last four characters. A missing, too short or
    non-numeric date gives -1; a completion after the as-of year gives a negative age.
    """
    head = F.when(F.length(completed) > 4, completed.substr(F.lit(1), F.length(completed) - 4))
    roc = F.when(head.rlike(_SIGNED_DIGITS), head.try_cast("int"))
    return F.coalesce(F.lit(as_of_year - ROC_OFFSET) - roc, F.lit(-1)).cast("int")


def roc_date_quarter(deal_date: Column) -> Column:
    """Quarter index year*4 + (month-1) div 3 of an ROC yyymmdd date; null when invalid."""
    valid = deal_date.rlike(r"^[0-9]{5,}\z")
    head = deal_date.substr(F.lit(1), F.length(deal_date) - 4)
    month = deal_date.substr(F.length(deal_date) - 3, F.lit(2)).try_cast("int")
    year = head.try_cast("int") + ROC_OFFSET
    ok = valid & month.between(1, 12)
    return F.when(ok, year * 4 + F.floor((month - 1) / 3).cast("int"))


def roc_date(deal_date: Column) -> Column:
    """An ROC yyymmdd date of digits as a date; null unless it is a real calendar date."""
    head = deal_date.substr(F.lit(1), F.length(deal_date) - 4)
    year = F.when(deal_date.rlike(r"^[0-9]{5,}\z"), head.try_cast("int")) + ROC_OFFSET
    written = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), deal_date.substr(F.length(deal_date) - 3, F.lit(2)), F.right(deal_date, F.lit(2)))
    return F.when(year <= 9999, written.try_cast("date"))
