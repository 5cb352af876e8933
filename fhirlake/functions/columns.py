"""Scalar column expressions: references, text dates, exact rounding, grades.

Rounding note: shares and means are rounded *half up* on the exact decimal
value.  Spark's ``round`` on a double and other engines' ``round`` disagree on
ties because the double is not the decimal the user sees, so ratios of counts
are rounded with integer arithmetic, and means of lab values are summed as
integers at micro scale (six decimals) before the same integer rounding.
The result is identical on any engine that does exact integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimals kept when a lab value is turned into an exact integer for
# summation.  Lab results carry at most a few decimals; six leaves headroom.
MICRO_DIGITS = 6


def ref_id(reference: Column) -> Column:
    """Id part of a FHIR reference: the text after the last ``/``.

    ``Patient/abc`` gives ``abc``; a reference without ``/`` (``urn:uuid:x``)
    comes back whole, ``Patient/x/_history/2`` gives ``2``; null stays null.
    """
    return F.substring_index(reference, "/", -1)


def date_prefix(ts_text: Column) -> Column:
    """Day of a FHIR date or date-time, as its first ten characters of text.

    No parsing and no time-zone shift: ``2020-01-01T23:30:00-05:00`` stays on
    1 January and a partial ``2020-03`` is kept as it is.  Empty gives null.
    """
    return F.nullif(F.substring(ts_text, 1, 10), F.lit(""))


def year_of(date_text: Column) -> Column:
    """Calendar year of a text date: its first four characters."""
    return F.substring(date_text, 1, 4)


def nan_to_null(value: Column) -> Column:
    """NaN is a missing lab value, like null."""
    return F.when(~F.isnan(value), value)


def _div(num: Column, den: Column) -> Column:
    """Exact integer division (SQL ``div``), truncating toward zero."""
    return F.call_function("div", num, den)


def ratio_half_up(num: Column, den: Column, dp: int, scale: int = 1) -> Column:
    """``round(scale * num / den, dp)`` half up, exactly, for non-negative counts.

    Integer formula ``(2*m*num + den) div (2*den) / 10^dp`` with
    ``m = scale * 10^dp``; a zero denominator gives null.
    """
    m = scale * (10**dp)
    den = F.nullif(den.cast("long"), F.lit(0))
    q = _div(F.lit(2 * m) * num.cast("long") + den, F.lit(2) * den)
    return q.cast("double") / F.lit(float(10**dp))


def pct_half_up(num: Column, den: Column, dp: int) -> Column:
    """Percentage ``100 * num / den`` rounded half up to ``dp`` decimals."""
    return ratio_half_up(num, den, dp, scale=100)


def to_micro(value: Column) -> Column:
    """Lab value as an exact integer count of millionths (NaN and null give null)."""
    scaled = F.round(nan_to_null(value) * F.lit(float(10**MICRO_DIGITS)), 0)
    return scaled.cast("decimal(38,0)")


def half_up_from_micro(total: Column, n: Column, dp: int) -> Column:
    """Round ``total / n`` (total in millionths) half up to ``dp`` decimals."""
    unit = F.lit(10 ** (MICRO_DIGITS - dp)).cast("decimal(38,0)")
    n_dec = F.nullif(n.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = _div(F.lit(2) * F.abs(total) + n_dec * unit, F.lit(2) * n_dec * unit)
    return F.signum(total) * q.cast("double") / F.lit(float(10**dp))


def mean_half_up(value: Column, dp: int = 2) -> Column:
    """Aggregate: mean of the non-null, non-NaN values, rounded half up.

    Null when there is no such value.
    """
    micro = to_micro(value)
    return half_up_from_micro(F.sum(micro), F.count(micro), dp)


def value_half_up(value: Column, dp: int = 2) -> Column:
    """A single value rounded half up to ``dp`` decimals (NaN gives null)."""
    return half_up_from_micro(to_micro(value), F.lit(1), dp)


def grade_completeness(pct: Column) -> Column:
    """PASS below 5 %, WARN below 20 %, else FAIL."""
    return F.when(pct < 5, "PASS").when(pct < 20, "WARN").otherwise("FAIL")


def grade_orphans(pct: Column) -> Column:
    """PASS at 0 %, WARN below 1 %, else FAIL."""
    return F.when(pct == 0, "PASS").when(pct < 1, "WARN").otherwise("FAIL")


def grade_ranges(pct: Column) -> Column:
    """PASS at 0 %, WARN below 2 %, else FAIL."""
    return F.when(pct == 0, "PASS").when(pct < 2, "WARN").otherwise("FAIL")


def grade_duplicates(n_dup: Column) -> Column:
    """PASS without duplicate keys, else FAIL."""
    return F.when(n_dup == 0, "PASS").otherwise("FAIL")
