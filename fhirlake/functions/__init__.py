"""Column-level helpers shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from fhirlake.functions.columns import (
    date_prefix,
    grade_completeness,
    grade_duplicates,
    grade_orphans,
    grade_ranges,
    mean_half_up,
    nan_to_null,
    pct_half_up,
    ratio_half_up,
    ref_id,
    value_half_up,
    year_of,
)

__all__ = [
    "date_prefix",
    "grade_completeness",
    "grade_duplicates",
    "grade_orphans",
    "grade_ranges",
    "mean_half_up",
    "nan_to_null",
    "pct_half_up",
    "ratio_half_up",
    "ref_id",
    "value_half_up",
    "year_of",
]
