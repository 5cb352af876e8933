"""Join inputs shaped so that runtime skew handling can split a hot key.

Adaptive execution splits an oversized shuffle partition of a sort-merge join
into pieces (``spark.sql.adaptive.skewJoin``), but only when each side of the
join is read straight from its own shuffle.  A de-duplicated key set
(``distinct()`` or ``groupBy(key)``) normally ends in an aggregate that sits
between its shuffle and the join, which turns the split off, so a key holding
a third of the large side would be processed by one task.

``splittable_keys`` de-duplicates the key set and then repartitions it on
the key together with a tag derived from it.  That partitioning does not
match the join key, so Spark plans a fresh shuffle on the key directly
beneath the join, and the hot key can be split.  (De-duplicating on the pair
alone is not enough: the optimizer drops a de-duplication it can prove
redundant.)  The extra shuffle moves only the small, de-duplicated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_keys(df: DataFrame, key: str, *carry: str) -> DataFrame:
    """Distinct rows of ``key`` (and ``carry`` columns, functions of the key)."""
    tag = F.substring(F.col(key).cast("string"), 1, 1)
    return df.select(key, *carry).distinct().repartition(F.col(key), tag)
