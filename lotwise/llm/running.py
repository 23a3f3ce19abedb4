"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """`rows` with the sum of `value` over the rows before each one in its group, as `name`.

    Rows come by `part` (an int), then by `order`. A group is never sorted as a whole: the
    parts are summed first, and each is then numbered by itself and raised by the total of the
    parts before it. Neither `group` nor `part` may be null.
    """
    rows = rows.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    total = (F.col("_before") + F.col("_within")).cast("bigint")
    return numbered.join(parts, [group, "_part"]).withColumn(name, total).drop("_part", "_before", "_within")
