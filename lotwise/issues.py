"""The common shape of problem reports: one row per (source, ref, code)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISSUE_COLUMNS = ("source", "ref", "code", "severity", "account_id", "instrument_id")
# Written issues also have `detail`: what exactly was wrong, where the code leaves that open.


def issue_rows(
    df: DataFrame,
    source: str,
    ref: Column | str,
    code: Column | str,
    severity: Column | str,
    account_id: Column | str | None = "account_id",
    instrument_id: Column | str | None = None,
    detail: Column | None = None,
) -> DataFrame:
    """Project `df` to issue rows."""

    def col(value):
        if value is None:
            return F.lit(None).cast("string")
        return F.col(value) if isinstance(value, str) else value

    code_col = F.lit(code) if isinstance(code, str) else code
    return df.select(
        F.lit(source).alias("source"),
        col(ref).cast("bigint").alias("ref"),
        code_col.alias("code"),
        (F.lit(severity) if isinstance(severity, str) else severity).alias("severity"),
        col(account_id).cast("string").alias("account_id"),
        col(instrument_id).cast("string").alias("instrument_id"),
        col(detail).cast("string").alias("detail"),
    )


def union_issues(parts: list[DataFrame]) -> DataFrame:
    """Bag union of issue frames; one row per (source, ref, code)."""
    merged = reduce(lambda a, b: a.unionByName(b), parts)
    return merged.dropDuplicates(["source", "ref", "code"])
