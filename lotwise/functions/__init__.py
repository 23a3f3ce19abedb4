"""Column-level helpers shared by the jobs: parsing, day arithmetic, null-safe sums."""

from lotwise.functions.columns import (
    csv_fields,
    exact_sum,
    parse_decimal,
    parse_timestamp,
    whole_days,
)
from lotwise.functions.dims import dimension

__all__ = [
    "csv_fields",
    "dimension",
    "exact_sum",
    "parse_decimal",
    "parse_timestamp",
    "whole_days",
]
