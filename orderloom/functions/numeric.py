"""Missing-value handling, monetary sums and order-independent aggregates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import MONEY, Schema

_FRACTION_BITS = 55
_PART_BITS = 21


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def are_present(schema: Schema, *col_names: str) -> Column:
    """Check that none of the given columns is null or, for floating-point columns, NaN."""
    float_cols = [name for name in col_names if schema[name] in ("double", "float")]
    predicates = [f"`{name}` IS NOT NULL" for name in col_names] + [
        f"NOT ISNAN(`{c}`)" for c in float_cols
    ]
    return F.expr(" AND ".join(predicates))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def coordinate_mean(col_name: str, weight: str = "1") -> Column:
    """Return a group's mean coordinate in degrees, bit-identical regardless of partitioning.

    Floating-point sums are order-dependent, so a centroid could shift into another weather cell
    between runs or after an executor is lost. To avoid this, each value, which must lie within
    256 of zero, is converted to a fixed-point integer and summed exactly in three parts. This
    supports four trillion rows per group without overflow, counting each row ``weight`` times.
    """
    fixed_point = f"BIGINT(`{col_name}` * POWER(2, {_FRACTION_BITS}))"
    mask = 2**_PART_BITS - 1
    high_sum = f"SUM(SHIFTRIGHT({fixed_point}, {2 * _PART_BITS}) * {weight})"
    middle_sum = f"SUM((SHIFTRIGHT({fixed_point}, {_PART_BITS}) & {mask}) * {weight})"
    low_sum = f"SUM(({fixed_point} & {mask}) * {weight})"
    total = f"({high_sum} * POWER(2, {_PART_BITS}) + {middle_sum}) * POWER(2, {_PART_BITS}) + {low_sum}"
    total_weight = f"SUM(IF(`{col_name}` IS NULL, 0, {weight}))"
    return F.expr(f"TRY_DIVIDE(({total}) / POWER(2, {_FRACTION_BITS}), {total_weight})")
