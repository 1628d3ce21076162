"""Reusable column expressions for conditions and report measures."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first matching case, or null if none matches."""
    return F.coalesce(*(F.when(condition, name) for name, condition in cases.items()))


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching cases, or an empty string if none matches."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in cases.items())
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null for a non-positive denominator, where a share is undefined."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally over rows matching ``condition``. An empty sum is 0 rather than null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def checksum(*columns: str) -> Column:
    """Compute an order-independent checksum of distinct rows, or 0 for no rows. Partial checksums combine by XOR."""
    return F.coalesce(F.bit_xor(F.xxhash64(*columns)), F.lit(0))


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the exact median of an array of doubles, averaging the middle two elements for an even length."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(count, 1)) / 2
    )
