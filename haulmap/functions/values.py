"""Column expressions for cleaning scalar values."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    transform,
    trim,
    unix_micros,
    when,
)

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000
# Relative tolerance for comparing two floating-point sums of the same terms.
ROUNDING_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def array_literal(numbers: Iterable[float], element_type: str) -> str:
    """Build SQL for a large numeric array that is constant-folded, avoiding one plan node per element."""
    return (
        f"cast(split('{','.join(map(repr, numbers))}', ',') AS array<{element_type}>)"
    )


def count_up_to(sorted_values: Sequence[int], limit: Column) -> Column:
    """Count the integers in ``sorted_values`` that are at most ``limit``, by binary search; 0 for a null limit."""
    if not sorted_values:
        return lit(0)
    values_array = expr(array_literal(sorted_values, "bigint"))
    strides = [2**k for k in range(len(sorted_values).bit_length())][::-1]

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(values_array, count + stride - 1) <= limit, count + stride
        ).otherwise(count)

    return aggregate(lit(strides), lit(0), search_step)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def open_cost(cost: Column | str) -> Column:
    """Return the cost of an open road, or null for a closed road (one with a negative or non-finite cost)."""
    cost = as_column(cost).cast("double")
    return when((cost >= 0) & (cost < math.inf), F.abs(cost))


def snap_to_limits(value: Column | str, *limits: Column | str) -> Column:
    """Clamp ``value`` to a limit that it exceeds only by rounding error. Larger violations are left unchanged."""
    value = as_column(value)
    return least(
        value,
        *(
            when(value <= limit * (1 + ROUNDING_TOLERANCE), limit)
            for limit in map(as_column, limits)
        ),
    )


def harvest_or_zero(harvest: Column | str = "harvest_kg") -> Column:
    """Return the harvest, replacing nulls and negative sentinel values with zero."""
    return greatest(as_column(harvest), lit(0)).cast("bigint")


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase manually entered text for comparison. Accents are preserved."""
    return lower(trim(text))
