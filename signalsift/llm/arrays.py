"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    length,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _powers_of_two(array: Column) -> Column:
    """Return the powers of two up to the array length, in descending order."""
    exponents = sequence(length(F.bin(size(array))) - 1, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def prefix_scan(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. ``combine`` must be associative."""

    def scan_step(values: Column, stride: Column) -> Column:
        return transform(
            values,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(values, i - stride), x)
            ),
        )

    return let(
        array,
        lambda values: aggregate(reverse(_powers_of_two(values)), values, scan_step),
    )


def partition_point(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate`` using binary search. They must precede all other elements.

    ``array`` should be a column, a literal or a value bound by ``let``. ``predicate`` must not be true for null.
    """

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            predicate(get(array, count + stride - 1)), count + stride
        ).otherwise(count)

    return aggregate(_powers_of_two(array), lit(0), search_step)


def array_sum(array: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)
