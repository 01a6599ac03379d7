"""Row-level column expressions that have no built-in Spark SQL equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the body or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def append_block_sums(totals: Column, block: Column) -> Column:
        initial = F.array(F.zeroifnull(F.try_element_at(totals, F.lit(-1))))
        sums = F.aggregate(
            block,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(totals, F.slice(sums, 2, F.size(block)))

    def accumulate_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(1), F.size(values), block_size),
            lambda start: F.slice(values, start, block_size),
        )
        return F.aggregate(blocks, F.array().cast("array<bigint>"), append_block_sums)

    return let(numbers, accumulate_blocks)


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
