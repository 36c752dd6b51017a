"""Array column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`, including inside nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in chunks.
    """

    def scan(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(_last_element(acc) + x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        return let(
            scan(F.lit(0).cast("long"), F.transform(chunks, total)),
            lambda offsets: F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: F.slice(scan(offsets[i], chunk), 2, CHUNK_SIZE),
                )
            ),
        )

    return let(let(numbers, split_into_chunks), scan_chunks)


def _last_element(items: Column) -> Column:
    return F.element_at(items, -1)
