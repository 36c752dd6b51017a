"""Find all string pairs within a Levenshtein distance of two, without a cross join.

Each string on one side is split into eight segments. Two edits affect at most two of them, so a
matching string contains the other six unchanged, though possibly shifted. Both sides are joined on
these six-segment combinations, called *signatures*. A signature covers three quarters of a string, which
separates names that only share a prefix or suffix, and the number of signatures is independent of length.

Strings like "cliente0001" and "cliente0002" can still skew one signature's bucket. They differ only in the
two segments it excludes, which are again at most two edits apart, so an oversized bucket is split by
applying the same step to that remainder. No matches are lost.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.operators.joins import union_all
from company_sync.sources.scratch import Scratch

MAX_DISTANCE = 2
NUM_SEGMENTS = 8
# Above this many targets per signature, splitting the bucket is cheaper than comparing a probe with them all.
MAX_BUCKET_SIZE = 500

# Possible length changes of the two edited segments, in characters.
LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_DISTANCE, MAX_DISTANCE + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_DISTANCE
]
ZERO_LENGTH_DELTAS = [(0, 0)]


def find_fuzzy_matches(
    probes: DataFrame,
    targets: DataFrame,
    scratch: Scratch,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all distinct ``probe`` and ``target`` pairs within `MAX_DISTANCE`, with their edit ``distance``.

    A probe needs thirteen times as many signatures as a target, so `probes` should be the smaller side.
    """
    probes, targets = (
        strings.select(column)
        .distinct()
        .selectExpr(column, f"{column} AS rest", "0L AS signature")
        for strings, column in ((probes, "probe"), (targets, "target"))
    )
    candidates, has_oversized = [], True
    while has_oversized:
        probes, targets = _explode_signatures(
            probes, LENGTH_DELTAS
        ), _explode_signatures(targets, ZERO_LENGTH_DELTAS)
        # Remainders of at most MAX_DISTANCE characters can't be split, and don't need to be: nearly all their pairs match.
        bucket_sizes = (
            targets.filter(F.length("rest") > MAX_DISTANCE).groupBy("signature").count()
        )
        oversized_buckets, has_oversized = scratch.keep_measured(
            bucket_sizes.filter(F.col("count") > max_bucket_size),
            "crowds",
            F.count("*"),
        )
        # Force a sort-merge join: Spark estimates the exploded rows at their input size and could broadcast them.
        small_bucket_targets = targets.join(
            oversized_buckets, "signature", "left_anti"
        ).hint("merge")
        candidates.append(
            probes.join(small_bucket_targets, "signature").select("probe", "target")
        )
        if has_oversized:
            probes, targets = (
                scratch.keep(
                    side.join(oversized_buckets, "signature", "left_semi").distinct(),
                    "crowded",
                )
                for side in (probes, targets)
            )
    distance = F.levenshtein("probe", "target", MAX_DISTANCE)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _explode_signatures(
    strings: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Explode each row into one row per pair of ``rest`` segments and pair of length deltas.

    The two segments become the new ``rest``, and the surrounding text is hashed into the ``signature``.
    """
    edit_structs = ", ".join(
        f"struct({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for (first, second), (first_delta, second_delta) in product(
            combinations(range(NUM_SEGMENTS), 2), length_deltas
        )
    )
    first, second, first_delta, total_delta = map(
        F.col, ("first", "second", "first_growth", "growth")
    )
    unedited_length = F.length("rest") - total_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * unedited_length / NUM_SEGMENTS)

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    first_start = segment_start(first)
    first_end = segment_start(first + 1) + first_delta
    second_start = segment_start(second) + first_delta
    second_end = segment_start(second + 1) + total_delta
    unedited_parts = (
        slice_rest(F.lit(0), first_start),
        slice_rest(first_end, second_start),
        slice_rest(second_end, F.length("rest")),
    )
    signature_columns = {
        "signature": F.xxhash64(
            "signature", unedited_length, first, second, *unedited_parts
        ),
        "rest": F.concat(
            slice_rest(first_start, first_end), slice_rest(second_start, second_end)
        ),
    }
    # Repartition before the fan-out so that even a small input is spread across all tasks.
    n_partitions = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        strings.repartition(n_partitions, *strings.columns)
        .selectExpr(
            "*",
            f"inline(array({edit_structs})) AS (first, second, first_growth, growth)",
        )
        .withColumns(signature_columns)
        .select(*strings.columns)
    )
