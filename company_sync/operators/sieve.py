"""Use a Bloom filter to drop most non-matching rows at scan time, before a shuffle join.

Spark injects its own runtime Bloom filter only if the selection is small and the scan is very large.
This one is stored as a table of bitmasks: each key sets a few bits in one word of one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One byte per key gives a false positive rate of about 4%.
KEYS_PER_WORD = 8
WORDS_PER_ROW = 16
# Caps the filter at 4 MB. The false positive rate rises beyond four million keys.
MAX_FILTER_ROWS = 2**15


def bloom_prefilter(
    history: DataFrame, selection: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `history`, without shuffling it, to the keys in the materialized `selection` plus some false positives."""
    # Equal values of different types have different hashes.
    if any(
        history.schema[key].dataType != selection.schema[key].dataType for key in keys
    ):
        return history
    n_filter_rows = min(
        1 + selection.count() // (KEYS_PER_WORD * WORDS_PER_ROW), MAX_FILTER_ROWS
    )
    key_hash = F.xxhash64(*keys)
    row_index = F.pmod(F.shiftright(key_hash, 32), F.lit(n_filter_rows))
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(WORDS_PER_ROW)).cast("int")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    key_masks = selection.select(
        row_index.alias("sieve_row"), word_index.alias("word"), mask.alias("mask")
    )
    word_exprs = ", ".join(
        f"bit_or(if(word = {index}, mask, 0))" for index in range(WORDS_PER_ROW)
    )
    bloom_filter = key_masks.groupBy("sieve_row").agg(
        F.expr(f"array({word_exprs})").alias("sieve_words")
    )
    might_contain = F.get("sieve_words", word_index).bitwiseAND(mask) == mask
    return history.join(
        F.broadcast(bloom_filter),
        (row_index == F.col("sieve_row")) & might_contain,
        "left_semi",
    )
