"""Resample the sources of a corpus to target mixture weights, with a cap on epochs per source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.llm.frames import text_or_empty
from company_sync.operators.sequences import add_row_number, running_total
from company_sync.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Word budget, epoch cap and the seed used to sample partial epochs."""

    #: Target word count of the mix, as a multiple of the corpus word count.
    budget: float = 1.5
    #: Maximum contribution of a source, as a multiple of its own word count.
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def water_fill(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates `budget` in proportion to ``weight``, up to each source's ``cap``.

    Each water-filling iteration caps the sources that reach their limit at the current level and redistributes
    the remaining budget among the others. The level never decreases, so the loop ends once no new source is
    capped. If the caps sum to less than the budget, every source with a positive weight gets its cap.
    """
    weight, cap = F.col("weight"), F.col("cap")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        totals_df = sources.filter(weight > 0).agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = totals_df.first()
        if n_capped <= prev_n_capped or uncapped_weight is None:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    scratch: Scratch,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix from ``doc_id``, ``source`` and ``text``.

    `weights` is either a DataFrame of ``source`` and ``weight`` or a sequence. In a DataFrame, weights of
    duplicate sources are summed, and a missing, null or negative weight counts as zero. A sequence is cycled
    over the sources in code point order, nulls last. Each source contributes as many full epochs as fit in
    its target. The remainder is filled in seeded hash order up to the document closest to the target, so a
    source misses its target by at most half a document. The selection is independent of partitioning.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``copies``, ``taken``
    (words selected), ``n_rows`` and ``draw`` (the sampling hash). Duplicate rows are grouped into one row that
    represents ``n_rows`` input rows, each included ``copies`` times. Null is a valid source and id. Null and
    empty texts have size zero, and a source with no words contributes nothing. Other columns are ignored, and
    empty input gives empty output.
    """
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = documents.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_hash(settings).alias("draw"),
    )
    unique_docs_df = doc_sizes_df.groupBy(*doc_sizes_df.columns).agg(
        F.count("*").alias("n_rows")
    )
    unique_docs_df = unique_docs_df.withColumn("words", F.col("size") * F.col("n_rows"))
    unique_docs_df, total_words = scratch.keep_measured(
        unique_docs_df, "sizes", F.sum("words")
    )

    source_sizes_df = unique_docs_df.groupBy(F.col("source").alias("name")).agg(
        F.sum("words").alias("source_size")
    )
    sources_df = add_row_number(
        source_sizes_df.withColumn("unnamed", F.isnull("name")),
        scratch,
        ["unnamed", "name"],
    )
    sources_df = _attach_weights(sources_df, weights).withColumn(
        "cap", F.col("source_size") * float(settings.max_epochs)
    )
    targets_df = water_fill(
        scratch.keep(sources_df, "sources"), settings.budget * (total_words or 0)
    )

    joined_df = unique_docs_df.join(
        targets_df, F.col("source").eqNullSafe(F.col("name"))
    )
    cumulative_df = running_total(
        joined_df, scratch, ["position"], ["draw", "doc_id", "size"], "words"
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (
        F.col("running_total").cast("long") - F.col("words") / 2 < remainder
    ).cast("long")
    return cumulative_df.withColumns(
        {"copies": copies, "taken": copies * F.col("words")}
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
        "n_rows",
        "draw",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    scratch: Scratch,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Replicate each row the number of times given by `plan_mix`, preserving its id and all other columns.

    In seeded hash order, a source's documents up to a cutoff get one more copy than the rest. The join therefore
    needs one row per source, not per document, and avoids shuffling the texts if Spark can broadcast the cutoffs.
    """
    sort_key = F.struct("draw", "doc_id").alias("place")
    plan_by_source = plan_mix(documents, weights, scratch, settings).groupBy(
        F.col("source").alias("name")
    )
    cutoffs_df = scratch.keep(
        plan_by_source.agg(F.max(F.struct("copies", sort_key)).alias("last")), "cuts"
    )
    rows_df = documents.select(
        F.struct("*").alias("row"),
        "source",
        "doc_id",
        _sampling_hash(settings).alias("draw"),
    )
    rows_df = rows_df.select("row", "source", sort_key).join(
        cutoffs_df, F.col("source").eqNullSafe(F.col("name"))
    )
    copies = F.col("last.copies").cast("int") - (
        F.col("place") > F.col("last.place")
    ).cast("int")
    return rows_df.select("row", F.explode(F.array_repeat(F.lit(True), copies))).select(
        "row.*"
    )


def _sampling_hash(settings: MixSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id", "source", text_or_empty("text"))


def _attach_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights_df = weights.groupBy(F.col("source").alias("weighed")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = sources.join(
            source_weights_df, F.col("name").eqNullSafe(F.col("weighed")), "left"
        ).drop("weighed")
    else:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        sources = sources.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )
    return sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
