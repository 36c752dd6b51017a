"""Build small DataFrames from literal values such as parameters or counters."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a single-partition DataFrame from `rows`, filling omitted columns with null.

    Unlike ``createDataFrame``, this needs no Python workers on the executors.
    """
    rows = list(rows)
    rows_json = json.dumps(rows, default=lambda value: value.isoformat())
    parsed_rows = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    df = spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
    # limit(0) marks the relation as empty, so the optimiser can prune it from joins and unions.
    return df if rows else df.limit(0)
