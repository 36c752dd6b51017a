"""Split the raw extracts into one table per dataset, partitioned by company.

Jobs can read the extracts directly, but every read then scans the other company's rows and trims
every string. After a load, jobs read only their own partition, and filters on any column can be
pushed down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from company_sync.concurrency import parallel_map
from company_sync.functions.text import coalesce_empty, rtrim_column_exprs
from company_sync.operators.joins import union_all
from company_sync.sources.company import Company
from company_sync.sources.extracts import (
    TABLE_DATASETS,
    Extracts,
    has_multiple_datasets,
    get_table_schema,
)
from company_sync.sources.schemas import ERP_SCHEMAS, STRING

# Rows with an undeclared `kind` are quarantined in these datasets, with all columns of their extract table.
UNDECLARED_DATASETS = {
    f"{table}_undeclared": table
    for table in TABLE_DATASETS
    if has_multiple_datasets(table)
}


class LoadedCompanies:
    """Reader for the tables that `load_extracts` writes to ``<root>/<dataset>/empresa=<code>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def company(self, code: str) -> Company:
        """Return the datasets for the given company code."""
        return Company(
            f"{self.root}#{code}",
            lambda dataset: self._table(dataset)
            .filter(F.col("empresa") == code)
            .drop("empresa"),
        )

    def row_counts(self) -> DataFrame:
        """Count the stored rows per ``empresa`` and ``dataset``, as ``n_rows``."""
        dataset_cols = {name: F.lit(name) for name in ERP_SCHEMAS} | {
            name: F.col("kind") for name in UNDECLARED_DATASETS
        }
        tagged_dfs = [
            self._table(name).select(
                coalesce_empty("empresa").alias("empresa"), dataset_col.alias("dataset")
            )
            for name, dataset_col in dataset_cols.items()
        ]
        return (
            union_all(tagged_dfs)
            .groupBy("empresa", "dataset")
            .agg(F.count("*").alias("n_rows"))
        )

    def _table(self, name: str) -> DataFrame:
        if name in UNDECLARED_DATASETS:
            schema = get_table_schema(UNDECLARED_DATASETS[name])
        else:
            schema = StructType([*ERP_SCHEMAS[name], StructField("empresa", STRING)])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")


def load_extracts(extracts: Extracts, root: str) -> LoadedCompanies:
    """Validate the extracts against their declared schemas and write them under `root`, which must be new."""
    extracts.check()
    loaded = LoadedCompanies(extracts.spark, root)
    datasets = extracts.all_companies()

    def write_dataset(name: str) -> None:
        if table := UNDECLARED_DATASETS.get(name):
            df = extracts.table(table).filter(
                ~F.col("kind").isin(*TABLE_DATASETS[table])
            )
            df = df.selectExpr(*rtrim_column_exprs(df.schema)).filter(
                ~F.col("kind").isin(*TABLE_DATASETS[table])
            )
        else:
            df = datasets[name]
        df.write.partitionBy("empresa").parquet(f"{loaded.root}/{name}")

    parallel_map(extracts.spark, write_dataset, [*ERP_SCHEMAS, *UNDECLARED_DATASETS])
    return loaded


def count_padded_rows(extracts: Extracts) -> DataFrame:
    """Count raw rows with a trailing space in any string column per ``empresa`` and ``dataset``, as ``n_trimmed``."""

    def flag_padded_rows(table: str) -> DataFrame:
        string_columns = [
            field.name for field in get_table_schema(table) if field.dataType == STRING
        ]
        return extracts.table(table).select(
            F.rtrim("empresa").alias("empresa"),
            (F.rtrim("kind") if has_multiple_datasets(table) else F.lit(table)).alias(
                "dataset"
            ),
            F.expr(
                " OR ".join(f"endswith({name}, ' ')" for name in string_columns)
            ).alias("padded"),
        )

    flagged_df = union_all([flag_padded_rows(table) for table in TABLE_DATASETS])
    return flagged_df.groupBy("empresa", "dataset").agg(
        F.count_if("padded").alias("n_trimmed")
    )
