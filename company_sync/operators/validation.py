"""Validate pending documents against the destination's master data.

A document is rejected if any of its lines has an unknown article or warehouse, or if its *party* (a customer
and address code) can't be mapped to the destination. The `findings` module reports the reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.keys import ADDRESS_KEY, DOCUMENT_KEY, DOCUMENT_NUMBER
from company_sync.operators.joins import (
    flag_key_exists,
    lookup,
    hint_shuffle_if_large,
    union_all,
)
from company_sync.operators.parties import get_destination_addresses
from company_sync.sources.company import Company

VERDICTS = ("valid", "rejected_new", "rejected_known")
NAME_ADDRESS_KEY = ["razon_soci", "cod_direccion_entrega"]


def flag_known_masters(movements: DataFrame, destination: Company) -> DataFrame:
    """Add the ``known_article`` and ``known_warehouse`` flags. Null codes are treated as unknown."""
    warehouses = destination["warehouse"].withColumnRenamed("cod_sucurs", "cod_deposi")
    flagged = flag_key_exists(
        movements, warehouses, ["cod_deposi"], "known_warehouse", few=True
    )
    return flag_key_exists(
        flagged, destination["article"], ["cod_articu"], "known_article"
    )


def find_invalid_lines(lines: DataFrame, destination: Company) -> DataFrame:
    """Return the lines with an unknown article or warehouse, with flags showing which check failed."""
    return flag_known_masters(lines, destination).filter(
        "NOT (known_article AND known_warehouse)"
    )


def get_common_addresses_by_name(destination: Company) -> DataFrame:
    """Return, per customer name, the address codes shared by all destination customers with that name.

    A customer row with a null code has no addresses, so its name is excluded from the result.
    """
    customers = destination["customer"].distinct()
    addresses = get_destination_addresses(destination).select(*ADDRESS_KEY).distinct()
    address_counts = (
        lookup(addresses, customers, ["cod_client"]).groupBy(*NAME_ADDRESS_KEY).count()
    )
    return lookup(
        address_counts,
        customers.groupBy("razon_soci").count(),
        ["razon_soci", "count"],
        "left_semi",
    ).drop("count")


def find_invalid_deliveries(
    deliveries: DataFrame, source: Company, common_addresses: DataFrame
) -> DataFrame:
    """Return deliveries with no customer name, or with a name and address code not in `common_addresses`.

    `common_addresses` comes from `get_common_addresses_by_name`. Only each delivery's own names and code
    are looked up, which avoids a join fan-out between same-name customers and their addresses.
    """
    customer_names = (
        source["customer"].withColumnRenamed("cod_client", "cod_pro_cl").distinct()
    )
    named_deliveries = lookup(deliveries, customer_names, ["cod_pro_cl"], "left")
    return named_deliveries.join(
        hint_shuffle_if_large(common_addresses), NAME_ADDRESS_KEY, "left_anti"
    ).drop("razon_soci")


def verdicts(
    documents: DataFrame, failures: Sequence[DataFrame], ledger: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to the pending `documents`, rejecting those whose key appears in any of `failures`."""
    failed_keys = [
        rows.select(*DOCUMENT_KEY, F.lit(True).alias("refused")) for rows in failures
    ]
    failure_counts = (
        union_all([documents, *failed_keys])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("order_book").alias("order_book"),
            F.count("refused").alias("n_refused"),
        )
    )
    return with_verdict(failure_counts, F.col("n_refused") > 0, ledger).drop(
        "n_refused"
    )


def with_verdict(documents: DataFrame, failed: Column, ledger: DataFrame) -> DataFrame:
    """Add ``verdict``, one of `VERDICTS`, based on the boolean column `failed`.

    The ledger never blocks a document; it only distinguishes known rejections from new ones.
    """
    verdict = (
        F.when(~failed, "valid")
        .when(F.col("reported"), "rejected_known")
        .otherwise("rejected_new")
    )
    return (
        flag_key_exists(documents, ledger, DOCUMENT_NUMBER, "reported")
        .withColumn("verdict", verdict)
        .drop("reported")
    )
