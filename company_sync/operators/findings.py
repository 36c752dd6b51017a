"""Report why documents fail validation.

*Line errors* identify a document's unknown articles and warehouses. *Party errors* identify problems with
a customer and address code, computed once for all documents that share them. These are enough to count
errors; only user-facing reports expand them to every name and same-name customer per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from company_sync.concurrency import run_concurrently
from company_sync.functions.quantities import coalesce_zero
from company_sync.functions.text import coalesce_empty
from company_sync.keys import ADDRESS_KEY, DOCUMENT_KEY, PARTY_KEY
from company_sync.operators.joins import (
    lacking,
    lookup,
    repartition_for_fanout,
    get_shuffle_partitions,
    hint_shuffle_if_large,
    union_all,
)
from company_sync.operators.parties import get_cohort_members, get_destination_addresses
from company_sync.operators.validation import find_invalid_lines
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch

# A document's errors are reported in this order.
ERROR_CODES = ("article", "warehouse", "customer", "customer_not_in_source", "address")

COHORT_ADDRESS_KEY = ["cohort", "cod_direccion_entrega"]


def error_rank() -> Column:
    """Return the 1-based position of a row's ``error_code`` in `ERROR_CODES`."""
    return F.array_position(F.lit(list(ERROR_CODES)), F.col("error_code"))


def validate_lines(lines: DataFrame, destination: Company) -> DataFrame:
    """Return one row per document and unknown article or warehouse, with ``error_code`` and the code as ``item``."""
    stack_expr = "stack(2, 'article', cod_articu, known_article, 'warehouse', cod_deposi, known_warehouse)"
    checks = find_invalid_lines(lines, destination).selectExpr(
        *DOCUMENT_KEY, f"{stack_expr} AS (error_code, item, known)"
    )
    return checks.filter("NOT known").drop("known").distinct()


def validate_parties(
    document_deliveries: DataFrame, matches: DataFrame, destination: Company
) -> DataFrame:
    """Return the validation errors for each ``party``, a source customer and address code pair.

    ``item`` is the missing name, or the customer code if it doesn't exist in the source. An address
    error identifies a ``cohort`` instead, and ``n_lacking`` counts its customers without the address.
    """
    addresses = get_destination_addresses(destination).select(*ADDRESS_KEY).distinct()
    coverage = (
        lookup(addresses, get_cohort_members(destination), ["cod_client"])
        .groupBy(*COHORT_ADDRESS_KEY)
        .agg(F.count("*").alias("n_covered"))
    )
    error_code = (
        F.when(F.isnull("in_source"), "customer_not_in_source")
        .when(F.isnull("cohort"), "customer")
        .when(F.col("n_lacking") > 0, "address")
    )
    item = F.when(F.isnull("in_source"), F.col("cod_pro_cl")).otherwise(
        F.col("razon_soci")
    )
    parties = document_deliveries.select(*PARTY_KEY).distinct()
    matched = parties.join(
        hint_shuffle_if_large(matches.withColumn("in_source", F.lit(True))),
        "cod_pro_cl",
        "left",
    )
    return (
        lookup(matched, coverage, COHORT_ADDRESS_KEY, "left")
        .withColumn("n_lacking", F.col("n_customers") - coalesce_zero("n_covered"))
        .select(
            _party_key(),
            error_code.alias("error_code"),
            item.alias("item"),
            *COHORT_ADDRESS_KEY,
            "n_lacking",
        )
        .filter("error_code IS NOT NULL")
    )


@dataclass(frozen=True)
class PartyValidationErrors:
    """The output of `validate_parties`, joined back to each party's documents in `delivered`."""

    findings: DataFrame
    delivered: DataFrame
    destination: Company
    scratch: Scratch

    def failed_checks(self) -> DataFrame:
        """Return the document key and ``error_code`` of each failed check. May contain duplicates."""
        return lookup(
            self._parties(),
            self.findings.select("party", "error_code").distinct(),
            ["party"],
        ).drop("party")

    def missing_customers(self) -> DataFrame:
        """Return each document's unmapped customer names or codes as ``error_code`` and ``item``."""
        customer_errors = self.findings.filter("error_code != 'address'").select(
            "party", "error_code", "item"
        )
        return (
            self._parties()
            .join(hint_shuffle_if_large(customer_errors), "party")
            .drop("party")
            .distinct()
        )

    def address_gaps(self) -> DataFrame:
        """Return ``n_lacking`` per document, cohort and address code, excluding documents with a missing name."""
        eligible_parties = lacking(
            self._parties(),
            self.failed_checks().filter("error_code = 'customer'"),
            DOCUMENT_KEY,
        )
        return (
            eligible_parties.join(hint_shuffle_if_large(self._gaps()), "party")
            .drop("party")
            .distinct()
        )

    def lacking_members(self) -> DataFrame:
        """Return each ``cod_client`` missing the address, per cohort and address code with an error."""
        gap_keys = self._gaps().select(*COHORT_ADDRESS_KEY).distinct()
        members = lookup(get_cohort_members(self.destination), gap_keys, ["cohort"])
        return lacking(
            members, get_destination_addresses(self.destination), ADDRESS_KEY
        )

    def missing_addresses(self) -> DataFrame:
        """Per document, each matched ``cod_client`` with a ``cod_direccion_entrega`` that it lacks.

        Both sides are written first: Spark plans and describes a whole query anew after each of its shuffles.
        """
        gaps, members = run_concurrently(
            self.scratch.spark,
            lambda: self.scratch.keep(
                self.address_gaps().drop("n_lacking"), "address_gaps"
            ),
            lambda: self.scratch.keep(self.lacking_members(), "lacking_members"),
        )
        return _salted_join(gaps, members, COHORT_ADDRESS_KEY).select(
            *DOCUMENT_KEY, *ADDRESS_KEY
        )

    def _parties(self) -> DataFrame:
        return self.delivered.select(*DOCUMENT_KEY, _party_key())

    def _gaps(self) -> DataFrame:
        return self.findings.filter("error_code = 'address'").select(
            "party", *COHORT_ADDRESS_KEY, "n_lacking"
        )


@dataclass(frozen=True)
class ValidationResults:
    """Line and party validation results, available at several levels of detail."""

    of_lines: DataFrame
    of_parties: PartyValidationErrors

    def failed_checks(self) -> DataFrame:
        """Return the document key and ``error_code`` of each failed check. May contain duplicates."""
        return self.of_lines.drop("item").unionByName(self.of_parties.failed_checks())

    def missing_items(self) -> DataFrame:
        """Return each document's missing references, except addresses, as ``error_code`` and ``item``.

        Null items become empty strings, which may duplicate items that were already empty.
        """
        return self.of_lines.unionByName(
            self.of_parties.missing_customers()
        ).withColumn("item", coalesce_empty("item"))

    def errors(self) -> DataFrame:
        """Return each document's numbered errors: one per missing address and one per other failed check."""
        item_errors = (
            self.missing_items()
            .groupBy(*DOCUMENT_KEY, "error_code")
            .agg(
                F.array_join(F.sort_array(F.collect_set("item")), ", ").alias("detail")
            )
        )
        address_errors = self.of_parties.missing_addresses().selectExpr(
            *DOCUMENT_KEY,
            "'address' AS error_code",
            "cod_direccion_entrega AS detail",
            "cod_client",
        )
        window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            error_rank(), "cod_client", "detail"
        )
        return union_all([item_errors, address_errors]).select(
            *DOCUMENT_KEY,
            F.row_number().over(window).alias("error_no"),
            "error_code",
            "detail",
            "cod_client",
        )

    def error_counts(self) -> DataFrame:
        """Return partial ``n_errors`` counts that sum to each document's row count in `errors`, without computing it."""
        checks = (
            self.failed_checks()
            .filter("error_code != 'address'")
            .distinct()
            .withColumn("n_lacking", F.lit(1))
        )
        return union_all([checks, self.of_parties.address_gaps()]).selectExpr(
            *DOCUMENT_KEY, "n_lacking AS n_errors"
        )


def _salted_join(
    documents: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Join two sides that may be skewed on the same key, salting it to spread its output across all tasks.

    Documents are hashed into one salt bucket per shuffle partition. Each member is replicated to its key's buckets.
    """
    documents = documents.withColumn(
        "share",
        F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(get_shuffle_partitions(documents))),
    )
    salts = documents.groupBy(*keys).agg(F.collect_set("share").alias("share"))
    members = repartition_for_fanout(
        lookup(members, salts, keys), "cod_client"
    ).withColumn("share", F.explode("share"))
    members = hint_shuffle_if_large(
        repartition_for_fanout(members, *keys, "share"), "merge"
    )
    return repartition_for_fanout(documents, *keys, "share").join(
        members, [*keys, "share"]
    )


def _party_key() -> Column:
    """Combine the customer and address codes into a struct join key that matches even if the customer is null."""
    return F.struct(*PARTY_KEY).alias("party")
