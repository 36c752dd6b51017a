"""Queries that detect pending documents and validate them against the destination's master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.keys import DOCUMENT_KEY
from company_sync.operators import detection, parties
from company_sync.operators.findings import validate_lines
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import masters
from company_sync.settings import SyncSettings


def pending_documents(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the source delivery notes missing from the destination, flagging those already reported."""
    sandbox = Sandbox(spark, folder, settings)
    return detection.flag_reported(
        sandbox.plan.pending, sandbox.destination["error_ledger"]
    )


def missing_articles(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the articles on each pending note that are missing from the destination."""
    plan = Sandbox(spark, folder, settings).plan
    findings = validate_lines(plan.lines, plan.destination)
    return findings.filter("error_code = 'article'").selectExpr(
        *DOCUMENT_KEY, "item AS cod_articu"
    )


def missing_warehouses(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the warehouses on each pending note that are missing from the destination."""
    plan = Sandbox(spark, folder, settings).plan
    findings = validate_lines(plan.lines, plan.destination)
    return findings.filter("error_code = 'warehouse'").selectExpr(
        *DOCUMENT_KEY, "item AS cod_deposi"
    )


def missing_customers(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the business names of each pending note's customer that match no destination customer."""
    findings = Sandbox(
        spark, folder, settings
    ).plan.findings.of_parties.missing_customers()
    return findings.filter("error_code = 'customer'").selectExpr(
        *DOCUMENT_KEY, "item AS razon_soci"
    )


def missing_addresses(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the delivery addresses missing from the destination for each pending note's matched customers."""
    return Sandbox(spark, folder, settings).plan.findings.of_parties.missing_addresses()


def resolved_customers(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return each pending note's destination customer code and the number of customers with the same name."""
    return Sandbox(spark, folder, settings).plan.customer_candidates()


def resolved_addresses(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return each pending note's destination delivery address id and the number of candidates."""
    return Sandbox(spark, folder, settings).plan.address_candidates()


def document_errors(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the numbered validation errors of each pending note."""
    return Sandbox(spark, folder, settings).plan.findings.errors()


def document_verdict(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Classify each pending note as importable, newly rejected or already reported."""
    return Sandbox(spark, folder, settings).plan.verdict_report()


def customer_crosswalk(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Map all source customers to destination customers, exposing missing matches before they block a note."""
    sandbox = Sandbox(spark, folder, settings)
    return parties.build_customer_crosswalk(
        parties.customer_matches(sandbox.source, sandbox.destination)
    )


def address_crosswalk(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Map each source delivery address to the destination and report whether a note to it would pass validation."""
    sandbox = Sandbox(spark, folder, settings)
    return masters.build_address_crosswalk(sandbox.source, sandbox.destination)


def article_code_suggestions(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the unknown articles on pending notes that match a destination article after code normalization."""
    plan = Sandbox(spark, folder, settings).plan
    return masters.suggest_article_codes(plan.lines, plan.destination)
