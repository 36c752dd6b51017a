"""Reports that help clerks align the two companies' master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.text import normalize_name, coalesce_empty
from company_sync.keys import ADDRESS_KEY, PARTY_KEY
from company_sync.operators import parties
from company_sync.operators.findings import validate_lines
from company_sync.operators.joins import flag_key_exists, lookup
from company_sync.operators.validation import (
    get_common_addresses_by_name,
    find_invalid_deliveries,
)
from company_sync.sources.company import Company


def build_address_crosswalk(source: Company, destination: Company) -> DataFrame:
    """Map each source address to its destination customer and address id, with a ``status``.

    The status is 'deliverable', or the error code that a note for this address and its customer would get.
    It is 'no_owner' if the address has no customer; the outcome then depends on the note's customer.
    """
    customers = parties.build_customer_crosswalk(
        parties.customer_matches(source, destination)
    ).selectExpr(
        "b_cod_client AS cod_pro_cl",
        "a_cod_client AS cod_client",
        "status = 'missing' AS unmatched",
    )
    source_addresses = source["address"].select(
        "id_direccion_entrega", "cod_cliente", coalesce_empty("cod_direccion_entrega")
    )
    source_addresses = source_addresses.toDF(
        "b_id_direccion_entrega", *PARTY_KEY
    ).distinct()
    invalid_deliveries = find_invalid_deliveries(
        source_addresses, source, get_common_addresses_by_name(destination)
    )
    addresses = lookup(source_addresses, customers, ["cod_pro_cl"], "left")
    addresses = lookup(
        addresses, parties.build_address_id_lookup(destination), ADDRESS_KEY, "left"
    )
    status = (
        F.when(F.isnull("cod_pro_cl"), "no_owner")
        .when(F.isnull("unmatched"), "customer_not_in_source")
        .when(F.col("unmatched"), "customer")
        .when(F.col("refused"), "address")
        .otherwise("deliverable")
    )
    return flag_key_exists(addresses, invalid_deliveries, PARTY_KEY, "refused").select(
        "b_id_direccion_entrega",
        F.col("cod_pro_cl").alias("b_cod_client"),
        "cod_direccion_entrega",
        F.col("cod_client").alias("a_cod_client"),
        F.col("id_direccion_entrega").alias("a_id_direccion_entrega"),
        status.alias("status"),
    )


def suggest_article_codes(lines: DataFrame, destination: Company) -> DataFrame:
    """Match unknown articles on pending `lines` to known codes, ignoring case, accents and punctuation.

    These lines should be corrected; creating a duplicate article would split its stock across two codes.
    """
    normalized_code = normalize_name(F.col("cod_articu")).alias("form")
    known_articles = (
        destination["article"].select("cod_articu").distinct().groupBy(normalized_code)
    )
    known_articles = known_articles.agg(
        F.min("cod_articu").alias("suggestion"), F.count("*").alias("n_candidates")
    )
    unknown_articles = (
        validate_lines(lines, destination)
        .filter("error_code = 'article'")
        .groupBy(F.col("item").alias("cod_articu"))
        .agg(F.count("*").alias("n_documents"))
    )
    return lookup(
        unknown_articles.select("*", normalized_code).filter("form != ''"),
        known_articles,
        ["form"],
    ).drop("form")
