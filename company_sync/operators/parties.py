"""Map source customer and delivery address codes to their destination equivalents.

Customers are matched on business name, which is skewed: one name ("Consumidor Final") can cover a
large share of both companies' customers. Joining them pairwise would be quadratic, so destination
customers are first grouped into *cohorts*. Customers with a single name share that name's cohort,
and a customer with several names gets its own. Cohorts are disjoint, so their sizes can be summed,
and a name joins to a few cohorts instead of to all its customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import coalesce_zero
from company_sync.functions.text import coalesce_empty
from company_sync.keys import ADDRESS_KEY, DOCUMENT_KEY
from company_sync.operators.joins import having, lookup
from company_sync.sources.company import Company


def get_cohort_members(destination: Company) -> DataFrame:
    """Return the ``cohort`` of each destination ``cod_client`` that has a name."""
    single_name = F.when(
        F.min("razon_soci") == F.max("razon_soci"), F.min("razon_soci")
    )
    cohort = F.coalesce(
        F.concat(F.lit("name:"), single_name), F.concat(F.lit("code:"), "cod_client")
    )
    return (
        destination["customer"]
        .dropna()
        .groupBy("cod_client")
        .agg(cohort.alias("cohort"))
    )


def customer_matches(source: Company, destination: Company) -> DataFrame:
    """Match each source customer's names to destination cohorts.

    Returns one row per ``cod_pro_cl``, ``razon_soci`` and ``cohort``, with the cohort's ``n_customers``
    and minimum ``cod_client``. A null cohort marks a missing name: it is either absent from the
    destination or appears on a row without a code.
    """
    cohorts = (
        lookup(
            destination["customer"].distinct(),
            get_cohort_members(destination),
            ["cod_client"],
            "left",
        )
        .groupBy("razon_soci", "cohort")
        .agg(
            F.count("cod_client").alias("n_customers"),
            F.min("cod_client").alias("cod_client"),
        )
    )
    source_names = (
        source["customer"]
        .filter("cod_client IS NOT NULL")
        .withColumnRenamed("cod_client", "cod_pro_cl")
    )
    return lookup(source_names.distinct(), cohorts, ["razon_soci"], "left")


def build_customer_crosswalk(matches: DataFrame) -> DataFrame:
    """Return each source customer's minimum destination code, candidate count and match status."""
    status = (
        F.when(F.col("missing"), "missing")
        .when(F.col("n_matches") > 1, "ambiguous")
        .otherwise("matched")
    )
    return _aggregate_candidates(matches, ["cod_pro_cl"]).select(
        F.col("cod_pro_cl").alias("b_cod_client"),
        F.col("cod_client").alias("a_cod_client"),
        "n_matches",
        status.alias("status"),
    )


def resolve_customers(headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the minimum candidate ``cod_client`` for each document with a match in the destination."""
    codes = (
        matches.filter("cod_client IS NOT NULL")
        .groupBy("cod_pro_cl")
        .agg(F.min("cod_client").alias("cod_client"))
    )
    return (
        lookup(headers, codes, ["cod_pro_cl"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("cod_client").alias("cod_client"))
    )


def customer_candidates(headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the result of `resolve_customers` plus ``n_matches``, the number of candidates."""
    customers = headers.select(*DOCUMENT_KEY, "cod_pro_cl").distinct()
    documents = (
        lookup(
            customers,
            _aggregate_candidates(matches, ["cod_pro_cl"]).filter("n_matches > 0"),
            ["cod_pro_cl"],
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("cod_client").alias("cod_client"),
            F.max("n_matches").alias("n_of_one"),
            F.count("*").alias("n"),
        )
    )
    # Reuse the customer's count unless the document has several customers, whose candidates may overlap.
    multi_customer_matches = having(
        customers, documents.filter("n > 1"), DOCUMENT_KEY
    ).join(matches, "cod_pro_cl")
    distinct_counts = _aggregate_candidates(
        multi_customer_matches, DOCUMENT_KEY
    ).select(*DOCUMENT_KEY, "n_matches")
    return documents.join(distinct_counts, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "cod_client",
        F.coalesce("n_matches", "n_of_one").alias("n_matches"),
    )


def deliveries(headers: DataFrame, source: Company) -> DataFrame:
    """Return each header's document key, customer code and address code (empty if the address is unknown)."""
    address_codes = (
        source["address"]
        .select("id_direccion_entrega", "cod_direccion_entrega")
        .distinct()
    )
    return lookup(headers, address_codes, ["id_direccion_entrega"], "left").select(
        *DOCUMENT_KEY,
        "cod_pro_cl",
        coalesce_empty("cod_direccion_entrega").alias("cod_direccion_entrega"),
    )


def get_destination_addresses(destination: Company) -> DataFrame:
    """Return the destination's addresses, with the customer code renamed to ``cod_client`` for consistency."""
    return destination["address"].withColumnRenamed("cod_cliente", "cod_client")


def build_address_id_lookup(destination: Company) -> DataFrame:
    """Return the minimum address ID and distinct ID count per destination customer and address code."""
    return (
        get_destination_addresses(destination)
        .groupBy(*ADDRESS_KEY)
        .agg(
            F.min("id_direccion_entrega").alias("id_direccion_entrega"),
            F.count_distinct("id_direccion_entrega").alias("n_matches"),
        )
    )


def resolve_addresses(
    customers: DataFrame, document_deliveries: DataFrame, destination: Company
) -> DataFrame:
    """`customers`, as resolved, with the smallest ``id_direccion_entrega`` that fits, or null."""
    return (
        lookup(
            _get_required_address_keys(customers, document_deliveries),
            build_address_id_lookup(destination),
            ADDRESS_KEY,
            "left",
        )
        .groupBy(*DOCUMENT_KEY, "cod_client")
        .agg(F.min("id_direccion_entrega").alias("id_direccion_entrega"))
    )


def address_candidates(
    customers: DataFrame, document_deliveries: DataFrame, destination: Company
) -> DataFrame:
    """Return the result of `resolve_addresses` plus ``n_matches``, the number of candidate IDs."""
    required_keys = _get_required_address_keys(
        customers, document_deliveries
    ).distinct()
    documents = (
        lookup(required_keys, build_address_id_lookup(destination), ADDRESS_KEY, "left")
        .groupBy(*DOCUMENT_KEY, "cod_client")
        .agg(
            F.min("id_direccion_entrega").alias("id_direccion_entrega"),
            F.max("n_matches").alias("n_of_one"),
            F.count("id_direccion_entrega").alias("n"),
        )
    )
    # An ID can be double-counted only if several of a document's address codes have IDs.
    distinct_counts = (
        having(required_keys, documents.filter("n > 1"), DOCUMENT_KEY)
        .join(get_destination_addresses(destination).distinct(), ADDRESS_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count_distinct("id_direccion_entrega").alias("n_matches"))
    )
    n_matches = F.coalesce("n_matches", coalesce_zero("n_of_one"))
    return documents.join(distinct_counts, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "cod_client",
        "id_direccion_entrega",
        n_matches.alias("n_matches"),
    )


def _get_required_address_keys(
    customers: DataFrame, document_deliveries: DataFrame
) -> DataFrame:
    return lookup(document_deliveries, customers, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, *ADDRESS_KEY
    )


def _aggregate_candidates(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate `matches` per key, counting each cohort once even if several names match it."""
    return (
        matches.select(*keys, "cohort", "n_customers", "cod_client")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.min("cod_client").alias("cod_client"),
            coalesce_zero(F.sum("n_customers")).alias("n_matches"),
            F.bool_or(F.isnull("cohort")).alias("missing"),
        )
    )
