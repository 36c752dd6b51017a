"""Reports on the sales orders linked to delivery notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import coalesce_zero, total
from company_sync.keys import ADDRESS_KEY, DELIVERY_LINK_KEY, ORDER_KEY, ORDER_LINE_KEY
from company_sync.operators.detection import filter_order_book_links
from company_sync.operators.graphs import find_chain_roots
from company_sync.operators.joins import (
    flag_key_exists,
    having,
    anti_join_without_pushdown,
    lookup,
)
from company_sync.operators.parties import (
    build_address_id_lookup,
    get_destination_addresses,
)
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch


def compute_fulfilment(
    source: Company, destination: Company, settings: SyncSettings
) -> DataFrame:
    """Compute the ordered quantity, each company's delivered quantity and a status per line of the order books."""

    def sum_delivered(company: Company, output_col: str) -> DataFrame:
        return (
            filter_order_book_links(company["delivery_link"], settings)
            .select(*DELIVERY_LINK_KEY, "cant_rem")
            .distinct()
            .groupBy(*ORDER_KEY, F.col("n_reng_ped").alias("n_renglon"))
            .agg(total("cant_rem").alias(output_col))
        )

    status = (
        F.when(F.isnull("ordered"), "unknown")
        .when(F.col("delivered_b") == F.col("ordered"), "complete")
        .when(F.col("delivered_b") > F.col("ordered"), "over")
        .when(F.col("delivered_b") == 0, "open")
        .otherwise("partial")
    )
    return (
        source["order_line"]
        .filter(F.col("talon_ped").isin(*settings.order_books))
        .dropna(subset=ORDER_LINE_KEY)
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.max("cant_pedid").alias("ordered"))
        .join(sum_delivered(source, "delivered_b"), ORDER_LINE_KEY, "left")
        .join(sum_delivered(destination, "delivered_a"), ORDER_LINE_KEY, "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("delivered_b", "delivered_a")}
        )
        .withColumn("status", status)
    )


def find_unmapped_addresses(
    orders: DataFrame, source: Company, destination: Company, scratch: Scratch
) -> DataFrame:
    """Find copied `orders` whose source address id doesn't belong to their customer in the destination.

    ``proposed_id`` is the id of the customer's destination address with the same code as the source address.
    """
    join_key = ["id_direccion_entrega", "cod_client"]
    addresses = get_destination_addresses(destination)
    order_addresses = orders.filter("id_direccion_entrega IS NOT NULL").select(
        *ORDER_KEY, *join_key
    )
    unmatched = scratch.keep(
        anti_join_without_pushdown(order_addresses, addresses, join_key).distinct(),
        "wrong_addresses",
    )

    codes = (
        source["address"]
        .select("id_direccion_entrega", "cod_direccion_entrega")
        .distinct()
    )
    ids = build_address_id_lookup(destination).select(
        *ADDRESS_KEY, F.col("id_direccion_entrega").alias("proposed_id")
    )
    proposals = (
        lookup(
            lookup(
                unmatched.select(*join_key).distinct(), codes, ["id_direccion_entrega"]
            ),
            ids,
            ADDRESS_KEY,
        )
        .groupBy(*join_key)
        .agg(F.min("proposed_id").alias("proposed_id"))
    )
    problem = F.when(F.col("id_exists"), "other_customer").otherwise("absent")
    return lookup(
        flag_key_exists(unmatched, addresses, ["id_direccion_entrega"], "id_exists"),
        proposals,
        join_key,
        "left",
    ).select(*ORDER_KEY, *join_key, problem.alias("problem"), "proposed_id")


def trace_origin_chains(
    source: Company, destination: Company, scratch: Scratch
) -> DataFrame:
    """Trace each source order to its root order and count the ancestors missing from the destination.

    If an order's versions reference different origins, the smallest one that exists as an order is its parent.
    """
    node = F.struct(*ORDER_KEY)
    origin = F.struct(
        F.col("tal_pe_ori").alias("talon_ped"), F.col("nro_pe_ori").alias("nro_pedido")
    )
    versions = (
        source["order_header"]
        .dropna(subset=ORDER_KEY)
        .select(node.alias("node"), origin.alias("parent"))
    )
    orders = versions.select("node").distinct()

    parents = (
        having(versions, orders.toDF("parent"), ["parent"])
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    edges = flag_key_exists(
        parents,
        destination["order_header"].select(node.alias("parent")),
        ["parent"],
        "copied",
    )
    chain_roots = find_chain_roots(
        edges.withColumn("weight", (~F.col("copied")).cast("long")), scratch
    )

    is_root = F.isnull("in_loop")
    root = F.when(is_root, F.col("node")).otherwise(F.col("root"))
    return orders.join(chain_roots, "node", "left").select(
        "node.*",
        root["talon_ped"].alias("root_talon_ped"),
        root["nro_pedido"].alias("root_nro_pedido"),
        F.when(is_root, 0).otherwise(F.col("depth")).alias("depth"),
        F.when(is_root, 0).otherwise(F.col("weight")).alias("n_missing_in_a"),
        F.coalesce("in_loop", F.lit(False)).alias("in_loop"),
    )
