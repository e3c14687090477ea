"""Households: customers linked directly or transitively by a shared email or phone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.operators import customers, graphs, purchases
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize


def build_contact_edges(data: RetailData, max_holders: int) -> DataFrame:
    """Build an edge from each customer sharing a contact to the lowest customer id that shares it.

    Values shared by more than ``max_holders`` customers are treated as placeholders and ignored.
    """
    normalized_email = F.translate(
        "customer_primary_email", ascii_uppercase, ascii_lowercase
    )
    contact_key = ["kind", "value"]
    contacts = data.customers.select(
        "customer_id",
        F.posexplode(F.array(normalized_email, "customer_primary_phone")).alias(
            *contact_key
        ),
    ).filter(F.col("value") != "")
    shared_contacts = (
        contacts.groupBy(*contact_key)
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("neighbour"))
        .filter(F.col("holders").between(2, max_holders))
    )
    edges = join_aggregate(contacts, shared_contacts, contact_key).filter(
        "customer_id <> neighbour"
    )
    return edges.select(F.col("customer_id").alias("node"), "neighbour")


def link_households(data: RetailData, max_holders: int) -> DataFrame:
    """Return each customer's household id (its lowest customer id), size and average check."""
    components = graphs.connected_components(build_contact_edges(data, max_holders))
    visits = customers.aggregate_visits(purchases.get_customer_receipts(data))
    members = materialize(
        customers.add_missing_customers(visits, data)
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("component"),
            "receipt_count",
            "receipts_summ",
        )
    )
    totals = members.groupBy("component").agg(
        F.min("customer_id").alias("household_id"),
        F.count("*").alias("household_size"),
        money.ratio(F.sum("receipts_summ"), F.sum("receipt_count")).alias(
            "household_average_check"
        ),
    )
    return join_aggregate(members, totals, ["component"]).select(
        "customer_id", *totals.columns[1:]
    )
