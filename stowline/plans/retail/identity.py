"""Identity resolution: group client ids that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lower, when

from stowline.functions.contacts import has_phone_length, is_email, normalise_phone
from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join
from stowline.plans.retail.cleansing import CLIENTS


def identity_groups(spark: SparkSession, stage_location: str) -> DataFrame:
    """Group client ids that share a well-formed phone or email, directly or transitively.

    ``group_id`` is the lowest id in the group. Ids that share a contact are linked to the lowest
    of them rather than pairwise, so the edge count stays linear even for a very common contact.
    """
    clients_df = CLIENTS.valid(CLIENTS.read(spark, stage_location))
    phone = when(has_phone_length("phone"), normalise_phone("phone"))
    email = when(is_email("email"), lower("email"))
    contacts_df = clients_df.select(
        "client_id", explode(array(phone, email)).alias("contact")
    )
    shared_contacts_df = (
        contacts_df.filter("contact IS NOT NULL")
        .groupBy("contact")
        .agg(
            F.min("client_id").alias("lowest_id"),
            F.max("client_id").alias("highest_id"),
        )
        .filter("lowest_id < highest_id")
    )
    edges_df = lookup_join(contacts_df, shared_contacts_df, "contact").selectExpr(
        "client_id AS a", "lowest_id AS b"
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "client_id"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("client_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        clients_df.select("client_id")
        .distinct()
        .join(lookup_join(components_df, groups_df, "component"), "client_id", "left")
        .selectExpr(
            "client_id",
            "coalesce(group_id, client_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
