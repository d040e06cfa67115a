"""Entity resolution for parties registered under multiple IDs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.components import connected_components
from closebook.operators.joins import lookup
from closebook.plans.entities import EMAIL_RULE
from closebook.sources.scratch import materialize, staged


def build_match_keys(parties: DataFrame) -> DataFrame:
    """Normalize each party's tax ID and email into match keys. Invalid or placeholder values become null."""
    normalized = parties.selectExpr(
        "party_id",
        "regexp_replace(tax_id, '[^0-9]', '') AS digits",
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}') AS email",
    )
    return normalized.selectExpr(
        "party_id",
        "IF(digits RLIKE '[1-9]', digits, NULL) AS tax_key",
        f"IF({EMAIL_RULE.condition}, email, NULL) AS mail_key",
    )


def assign_golden_ids(parties: DataFrame) -> DataFrame:
    """Cluster parties transitively by shared match keys and use each cluster's lowest ID as its golden ID.

    Each party is linked only to the lowest party ID for each of its keys, so the edge count for a
    hot key grows linearly rather than quadratically.
    """
    match_keys = materialize(build_match_keys(parties))
    exploded_keys = match_keys.selectExpr(
        "party_id AS one", "explode(array(tax_key, mail_key)) AS key"
    ).filter("key IS NOT NULL")
    key_stats = exploded_keys.groupBy("key").agg(
        F.min("one").alias("other"), F.count("*").alias("holders")
    )
    with staged(key_stats.filter("holders > 1")) as shared_keys:
        edges = lookup(exploded_keys, shared_keys, "key")
        duplicates = connected_components(edges).selectExpr(
            "node AS party_id", "component AS golden_party_id"
        )

    cluster_sizes = duplicates.groupBy("golden_party_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    golden_parties = cluster_sizes.withColumn("party_id", F.col("golden_party_id"))
    cluster_members = lookup(duplicates, cluster_sizes, "golden_party_id").unionByName(
        golden_parties
    )
    return match_keys.join(cluster_members, "party_id", "left").selectExpr(
        "party_id",
        "coalesce(golden_party_id, party_id) AS golden_party_id",
        "coalesce(group_size, 1) AS group_size",
    )
