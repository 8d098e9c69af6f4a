"""Identity resolution: cookie-level users linked by shared accounts, directly or transitively, are one person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.skew import salted_join
from footfall.sources.storage import stage

USER = "user_domain_id"


def resolve_identities(visits: DataFrame) -> DataFrame:
    """Return each user's group ID (the group's lowest user ID) and the group's user and account counts.

    Each user is assigned one anchor account, so only browsers with multiple accounts create edges. This keeps
    the connected-components graph small, and an account is a single node however many cookies it has.
    """
    normalized_account = F.nullif(
        F.translate(F.trim("user_custom_id"), ascii_uppercase, ascii_lowercase),
        F.lit(""),
    )
    user_accounts = stage(
        visits.where(F.isnotnull(USER))
        .select(USER, normalized_account.alias("account"))
        .distinct()
    )
    anchors = user_accounts.groupBy(USER).agg(F.min("account").alias("anchor"))
    edges = salted_join(
        user_accounts.where(F.isnotnull("account")), anchors, USER, "account"
    )
    components = connected_components(edges, "account", "anchor").withColumnRenamed(
        "node", "account"
    )

    anchored_user = F.when(F.col("account") == F.col("anchor"), F.col(USER))
    accounts = stage(
        edges.groupBy("account")
        .agg(
            F.min(anchored_user).alias("least_user"),
            F.count(anchored_user).alias("users"),
        )
        .join(components, "account", "left")
        .withColumn("component", F.coalesce("component", "account"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("least_user").alias("group_id"),
        F.sum("users").alias("group_users"),
        F.count("*").alias("group_accounts"),
    )
    groups_by_anchor = salted_join(
        accounts, groups, "component", "account"
    ).withColumnRenamed("account", "anchor")
    return salted_join(anchors, groups_by_anchor, "anchor", USER, how="left").select(
        USER,
        F.coalesce("group_id", USER).alias("group_id"),
        F.coalesce("group_users", F.lit(1)).alias("group_users"),
        F.coalesce("group_accounts", F.lit(0)).alias("group_accounts"),
    )
