"""First-touch and last-touch attribution of purchases to traffic sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layers.marts import CAMPAIGN
from footfall.layers.shop import PURCHASE
from footfall.operators.ordered import with_previous_and_earliest

COLUMNS = ("event_id", "user_domain_id", "event_ts", "event_type", *CAMPAIGN)


def attribute_purchases(enriched_events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's first and last UTM-tagged event at or before it, across all visits."""
    is_touch = (
        F.isnotnull("user_domain_id")
        & F.isnotnull("event_ts")
        & (F.col("utm_source") != "")
    )
    # An event can be both a touch and a purchase. Touches sort first, so those at the purchase timestamp count.
    purchase_flags = F.array(
        F.when(is_touch, False), F.when(F.col("event_type") == PURCHASE, True)
    )
    timeline = (
        enriched_events.withColumn("buys", F.explode(purchase_flags))
        .where(F.isnotnull("buys"))
        .drop("event_type")
    )
    touch = F.when(~F.col("buys"), F.struct(*CAMPAIGN, "event_ts"))
    purchases = with_previous_and_earliest(
        timeline, ["user_domain_id"], ["event_ts", "buys", "event_id"], touch
    ).where("buys")
    return purchases.select(
        "event_id",
        "user_domain_id",
        "event_ts",
        F.col("earliest.utm_source").alias("first_source"),
        F.col("previous.utm_source").alias("last_source"),
        F.col("previous.utm_medium").alias("last_medium"),
        F.col("previous.utm_campaign").alias("last_campaign"),
        F.col("previous.event_ts").alias("last_touch_ts"),
    )
