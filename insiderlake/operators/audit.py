"""Comparison of loaded trades with what their payloads give today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["x", "trade_date", "trade_type", "ticker", "insider_name", "price", "qty", "value"]


def loaded_trade_audit(stored: DataFrame, groups: DataFrame, validated: DataFrame) -> DataFrame:
    """Per filing with stored trades and a payload: how many trades differ, and by what value.

    ``groups`` and ``validated`` are the conformed trade groups and outcomes
    of the filings' payloads.  Equal trades pair one to one: of each distinct
    trade both sides are counted, and the smaller number pairs.  That needs
    one aggregate over both sides and no join of rows with rows.
    """
    accepted = validated.where("outcome = 'loaded'").select("accession_number", F.lit(1).alias("accepted"))
    rebuilt = groups.join(accepted, "accession_number", "left").withColumn("rebuilt", F.when(F.col("is_trade"), F.col("accepted")))
    # A filing with a payload has one group at least, if only one that is no trade.
    sides = rebuilt.select("accession_number", *COMPARED, F.lit(0).alias("stored"), F.coalesce("rebuilt", F.lit(0)).alias("rebuilt"), F.lit(True).alias("landed"))
    sides = sides.unionByName(stored.select("accession_number", *COMPARED, F.lit(1).alias("stored"), F.lit(0).alias("rebuilt"), F.lit(False).alias("landed")))
    each = sides.groupBy("accession_number", *COMPARED).agg(F.sum("stored").alias("stored"), F.sum("rebuilt").alias("rebuilt"), F.max("landed").alias("landed"))
    change = ((F.col("rebuilt") - F.col("stored")).cast("decimal(18,0)") * F.coalesce("value", F.lit(0))).cast("decimal(38,2)")
    counts = each.groupBy("accession_number").agg(
        F.sum("stored").alias("n_stored"), F.sum("rebuilt").alias("n_rebuilt"), F.sum(F.least("stored", "rebuilt")).alias("n_equal"),
        F.sum(change).cast("decimal(38,2)").alias("value_change"), F.max("landed").alias("landed"))
    differs = (F.col("n_stored") != F.col("n_equal")) | (F.col("n_rebuilt") != F.col("n_equal"))
    return counts.where("landed and n_stored > 0").select("accession_number", "n_stored", "n_rebuilt", "n_equal", "value_change", differs.alias("differs"))
