"""Detect distribution drift between incoming amounts and the stored amounts used to compute the baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    least,
    length,
    lit,
    ln,
    when,
)

from txnsieve.functions.labels import source_label
from txnsieve.operators.baselines import stored_payments
from txnsieve.operators.classification import accepted_events, screen
from txnsieve.sources.tables import read_payloads, read_table

# Bin k holds amounts in [2 ** k, 2 ** (k + 1)); 24 bins cover every valid amount.
NUM_BINS = 24


def measure_drift(stored_payments: DataFrame, live_payments: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of the amounts for each source present in both inputs.

    Add-one smoothing is applied to both histograms so that an empty bin does not make the PSI infinite.
    """
    stored_df = stored_payments.select("source", "amount", lit(False).alias("is_live"))
    live_df = live_payments.select("source", "amount", lit(True).alias("is_live"))
    is_live = col("is_live")
    amount = col("amount")
    bit_length = length(F.bin(floor(amount)))
    bins_df = (
        stored_df.union(live_df)
        .groupBy(source_label(), least(bit_length, lit(NUM_BINS)))
        .agg(
            count_if(~is_live).alias("stored"),
            count_if(is_live).alias("live"),
            F.sum(when(~is_live, amount)).alias("stored_amount"),
            F.sum(when(is_live, amount)).alias("live_amount"),
        )
    )
    source_window = Window.partitionBy("source_label")
    bins_with_totals_df = bins_df.withColumns(
        {
            f"{side}_count": F.sum(side).over(source_window)
            for side in ("stored", "live")
        }
    )

    def compute_psi_term(stored_bin_count: Column, live_bin_count: Column) -> Column:
        stored_fraction = (stored_bin_count + 1) / (col("stored_count") + NUM_BINS)
        live_fraction = (live_bin_count + 1) / (col("live_count") + NUM_BINS)
        return (live_fraction - stored_fraction) * ln(live_fraction / stored_fraction)

    empty_bins_psi = (NUM_BINS - count("*")) * compute_psi_term(lit(0), lit(0))
    return (
        bins_with_totals_df.filter("stored_count > 0 AND live_count > 0")
        .groupBy("source_label", "stored_count", "live_count")
        .agg(
            (F.sum("stored_amount") / col("stored_count")).alias("stored_mean"),
            (F.sum("live_amount") / col("live_count")).alias("live_mean"),
            (
                F.sum(compute_psi_term(col("stored"), col("live"))) + empty_bins_psi
            ).alias("stability_index"),
        )
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each source's valid input and its stored payments."""
    stored_df = stored_payments(read_table(spark, data_dir, "txn_history"), "source")
    return measure_drift(
        stored_df,
        accepted_events(
            screen(read_payloads(spark, data_dir)), carry=["amount", "source"]
        ),
    )
