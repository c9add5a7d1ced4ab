"""Monthly demand series and z-score anomaly detection.

A SKU's series holds only the months in which it sold; absent months are
not zero. Scores use the sample deviation over the SKU's months, including
the month being scored, so a SKU needs at least 11 months before any month
can reach |z| > 3. Windows are partitioned by SKU over already aggregated
months, so each window task holds a handful of rows per SKU however many
lines the SKU has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions import kernels
from stockaudit.functions.numeric import ratio, sum_or_zero
from stockaudit.session import materialize, stored

ANOMALY_THRESHOLD = 3.0


def sku_month_series(sales: DataFrame) -> DataFrame:
    """Per (sku, year, month) with sales: units, revenue (null when every
    value is null) and distinct invoices."""
    return sales.groupBy("sku", "year", "month").agg(
        F.sum("quantity").alias("units"), F.sum("line_value").alias("revenue"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"))


def monthly_units(sliced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units per (``by``, sku, year, month), 0 when every quantity is null."""
    return sliced.groupBy(*by, "sku", "year", "month").agg(sum_or_zero(F.col("quantity")).alias("units"))


def with_zscores(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each series' mean, sample deviation and the month's z-score; the
    score is null when the deviation is null (one month) or 0."""
    w = Window.partitionBy(*by, "sku")
    return (monthly.withColumn("mean", F.avg("units").over(w))
            .withColumn("stddev", F.stddev_samp("units").over(w))
            .withColumn("zscore", ratio(F.col("units") - F.col("mean"), F.col("stddev"))))


def monthly_sku_zscores(sliced: DataFrame) -> DataFrame:
    """Monthly units per SKU with the SKU's mean, deviation and z-score."""
    return with_zscores(monthly_units(sliced)).select(
        "sku", "year", "month", "units", "mean", "stddev", "zscore")


def demand_anomalies(sliced: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """SKU-months with |z| above ``threshold``, one row per description the
    SKU has in the slice, largest |z| first.

    One aggregation per (sku, description, year, month), materialized once,
    gives both the monthly series and the descriptions, so the slice is
    scanned once.
    """
    cells = materialize(
        sliced.groupBy("sku", "description", "year", "month").agg(F.sum("quantity").alias("quantity")))
    monthly = cells.groupBy("sku", "year", "month").agg(sum_or_zero(F.col("quantity")).alias("units"))
    flagged = with_zscores(monthly).filter(F.abs(F.col("zscore")) > threshold)
    descriptions = cells.select("sku", "description").distinct()
    return (flagged.join(descriptions, "sku", "left")
            .select("sku", "description", "year", "month", "units", "zscore")
            .orderBy(F.abs(F.col("zscore")).desc(), "sku", "description", "year", "month"))


def anomalies_by_country(sales: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Monthly anomalies per SKU computed within every country at once."""
    scored = with_zscores(monthly_units(sales, ("country",)), ("country",))
    return (scored.filter(F.abs(F.col("zscore")) > threshold)
            .select("country", "sku", "year", "month", "units", "zscore"))


TRIMMING_SCHEMA = "sku string, year int, month int, round int, units double, zscore double"


def iterative_anomaly_trimming(sliced: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Anomalous months found by repeated trimming: each round rescores a
    SKU's unflagged months against their own mean and deviation, until a
    round flags nothing.

    The number of rounds depends on the data, so the rounds run in
    ``applyInPandas``. SKUs are hashed into as many buckets as the session
    has shuffle partitions, and each call advances all series of its bucket
    together, so per-call overhead is paid per bucket, not per SKU. A
    series has one row per month with sales, whatever the number of lines.
    """
    monthly = monthly_units(sliced)
    setting = sliced.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    buckets = int(setting) if setting.isdigit() else 200
    bucket = F.pmod(F.xxhash64("sku"), F.lit(buckets))
    return monthly.groupBy(bucket.alias("bucket")).applyInPandas(
        kernels.series_trimmer(threshold), schema=TRIMMING_SCHEMA)


def seasonal_anomaly_model(sliced: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score SKU-months against a seasonal expectation instead of a flat mean.

    The expectation for a month is the SKU's mean monthly units times a
    month-of-year index learned from the whole catalogue: all units sold in
    that calendar month over the sum of the SKUs' means for the same months.
    Dividing sums keeps a SKU with a mean near 0 from bending the index. Residuals are scored against the SKU's sample deviation of
    residuals; |z| above ``threshold`` is flagged. The index table has at
    most twelve rows and is broadcast.
    """
    monthly = monthly_units(sliced)
    level = monthly.withColumn("level", F.avg("units").over(Window.partitionBy("sku")))
    index = (level.filter(F.col("level") > 0)
             .groupBy("month").agg((F.sum("units") / F.sum("level")).alias("season_index")))
    scored = (level.join(F.broadcast(index), "month", "left")
              .withColumn("expected", F.col("level") * F.coalesce(F.col("season_index"), F.lit(1.0)))
              .withColumn("residual", F.col("units") - F.col("expected")))
    w = Window.partitionBy("sku")
    scored = scored.withColumn("zscore", ratio(F.col("residual"), F.stddev_samp("residual").over(w)))
    return scored.select(
        "sku", "year", "month", "units", "expected", "residual", "zscore",
        F.coalesce(F.abs(F.col("zscore")) > threshold, F.lit(False)).alias("is_anomaly"))


# Scale factor that makes the median absolute deviation comparable with a
# standard deviation for normal data, and the usual cut-off for the
# resulting robust score.
MAD_SCALE = 0.6745
ROBUST_THRESHOLD = 3.5


def quantity_outliers(sales: DataFrame, threshold: float = ROBUST_THRESHOLD) -> DataFrame:
    """Sales lines whose quantity is many times the SKU's typical order size.

    Order sizes are multiplicative (1, 6, 12, 24, ...), so lines are scored
    on the logarithm of quantity. Per SKU, over lines with a positive
    quantity: the median of log quantity and the median absolute deviation
    from it (``log_mad``). A line's robust score is
    0.6745 x (log quantity - median) / log_mad; lines scoring above
    ``threshold`` are returned, with the SKU's median quantity. SKUs whose
    deviation is 0 flag nothing.

    Lines are first counted per SKU and quantity, and both medians weigh these
    counts, so a SKU with a large share of all lines costs no more than its
    distinct quantities. Lines then meet only the few flagged quantities.
    """
    counts = materialize(sales.filter(F.col("quantity") > 0).groupBy("sku", "quantity")
                         .agg(F.count(F.lit(1)).alias("n")).withColumn("log_q", F.log("quantity")))
    medians = counts.groupBy("sku").agg(F.percentile("log_q", 0.5, F.col("n")).alias("log_median"))
    centred = counts.join(medians, "sku").withColumn("off", F.col("log_q") - F.col("log_median"))
    mads = centred.groupBy("sku").agg(F.percentile(F.abs("off"), 0.5, F.col("n")).alias("log_mad"))
    score = F.lit(MAD_SCALE) * F.col("off") / F.nullif(F.col("log_mad"), F.lit(0.0))
    flagged = stored(centred.join(mads, "sku").withColumn("robust_score", score)
                     .filter(F.col("robust_score") > threshold)
                     .select("sku", "quantity", F.exp("log_median").alias("median_quantity"), "log_mad",
                             "robust_score"), "outlier-quantities")
    return sales.join(flagged, ["sku", "quantity"]).select(
        "sku", "description", "invoice_no", "invoice_ts", "country", "quantity", "median_quantity", "log_mad",
        "robust_score")
