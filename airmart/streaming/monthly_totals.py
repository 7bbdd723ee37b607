"""Running monthly totals per airport over arriving traffic rows.

The de-duplicated, cleaned stream of ``ingest`` is aggregated per
(upper-cased airport code, year, month) with no watermark: a late row, however
late, revises its month.  The query runs in update mode, so each micro-batch
emits only the months it changed; ``foreachBatch`` stores them under
``batch=<id>`` (overwritten on replay).  The current totals are, per month,
the row of the latest batch that touched it (``read_monthly_totals``).  The
aggregation state is one row per airport-month, which the calendar and the
airport list bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmart.streaming.ingest import arriving_movements, clean_movement_rows


def monthly_airport_totals(cleaned: DataFrame) -> DataFrame:
    """Totals per airport and month of cleaned traffic rows."""
    keyed = cleaned.where(F.col("airport_iata").isNotNull()).select(
        F.upper("airport_iata").alias("airport"),
        F.floor(F.col("date_key") / 10000).cast("int").alias("year"),
        (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month"),
        "passengers",
        "aircraft_movements",
    )
    return keyed.groupBy("airport", "year", "month").agg(
        F.sum("passengers").cast("bigint").alias("total_passengers"),
        F.sum("aircraft_movements").cast("bigint").alias("total_movements"),
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
    )


def _store_updates(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id}"
        )

    return write


def start_monthly_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    totals = monthly_airport_totals(clean_movement_rows(arriving_movements(spark, source, files_per_batch)))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_store_updates(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: per month, the values of the latest batch that
    revised it."""
    updates = spark.read.parquet(sink).drop("batch")
    latest = F.max_by(
        F.struct("total_passengers", "total_movements", "fact_rows"), F.col("batch_id")
    ).alias("t")
    return (
        updates.groupBy("airport", "year", "month")
        .agg(latest)
        .select("airport", "year", "month", "t.total_passengers", "t.total_movements", "t.fact_rows")
    )
