"""Continuous ingest of traffic rows into the movements staging table.

Traffic rows arrive as files of raw sheet rows (the movements source
schema), in arrival order.  The stream

* drops a row identical, in its five sheet columns, to any row seen before -
  however late - with ``dropDuplicates`` over those columns.  The state
  holds one entry per distinct raw record; on a cluster, run it with the
  RocksDB state store so that state lives on disk rather than the heap;
* cleans each row with the batch job's expressions and keeps rows with a
  readable period;
* appends each micro-batch to the staging folder under ``batch=<id>``,
  overwriting that folder if the batch is replayed after a restart.

Together with the checkpoint (offsets and de-duplication state) this gives
exactly-once results: a restart resumes from the last committed batch, and a
batch that ran but was not committed is rewritten, not duplicated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmart.functions.numbers import COUNT_JUNK, PASSENGER_JUNK, parse_whole_number
from airmart.functions.periods import with_period_key
from airmart.functions.text import clean_text
from airmart.operators.keys import number_in_order
from airmart.operators.materialize import temporary_copies
from airmart.schemas import RAW_SCHEMAS, SHEET_COLUMNS

# Bits left for the row number inside one micro-batch.  Rows of a batch are
# numbered without gaps, so 2**36 rows a batch and 2**27 batches fit.
BATCH_ROW_BITS = 36


def clean_movement_rows(raw: DataFrame) -> DataFrame:
    """Typed staging columns of raw traffic rows (no de-duplication)."""
    return with_period_key(raw, "period").select(
        "date_key",
        clean_text("airport_iata").alias("airport_iata"),
        parse_whole_number("passengers", PASSENGER_JUNK, "bigint").alias("passengers"),
        parse_whole_number("aircraft_movements", COUNT_JUNK, "int").alias("aircraft_movements"),
        clean_text("country").alias("country"),
    ).where(F.col("date_key").isNotNull())


def arriving_movements(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw traffic files under ``source`` as a stream, de-duplicated."""
    reader = spark.readStream.schema(RAW_SCHEMAS["movements"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    return raw.dropDuplicates(SHEET_COLUMNS["movements"])


def _append_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = clean_movement_rows(batch).persist(StorageLevel.DISK_ONLY)
        with temporary_copies(batch.sparkSession):
            numbered = number_in_order(rows, rows.columns, "_row")
            out = numbered.select(
                (F.lit(batch_id).cast("bigint") * F.lit(2**BATCH_ROW_BITS) + F.col("_row")).alias("movement_id"),
                "date_key",
                "airport_iata",
                "passengers",
                "aircraft_movements",
                "country",
                F.current_timestamp().alias("load_timestamp"),
            )
            out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        rows.unpersist()

    return write


def start_movement_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has arrived
    and stops, otherwise the query keeps running."""
    writer = (
        arriving_movements(spark, source, files_per_batch)
        .writeStream.foreachBatch(_append_batch(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The staging rows appended so far."""
    return spark.read.parquet(sink).select(
        "movement_id", "date_key", "airport_iata", "passengers", "aircraft_movements", "country", "load_timestamp"
    )
