"""A load that sets aside the rows which break a declared rule.

The plain load (``airmart.plans.loader``) stops at the first row that doesn't
resolve, and leaves texts of any length in the tables.  This one goes on
without such rows: they land in a table of their own beside each staging
table, ``rejected_<staging table>``, with all their columns and the ``rule``
that they break:

* ``too_long``: a text is longer than its column is declared;
* ``duplicate``: the airport list has an earlier row with the same code,
  ignoring case and accents;
* ``unresolved``: a financial line names no metric, or a country row no country
  of the country dimension.

Dimensions know every row that fits; facts hold what is loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airmart.functions.text import ci_ai
from airmart.operators.materialize import temporary_copies
from airmart.plans.loader import TableStore, in_parallel, load_staging, refresh_warehouse
from airmart.plans.model import Warehouse
from airmart.plans.quality import require_keys
from airmart.plans.staging import STAGING_NAMES
from airmart.schemas import DIMENSION_TABLES, FACT_TABLES, MAX_LENGTHS
from airmart.sources.manifest import SourceSpec, extract_sources

RULES = ("too_long", "duplicate", "unresolved", "loaded")
COUNTS = "table_name string, rule string, row_count bigint"


def too_long(table: str) -> Column:
    """Whether a text of the row exceeds its declared length, in characters."""
    return reduce(Column.__or__, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in MAX_LENGTHS[table].items()])


def judged(table: str, rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Staged rows with ``rule``: the first that they break, or ``loaded``.

    ``countries`` is the country dimension built from the rows that fit.
    """
    rows = rows.withColumn("_long", too_long(table))
    broken = F.when(F.col("_long"), "too_long")
    if table == "stg_airports":
        # Rows without a code repeat nothing and form groups of one.
        alone = F.when(F.col("iata_code").isNull(), F.col("list_position"))
        same_code = Window.partitionBy("_long", ci_ai("iata_code"), alone).orderBy("list_position")
        rows = rows.withColumn("_nth", F.row_number().over(same_code))
        broken = broken.when(F.col("_nth") > 1, "duplicate")
    elif table == "stg_financials":
        broken = broken.when(F.col("metric").isNull(), "unresolved")
    elif table == "stg_country_traffic":
        members = countries.select(ci_ai("country_code").alias("_member")).where("_member IS NOT NULL").distinct()
        rows = rows.join(members, ci_ai("country_code") == F.col("_member"), "left")
        broken = broken.when(F.col("_member").isNull(), "unresolved")
    return rows.withColumn("rule", broken.otherwise("loaded")).drop("_long", "_nth", "_member")


def load_with_quarantine(
    spark: SparkSession, manifest: Mapping[str, SourceSpec], root: str, prior: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Load the warehouse under ``root`` without the rows that break a rule; rows per staging table and rule.

    Readers see the new tables together, once the declared keys have been
    checked; a broken key raises ``quality.BrokenKeys`` and leaves the old ones.
    """
    run_id = uuid.uuid4().hex
    store = TableStore(spark, root)
    with temporary_copies(spark):
        load_staging(spark, extract_sources(spark, manifest), store, run_id)
    staged = {table: store.read(table) for table in STAGING_NAMES.values()}
    fitting = {source: staged[table].where(~too_long(table)) for source, table in STAGING_NAMES.items()}
    with temporary_copies(spark):
        refresh_warehouse(spark, store, run_id, prior, staged=fitting.__getitem__, unresolved="drop")
    countries = store.read("dim_country")
    counts: list[tuple[str, str, int]] = []

    def split(table: str) -> None:
        rows = judged(table, staged[table], countries)
        seen = Observation(f"rules_{table}")
        counted = rows.observe(seen, *(F.count_if(F.col("rule") == r).alias(r) for r in RULES))
        # The observation sees all rows, so one more pass over the few that break
        # a rule is all that the second table takes.
        store.write(f"rejected_{table}", counted.where("rule != 'loaded'"), run_id)
        counts.extend((table, rule, n) for rule, n in seen.get.items() if n)
        if any(seen.get[rule] for rule in RULES[:-1]):
            store.write(table, rows.where("rule = 'loaded'").drop("rule"), f"{run_id}-loaded")

    in_parallel([(split, (table,)) for table in staged])
    require_keys(Warehouse.from_tables(spark, {t: store.read(t) for t in DIMENSION_TABLES + FACT_TABLES}))
    store.create_missing()
    store.publish()
    return spark.createDataFrame(sorted(counts), COUNTS)
