"""airmart: an air-transport data warehouse built on Spark.

Raw traffic, annual-report, country, aircraft, airport and route sources are
cleaned with native Spark column expressions, staged, modelled into five
dimensions and three facts, and answered by parameterised reports.

Subpackages:

* ``functions``  - column expressions that clean one value (text, counts,
  years, money, periods, calendar attributes).
* ``sources``    - readers for the raw sources (Parquet tables, workbooks,
  JSON arrays, JDBC tables) and the manifest that picks among them.
* ``operators``  - table operators: row de-duplication, first row per key,
  stable surrogate keys, insert-only dimension merges, key lookups.
* ``plans``      - the staging, dimension, fact and report jobs, the
  warehouse load and the data-quality reports.
* ``streaming``  - Structured Streaming ingest and running totals.
"""

__version__ = "0.1.0"
