"""tablecraft: Spark-native cleaning and exploratory analytics for tabular data.

The package is organised by layer:

* ``functions``  - column expressions (date parsing, text splitting, recoding, rounding).
* ``operators``  - DataFrame -> DataFrame building blocks (schema edits, joins, windows,
  aggregates, profiling and statistics).
* ``sources``    - reading and writing: Parquet tables, catalog tables, CSV text.
* ``plans``      - the three analyses composed from operators: epidemic trends,
  property-sales cleaning and film revenue.
* ``streaming``  - incremental versions of the epidemic sums and the CSV export loader.
* ``jobs``       - one function per named job, taking ``(spark, data_dir)``.

Every operator takes and returns DataFrames (or Columns) and chains with
``DataFrame.transform``; nothing collects table-sized data to the driver.
"""

__version__ = "0.1.0"
