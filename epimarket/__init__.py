"""epimarket: relate market prices to epidemic case counts with Spark.

The package turns wide cumulative-count files into daily series, loads daily
quotes for stock indices, coins, currency pairs and commodities, sums the
counts by province, nation and world, compares rebased prices with new cases
by day or week, and trains one regression model per instrument.

Layout:

* ``sources``   -- reading raw inputs and writing/reading stored tables.
* ``functions`` -- column expressions (date parsing, week buckets, numbers).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs that read named tables and return results.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
