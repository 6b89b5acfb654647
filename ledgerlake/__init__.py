"""ledgerlake: versioned history, cleaning and serving tables for banking extracts on Spark.

The library turns repeated full extracts of four banking sources (accounts, transactions,
risk flags and monthly summaries) into

* a versioned history per source (append-only, one row per content change of a key),
* clean current-state tables (one typed row per key, defaults for missing values),
* serving tables (customer risk features, monthly portfolio analytics) with data-quality checks,

plus change fingerprints, streaming ingest and a set of analytical reports. Every step is a
DataFrame function built from Spark's built-in expressions, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
PIPELINE_VERSION = "1.0.0"
