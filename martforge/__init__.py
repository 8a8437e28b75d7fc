"""martforge: warehouse jobs for retail, shop and hospital data, written as Spark DataFrame functions.

The package turns raw operational extracts into cleaned layers, star schemas, versioned
dimensions, Data Vault tables, marts and data-quality reports.  Every job is a function
from DataFrames (or a source folder) to a DataFrame, so Catalyst plans the whole flow and
nothing passes through the Spark driver.

Layout:
    sources/    reading and writing tables: Parquet, CSV, JSON Lines, JDBC, lake folders
    functions/  column expressions shared by the jobs (text, dates, hashing, literals)
    operators/  generic building blocks: dedup, global ordering, history, vault, quality
    plans/      the domain jobs: shop, hospital, lakehouse and star
    streaming/  file-arrival ingestion with Structured Streaming
"""

__version__ = "0.1.0"
