"""tillscope: sales-log analytics on Spark.

The package turns raw CSV purchase uploads into a typed purchase fact table,
computes the six sales and audience reports (sales per day, category and
brand; purchase rows per province, gender and age band), keeps them in keyed
report tables, and publishes them as CSV files and dashboard feeds.

Layout:

- ``functions``: column expressions (cleaning, typing, money, age bands, CSV text).
- ``sources``: readers for the purchase log, raw CSV uploads and JDBC tables.
- ``operators``: DataFrame-to-DataFrame building blocks (filters, reports, rankings,
  sketches, positional ids).
- ``sinks``: keyed report tables with versioned upserts, CSV/JSON exports, fact load.
- ``plans``: end-to-end jobs over a data folder (ingest, normalise, refresh, feeds).
- ``streaming``: Structured Streaming versions of the live reports and the CSV load.
"""

__version__ = "0.1.0"
