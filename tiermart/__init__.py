"""tiermart: layered order-warehouse pipelines on Spark.

Raw order extracts are standardised (bronze), modelled as a customer dimension
and order and line-item facts (silver), and rolled up into one-big-tables and a
per-customer outreach mart (gold). Each run is guarded by key, null, freshness
and run-over-run drift checks before it is published.
"""
