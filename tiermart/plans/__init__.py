"""Runnable queries over a folder of extracts, each taking ``(spark, root)``."""
