"""loomline: a retail sales warehouse built from PySpark DataFrame jobs.

Raw feeds of stores, employees, products, customers and transactions are
deduplicated and standardised (silver), published as a star schema whose
date-partitioned fact table can be reloaded safely (gold), and answered by
reporting, data-quality, approximate, streaming and model-training jobs.

Every model is a function from DataFrames to a DataFrame, so Catalyst sees one
plan per job; only ``sources``, ``sinks``, ``jobs`` and ``streaming`` touch
storage.
"""

__version__ = "0.1.0"
