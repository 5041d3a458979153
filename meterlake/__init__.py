"""meterlake: metered taxi-trip analytics on Spark.

Raw monthly trip files become a keyed, cleaned trip table and an enriched fact
table, kept current by an incremental 35-day lookback load (or a stream), with
revenue and audit reports and a suite of data-quality checks on top.  Every
step is a DataFrame transformation, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
