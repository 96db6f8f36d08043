"""Order-fulfilment (OTIF) analytics on Spark.

Loads order-line extracts that arrive by e-mail, builds a star schema per
extract, and computes data-quality checks, on-time / in-full / OTIF service
levels, worst-entity rankings, a consolidated report and its text brief.
"""
