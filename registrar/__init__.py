"""registrar: academic-records analytics on Spark.

Reports, integrity audits, ordered admission of request feeds and their propagation
through every table, as DataFrame and Structured Streaming jobs.
"""
