"""Detection analytics on Spark.

Batch and streaming jobs over camera detections: deduplicate repeated deliveries, rank the most
detected items per location, attach location names, handle hot locations, build layered tables and
serve dashboard queries. Every job is a plain function over DataFrames that builds one lazy Spark
plan; the caller supplies the SparkSession and every path.
"""

__all__ = ["schemas"]
