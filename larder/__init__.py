"""larder: order and delivery analytics on Apache Spark.

Batch loads and streamed events of a grocery order platform are refined
through bronze, silver and gold layers, checked for quality, and summarised
into revenue, product, delivery, customer and cohort reports, all as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
