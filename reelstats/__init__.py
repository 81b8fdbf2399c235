"""Media-engagement analytics on Spark.

Landed JSON snapshots of media statistics are refined into bronze, silver and
gold tables with deterministic keys, then served as engagement, curve, daily
and inventory reports. Every step is a Spark DataFrame plan.
"""

__all__ = ["schemas"]
