"""Inspection analytics on Spark.

Cleans a landed feed of food-inspection records, explodes the packed violation
text into rows, loads a star schema insert-only, derives per-establishment
history features and answers a fixed set of reporting questions. Every step is
a DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
