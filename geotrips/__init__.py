"""geotrips: a Spark-native pipeline and analytics library for vehicle GPS trip events.

Raw trips become JSON position messages, messages stream into an append-only
bronze table, bronze is validated into silver and aggregated into gold, and
silver is served to a dashboard whose questions (KPIs, histograms, top
vehicles, radius searches, ...) are answered as distributed DataFrame plans.
"""

__all__ = ["schemas", "session"]
