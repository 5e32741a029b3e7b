"""Spark-native statistics over entity-by-period panels.

The package turns a yearly panel (one row per entity, code and year) into a
per-entity profile joined to entity attributes, and answers statistical
questions about that profile -- event probabilities, correlations, cohort
tests, sample sizes, repeatable samples and distribution summaries -- as lazy
Spark DataFrames.  Every operator is built from Spark's own DataFrame
expressions so the work stays distributed on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
