"""strata: layered event ingestion and refinement on Spark.

Landed API responses and files are wrapped in a standard nine-column event
envelope and appended to staging tables.  Staging is refined into bronze
(flattened, deduplicated), silver (typed history and latest state per entity)
and gold (report) tables, with data-quality checks on staging.  Every step is
a DataFrame-to-DataFrame function on Spark's public API; I/O happens only at
the edges (``sources`` and ``plans.store``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
