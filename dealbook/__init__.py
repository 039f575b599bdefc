"""dealbook: a Spark engine that turns raw CRM exports into validated,
report-ready tables.

Subpackages:

* ``functions`` - column expressions: stripping, null tokens, strict parsing,
  exact half-up rounding.
* ``sources`` - declared schemas, readers, the job workspace, versioned
  tables, CSV import and export.
* ``operators`` - generic DataFrame operators: latest version per key, version
  history, skew-safe dimension joins, profiling, quality checks, graph walks
  and fuzzy name matching.
* ``plans`` - the CRM jobs: cleaning, snapshot, enrichment, KPI reports,
  quality rules, profiling, trends, models and the end-to-end pipeline.
* ``streaming`` - Structured Streaming versions of the snapshot, KPI and
  quality jobs.
"""

__version__ = "0.1.0"
