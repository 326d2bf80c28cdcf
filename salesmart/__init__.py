"""salesmart: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into typed *bronze* tables, cleaned into
*silver* tables and published as a *gold* star schema (two dimensions and a
sales fact), with data-quality checks, profiling, load metrics and reporting
queries on top.  Every job is a Spark DataFrame plan; nothing is collected to
the driver except small run reports.

Layout:

* ``salesmart.functions``  - column expressions for the cleaning rules
* ``salesmart.operators``  - generic distributed operators (dedup, versioning,
  gap-free keys, skew-aware lookups, sketches, range joins)
* ``salesmart.sources``    - source tables, CSV extracts and delivered lines
* ``salesmart.plans``      - silver, gold, quality, analytics and load jobs
* ``salesmart.streaming``  - Structured Streaming ingest of deliveries
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
