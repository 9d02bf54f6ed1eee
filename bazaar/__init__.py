"""bazaar: a PySpark engine that loads retail sales feeds into a dimensional warehouse.

Raw invoice and card-payment deliveries are staged without loss, validated and typed,
normalized into entity tables with surrogate keys and type 2 customer history, then
published as a star schema (dimensions, a calendar and a half-year partitioned fact).
Audits count duplicated keys and lost rows at every layer.

Sub-packages:

* ``functions``: column expressions (strict parsing, calendar parts, seeded draws, text encodings).
* ``sources``: readers and writers for the feeds (Parquet tables, CSV with an all-text schema).
* ``operators``: reusable DataFrame operators (keys, staging, validation, entities, SCD, facts, audits).
* ``plans``: end-to-end jobs built from the operators, each a function of ``(spark, root)``.
* ``streaming``: Structured Streaming versions of staging and windowed totals.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
