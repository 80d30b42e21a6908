"""starmart: a Spark-native retail warehouse loader.

Raw order deliveries and product/customer master extracts go in; a validated,
de-duplicated star schema (dimensions with stable surrogate keys, a sales fact,
type 2 customer history) and its reports come out. Every step is a DataFrame
transformation, so Catalyst plans and distributes all of the work.

Sub-packages:

- ``sources``   — reading the landing tables, raw CSV lines and the load log;
                  writing and maintaining Parquet tables.
- ``functions`` — reusable column expressions (null-safe comparison, strict
                  text parsing, UTC dates).
- ``operators`` — the warehouse operators: validation, keys, star schema,
                  history, incremental loading, profiling, approximate stats.
- ``plans``     — complete jobs and reports composed from the operators.
- ``streaming`` — the same jobs as Structured Streaming queries.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
