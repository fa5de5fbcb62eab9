"""tidemark: roll up time-tracking data and keep record-store tables in step with it.

The library is built from Spark DataFrame operations:

* ``operators.rollup``    cost and billing totals per project, client lists, orderings
* ``operators.reconcile`` key indexes over a target view, match/no-match splits, links
* ``operators.fields``    source rows mapped to a target's managed fields
* ``operators.batching``  write batches, JSON record payloads, request bodies
* ``operators.audit``     checks on target tables (blank, duplicate, hidden, stale keys)
* ``plans``               client and project sync plans and whole sync runs
* ``sinks``               apply a plan to a table target, or send it to a record API
* ``streaming``           project totals kept current over a stream of time entries
* ``jobs``                ready-made jobs that take ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
