"""Structured Streaming jobs and their state management.

Aggregations use Spark's state store. Jobs that depend on per-sensor event order can't, because of data skew:
Spark sends all rows for a key to a single task, and one sensor may produce a third of all events. Those jobs merge each
micro-batch into a table with one row per sensor, using the same windows as the batch jobs, which split hot sensors.

* ``events`` unions the input streams, and ``processor`` defines the interface for job logic. The implementations are
  in ``gate``, ``averagers``, ``alerts``, ``holding`` and ``redeliveries``.
* ``state`` runs a processor step by step, commits its changes, and converts between a checkpoint and savepoints.
* ``jobs`` connects the results to sinks, and ``query`` starts the streaming query.
* ``replay`` populates queues from stored tables.
"""
