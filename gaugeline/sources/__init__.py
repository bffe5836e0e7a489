"""Readers and writers for input tables, queues, result tables, streaming output and savepoints."""
