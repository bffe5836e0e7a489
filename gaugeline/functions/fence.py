"""Optimizer barrier that prevents an expensive expression from being evaluated multiple times per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Return ``value`` unchanged while blocking predicate pushdown. Use as a top-level column in a ``select``.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It can't do that through a generator, and this one yields exactly one row.
    """
    return F.explode_outer(F.array(value))
