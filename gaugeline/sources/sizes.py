"""Input size estimates from Spark's query plan statistics, without scanning the data."""

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source files of ``df``. Sources of unknown size default to a very large value."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
