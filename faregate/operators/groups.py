"""Group aggregates joined back to their rows, for groups too large for a window function."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def with_group_values(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` by `keys` and join them back to each row. Null keys are dropped."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(prepare_for_skew_join(aggregated), list(keys))


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys, which may be skewed on the other side.

    By default Spark runs the final aggregation in the join stage, where adaptive query execution
    can neither measure its size nor split skewed partitions. An extra small shuffle lets Spark
    broadcast the aggregate if it is small enough, or otherwise split each hot key across tasks.
    """
    return aggregated.hint("rebalance")
