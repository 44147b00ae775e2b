"""Read the feed as a changelog of count updates with last-write-wins semantics.

The cleaning rules sum every distinct value of a count. Here a later update replaces the earlier
one, and a value of 0 or less is a tombstone that retracts the count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from faregate.schemas import LABEL_COLUMNS

COUNT_KEY = ("transit_timestamp", *LABEL_COLUMNS)
COUNT_UPDATE_COLUMNS = (*COUNT_KEY, "ridership", "received_at")


def select_count_updates(fare_counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the update columns and `passthrough_cols`, dropping rows with a null update column."""
    return fare_counts.select(*COUNT_UPDATE_COLUMNS, *passthrough_cols).dropna(
        subset=COUNT_UPDATE_COLUMNS
    )


def get_latest_count_updates(updates_df: DataFrame) -> DataFrame:
    """Return the last received `select_count_updates` row per key; highest ridership breaks ties."""
    passthrough_cols = updates_df.columns[len(COUNT_UPDATE_COLUMNS) :]
    latest = F.max(struct("received_at", "ridership", *passthrough_cols)).alias(
        "latest"
    )
    return (
        updates_df.groupBy(*COUNT_KEY)
        .agg(latest)
        .select(*COUNT_KEY, "latest.*")
        .select(*updates_df.columns)
    )
