"""Dead-letter storage for messages that cannot be decoded, so they never block a consumer.

The decoders flag these messages with a rejection ``cause``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillwatch.functions.clock import utc_day
from tillwatch.schemas import DATE, LOG_POSITION, MESSAGE, STRING, record
from tillwatch.sources.files import Location
from tillwatch.sources.tables import Table


class Quarantine(Table):
    """Rejected messages with their log position and raw bytes, partitioned by arrival date."""

    schema = record(MESSAGE, cause=STRING, log_date=DATE)
    order = ("log_partition", "log_offset")

    def partition_value(self) -> Column:
        return utc_day("log_time")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files, since each task produces only a few rejected rows."""
        return df.hint("rebalance", "log_partition")

    @property
    def replays(self) -> Location:
        """The directory where each replay records the messages it has recovered."""
        return self._folder / "replays"

    def release(self, messages: DataFrame) -> None:
        """Remove the messages at these log positions, rewriting only the affected partitions."""
        self.recover()
        partitions = self.partitions_of(messages)
        quarantined_df = self.scan().filter(self.lies_in(partitions))
        self.rewrite(
            partitions, quarantined_df.join(messages, LOG_POSITION.names, "left_anti")
        )


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages to write to a :class:`Quarantine`."""
    return decoded_df.filter(col("cause").isNotNull()).select(*MESSAGE.names, "cause")


def clear_decoded_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid messages, which halves the data to cache."""
    is_rejected = col("cause").isNotNull()
    return decoded_df.withColumns(
        {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
    )
