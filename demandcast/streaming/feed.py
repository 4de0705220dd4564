"""Tables maintained from the live feed of readings. Late messages are always accepted, so there is no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.clock import to_timestamp_ntz
from demandcast.functions.sql import aggregate, select
from demandcast.operators.feed import get_latest_messages, filter_valid_readings
from demandcast.operators.panel import with_geohash_prefixes, with_time
from demandcast.streaming.once import deduplicate_stream
from demandcast.streaming.tables import MergedTable

LATE_AFTER_MINUTES = 60


class LatestReadings(MergedTable):
    """The latest reading per row id. An older message that arrives out of order never overwrites a newer one."""

    columns = ("row_id", "message_id", "geohash", "day_no", "time_text", "demand")

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return select(filter_valid_readings(feed_df), *self.columns, "received_at")

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_messages(df)

    def present(self, merged_df: DataFrame) -> DataFrame:
        return select(merged_df, *self.columns)


class AreaDemand(MergedTable):
    """Demand per area and 15-minute slot. Messages are deduplicated, and late ones count in their event-time slot."""

    output_mode = "update"
    keys = ("gh_p4", "day_no", "slot")

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
    ) -> None:
        super().__init__(spark, folder)
        self.calendar = calendar

    def transform(self, feed_df: DataFrame) -> DataFrame:
        deadline = f"{to_timestamp_ntz('day_no', 'hour', 'minute', self.calendar)} + INTERVAL {LATE_AFTER_MINUTES} MINUTES"
        enriched_df = with_geohash_prefixes(with_time(filter_valid_readings(feed_df)))
        messages_df = select(
            enriched_df,
            "message_id",
            *self.keys,
            "demand",
            late=f"received_at > {deadline}",
        )
        deduped_df = deduplicate_stream(messages_df, "message_id")
        return select(
            deduped_df,
            *self.keys,
            n_messages="1L",
            n_late="bigint(late)",
            total="demand",
            peak="demand",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sum_aggs = {name: f"sum({name})" for name in ("n_messages", "n_late", "total")}
        return aggregate(df, self.keys, **sum_aggs, peak="max(peak)")

    def present(self, merged_df: DataFrame) -> DataFrame:
        return select(
            merged_df,
            *self.keys,
            "n_messages",
            "n_late",
            mean_demand="total / n_messages",
            max_demand="peak",
        )
