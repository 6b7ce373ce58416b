"""Incremental ingestion: find the input rows a recurring job has not processed, however old.

A checksum per fetch date, aggregated map-side, detects which dates have changed. Only rows from
those dates are compared with the processed rows, so a run does not shuffle the full history and
does not depend on how the input files are named, compacted or rewritten.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from barsieve.functions.periods import utc_date
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.inputs import INPUT_KEYS, Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.tables import StoredTable

FETCH_DATES_SCHEMA = "day date, n_rows bigint, checksum decimal(38)"


class IncrementalInput:
    """Exposes a job's unprocessed input rows as `fresh`. Call `commit` to mark them processed."""

    def __init__(
        self, data: Locations, outputs: Outputs, job: str, input_name: str
    ) -> None:
        spark = outputs.spark
        state_path = outputs.path(f"intake/{job}/{input_name}")
        input_df = read_input(spark, data, input_name)
        key_cols = INPUT_KEYS[input_name]
        processed_schema = input_df.select(
            *dict.fromkeys([*key_cols, "fetched_at"])
        ).schema
        self._taken = StoredTable(spark, f"{state_path}/rows", processed_schema)
        self._dates = StoredTable(spark, f"{state_path}/dates", FETCH_DATES_SCHEMA)

        checksum = F.sum(xxhash64(*key_cols).cast("decimal(38)")).alias("checksum")
        by_date = input_df.groupBy(utc_date("fetched_at").alias("day"))
        # Safe to collect to the driver: there is only one row per date.
        self._found = by_date.agg(count("*").alias("n_rows"), checksum).toArrow()
        stored_stats = set(self._dates.read().collect())
        current_stats = (tuple(row.values()) for row in self._found.to_pylist())
        changed_dates = [
            stats[0] for stats in current_stats if stats not in stored_stats
        ]
        self.has_news = bool(changed_dates)
        processed_df = _filter_by_fetch_dates(self._taken.read(), changed_dates)
        self.fresh = _filter_by_fetch_dates(input_df, changed_dates).join(
            processed_df, key_cols, "left_anti"
        )

    def commit(self) -> None:
        """Mark new rows as processed. A partial commit only makes the next run compare more."""
        if self.has_news:
            self._taken.append(self.fresh.select(*self._taken.schema.names).distinct())
            self._dates.replace(
                self._dates.spark.createDataFrame(self._found).coalesce(1)
            )

    def n_taken(self) -> int:
        """Return the number of distinct rows processed across all runs."""
        return self._taken.read().count()


def _filter_by_fetch_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    """Filter to the given fetch dates. The enclosing range is pushed down to skip other files."""
    start = min(dates, default=None)
    end = max(dates, default=None)
    return filter_by_date_range(df, start, end, "fetched_at").filter(
        utc_date("fetched_at").isin(dates)
    )
