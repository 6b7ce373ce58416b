"""Run a streaming query over a landing folder."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from barsieve.sources.files import literally, list_folder
from barsieve.sources.inputs import (
    INPUT_KEYS,
    SCHEMAS,
    InputError,
    Locations,
    read_input,
    require_columns,
)
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill

# Number of slices into which a replay splits the rows that have not been replayed yet.
REPLAY_SLICES = 3

# If set, a landing folder backlog is processed in batches of this many files, oldest first.
BATCH_FILES_SETTING = "spark.barsieve.filesPerBatch"

BatchUpdate = Callable[[DataFrame, int], None]
Pipeline = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class StreamingFeed:
    """Runs the streaming `job` over `input_name`, whose rows arrive ordered by column `arrival`.

    Files that land together have no defined order, so a job with `depends_on_order` always
    processes all pending files in a single batch, regardless of the configured batch size.
    """

    job: str
    input_name: str
    arrival: str
    depends_on_order: bool = False

    def run(
        self,
        pipeline: Pipeline,
        data: Locations,
        outputs: Outputs,
        landing: str | None = None,
        every: str | None = None,
    ) -> None:
        """Process the files in `landing`, or replay the stored input in slices if it is unset."""
        spark = outputs.spark
        # By default Spark skips files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(SCHEMAS[self.input_name]).option(
            "maxFileAge", "36500d"
        )

        def run_query(folder: str) -> None:
            # Spark ties a checkpoint to a plain source path but not to a glob. A glob matching
            # only this folder lets the stream resume from its checkpoint on any other folder.
            parent, slash, name = literally(folder.rstrip("/")).rpartition("/")
            pattern = parent + slash + "{" + name.replace(",", r"\,") + "}"
            trigger = {"processingTime": every} if every else {"availableNow": True}
            checkpoint = outputs.path(f"streams/{self.job}/checkpoint")
            writer = pipeline(reader.parquet(pattern)).trigger(**trigger)
            writer.start(checkpointLocation=checkpoint).awaitTermination()

        if landing:
            if any(name.endswith(".parquet") for name in list_folder(spark, landing)):
                landing_df = spark.read.parquet(literally(landing))
                require_columns(self.input_name, landing_df.columns, landing)
            max_files = spark.conf.get(BATCH_FILES_SETTING, None)
            if max_files and not self.depends_on_order:
                reader.option("maxFilesPerTrigger", max_files)
            run_query(landing)
        elif every:
            raise InputError("a stream that keeps running needs a landing folder")
        else:
            self._replay(read_input(spark, data, self.input_name), outputs, run_query)

    def _replay(
        self, df: DataFrame, outputs: Outputs, run_query: Callable[[str], None]
    ) -> None:
        """Finish any interrupted slice, then replay the remaining rows."""
        replay_table = outputs.table(f"streams/{self.job}/replay")
        if replay_table.exists():
            run_query(replay_table.latest_folder())
            pending = df.join(
                replay_table.read(), INPUT_KEYS[self.input_name], "left_anti"
            )
            df = spill(pending.select(*df.columns))
        for slice_df in split_by_arrival(df, self.arrival, REPLAY_SLICES):
            replay_table.append(slice_df)
            run_query(replay_table.latest_folder())


def foreach_batch_pipeline(process_batch: BatchUpdate) -> Pipeline:
    """Build a pipeline that calls `process_batch` with each micro-batch and its ID."""
    return lambda stream: stream.writeStream.foreachBatch(process_batch)


def split_by_arrival(df: DataFrame, arrival_col: str, n: int) -> Iterator[DataFrame]:
    """Split rows into up to `n` equal-width ranges of a time or sequence column, oldest first."""
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampType)
    numeric_arrival = unix_micros(arrival_col) if is_timestamp else col(arrival_col)
    first, last = df.agg(F.min(numeric_arrival), F.max(numeric_arrival)).first()
    if first is None:
        return
    bounds = map(
        lit, sorted({first + (last - first) * step // n for step in range(1, n + 1)})
    )
    for lower, upper in pairwise(
        [None, *(map(timestamp_micros, bounds) if is_timestamp else bounds)]
    ):
        bounded = df.filter(col(arrival_col) <= upper)
        yield bounded if lower is None else bounded.filter(col(arrival_col) > lower)
