"""Replay historical data through a stream, to backfill its tables or to test it before it goes live."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import timestamp_ntz_literal
from caremart.session import STREAM_SETTINGS, session_settings, get_shuffle_partitions
from caremart.sources.feed_folder import unpack_archive
from caremart.sources.locations import Location
from caremart.sources.parquet import write_parquet
from caremart.sources.scratch import create_scratch_folder

NUM_WAVES = 3
ROWS_PER_PARTITION = 100_000


class Replay:
    """Moves historical data into stream source folders in waves, ordered by landing time.

    Each wave has an equal share of the distinct landing times, so none is empty however many rows share a
    timestamp. All tables in a replay are split at the same boundaries, so joined streams stay aligned.
    """

    def __init__(
        self,
        spark: SparkSession,
        time_column: str,
        *history: DataFrame,
        waves: int = NUM_WAVES,
    ):
        self.spark = spark
        self.waves = waves
        self._folders: list[Location] = []
        timestamps = reduce(DataFrame.union, (df.select(time_column) for df in history))
        quantiles = [wave / waves for wave in range(1, waves)]
        timestamp_counts = timestamps.groupBy(time_column).count()
        boundaries, row_count = timestamp_counts.agg(
            F.percentile_approx(time_column, quantiles), F.zeroifnull(F.sum("count"))
        ).first()
        past_boundary_flags = (
            (F.col(time_column) > timestamp_ntz_literal(boundary)).cast("int")
            for boundary in boundaries or []
        )
        self._wave = sum(past_boundary_flags, F.lit(0))
        # Use fewer shuffle partitions for small inputs, even if the session is configured for more.
        target_partitions = max(
            row_count // ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(spark))
        self._settings = {
            **STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

    def stream_of(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` for replay and return a stream, with an explicit schema, that will receive its rows."""
        staging_path, inbox_path = self._new_inbox()
        write_parquet(df.withColumn("wave", self._wave), staging_path, "wave")
        return (
            self.spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(inbox_path)
        )

    def folder_of(self, archive: DataFrame) -> str:
        """Stage the archived CSV files and return a glob for the feed folders, one per wave, that will receive them."""
        staging_path, inbox_path = self._new_inbox()
        unpack_archive(
            archive, staging_path, below=F.concat(F.lit("wave="), self._wave)
        )
        return f"{inbox_path}/*"

    def run(self, build_writer: Callable[[], DataStreamWriter]) -> None:
        """For each wave, rebuild the stream, resume it from its checkpoint and process all available data."""
        for wave in range(self.waves):
            for folder in self._folders:
                staged_wave = folder / f"held/wave={wave}"
                if staged_wave.exists():
                    staged_wave.move_to(folder / f"inbox/wave-{wave}")
            with session_settings(self.spark, self._settings):
                build_writer().trigger(availableNow=True).start().awaitTermination()

    def _new_inbox(self) -> tuple[str, str]:
        folder = Location(self.spark, create_scratch_folder(self.spark, "replay"))
        (folder / "inbox").make_folder()
        self._folders.append(folder)
        return f"{folder.path}/held", f"{folder.path}/inbox"
