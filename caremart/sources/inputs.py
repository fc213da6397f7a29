"""Readers for the landed feeds and lookups, stored in one directory with a Parquet file or folder per table."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal
from caremart.schemas import INPUT_SCHEMAS, to_ddl
from caremart.sources.locations import Location

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table])).parquet(
        input_path(folder, table)
    )


def input_path(folder: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table}.parquet"


def get_snapshot_dates(*feeds: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates across the feeds, oldest first. There is at most one per day."""
    dates_df = reduce(DataFrame.union, (feed.select("snapshot_date") for feed in feeds))
    return sorted(row.snapshot_date for row in dates_df.distinct().collect())


def filter_by_snapshot_dates(rows: DataFrame, deliveries: Iterable[date]) -> DataFrame:
    """Return the rows whose snapshot date is in ``deliveries``."""
    return rows.filter(F.col("snapshot_date").isin(*map(date_literal, deliveries)))


class Lookups:
    """Lookup tables that configure a load, each read lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def header_map(self) -> DataFrame:
        """Mapping from CSV header to landing table column, per dataset."""
        return read_input(self.spark, self.folder, "header_map")

    @cached_property
    def emergency_map(self) -> DataFrame:
        """Mapping from raw emergency services values to 1 or 0."""
        return self._for_joins("emergency_map")

    @cached_property
    def birthing_map(self) -> DataFrame:
        """Mapping from raw birthing-friendly designation values to 1 or 0."""
        return self._for_joins("birthing_map")

    @cached_property
    def ownership_map(self) -> DataFrame:
        """Text-matching rules that map an ownership description to a group."""
        return read_input(self.spark, self.folder, "ownership_map")

    @cached_property
    def type_map(self) -> DataFrame:
        """Text-matching rules that normalize a hospital type."""
        return read_input(self.spark, self.folder, "type_map")

    @cached_property
    def state_map(self) -> DataFrame:
        """Reference table of known states."""
        return self._for_joins("state_map")

    @cached_property
    def state_population(self) -> DataFrame:
        """Population per state and snapshot date."""
        return read_input(self.spark, self.folder, "state_population")

    def _for_joins(self, table: str) -> DataFrame:
        """Read a lookup table, adding a broadcast hint if it is small on disk. Larger ones use a shuffle join."""
        lookup_df = read_input(self.spark, self.folder, table)
        should_broadcast = (
            Location(self.spark, self.folder).size(f"{table}.parquet")
            <= BROADCAST_LIMIT_BYTES
        )
        return F.broadcast(lookup_df) if should_broadcast else lookup_df
