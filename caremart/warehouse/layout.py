"""Schemas and table definitions for the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from caremart.functions.scores import (
    BAND_COLUMNS,
    FRACTION_THRESHOLDS,
    PovertyThresholds,
)
from caremart.operators.constraints import Constraints
from caremart.operators.ranking import assign_keys
from caremart.plans.facts import HOSPITAL_MEASURES, STATE_MEASURES
from caremart.plans.hospitals import (
    CLASSIFICATION_COLUMNS,
    DELIVERED_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    STANDARDIZED_COLUMNS,
    default_clean_hash,
    default_member_hash,
)
from caremart.schemas import (
    COUNTY_LANDING_SCHEMA,
    HOSPITAL_COLUMNS,
    LINEAGE_SCHEMA,
    MEASURE_TYPES,
    MEASURES,
    PLACE_COLUMNS,
    PROCESSING_SCHEMA,
    Schema,
    string_schema,
)
from caremart.sources.scratch import create_scratch_folder
from caremart.sources.table import CommitMetadata, Table

COUNTY_WIDE_SCHEMA = {
    "snapshot_date": "date",
    **string_schema([*PLACE_COLUMNS, *MEASURES]),
    "dock_rows": "bigint",
}
COUNTY_STAGING_SCHEMA = {**COUNTY_WIDE_SCHEMA, "insert_timestamp": "timestamp_ntz"}
COUNTY_CLEAN_SCHEMA = {
    **COUNTY_STAGING_SCHEMA,
    "record_hash": "string",
    **PROCESSING_SCHEMA,
}
HOSPITAL_STAGING_SCHEMA = {
    **string_schema(HOSPITAL_COLUMNS),
    **LINEAGE_SCHEMA,
    **PROCESSING_SCHEMA,
}
HOSPITAL_CLEAN_SCHEMA = {
    **HOSPITAL_STAGING_SCHEMA,
    **STANDARDIZED_COLUMNS,
    "infirmary_id": "string",
}
QUARANTINE_SCHEMA = {
    "id": "string",
    "snapshot_date": "date",
    "row_data": "string",
    "reason": "string",
    "created_at": "timestamp_ntz",
}

COUNTY_DIM_SCHEMA = {
    "county_dim_id": "bigint",
    **string_schema(PLACE_COLUMNS),
    **MEASURE_TYPES,
    **string_schema([*BAND_COLUMNS, "record_hash"]),
    "scd2_start_date": "date",
    "scd2_end_date": "date",
    "current_flag": "string",
}
HOSPITAL_DIM_SCHEMA = {
    "hospital_dim_id": "bigint",
    **string_schema(["facility_id", *DESCRIPTIVE_COLUMNS]),
    "emergency_flag_2025": "boolean",
    "birthing_friendly_flag_2025": "boolean",
    "overall_rating_2025": "int",
    "emergency_flag_2024": "boolean",
    "birthing_friendly_flag_2024": "boolean",
    "overall_rating_2024": "int",
    "record_hash": "string",
    **string_schema(CLASSIFICATION_COLUMNS),
    "first_snapshot_date": "date",
}
STATE_DIM_SCHEMA = {
    "state_dim_id": "bigint",
    **string_schema(["state_code", "state_name", "census_region"]),
    "population": "bigint",
    "current_flag": "string",
    "times_updated": "bigint",
    "first_snapshot_date": "date",
}
TYPE_DIM_SCHEMA = {
    "hospital_type_dim_id": "bigint",
    "hospital_type": "string",
    "first_snapshot_date": "date",
}
OWNERSHIP_DIM_SCHEMA = {
    "hospital_ownership_dim_id": "bigint",
    **string_schema(["ownership_group", "origin"]),
    "first_snapshot_date": "date",
}
DATE_DIM_SCHEMA = {
    "date_dim_id": "int",
    "full_date": "date",
    **dict.fromkeys(["year", "quarter", "month", "day"], "int"),
}
# Per-delivery columns in a dimension snapshot. All are null if the member was absent from the delivery.
HOSPITAL_DELIVERY_SCHEMA = {"delivered": "boolean", **string_schema(DELIVERED_COLUMNS)}

# Column constraints that a relational database would enforce on each dimension.
COUNTY_DIM_CONSTRAINTS = Constraints(
    ["county_name"], {"fips_code": 5, "state_code": 2, "county_name": 100}
)
HOSPITAL_DIM_CONSTRAINTS = Constraints(
    ["hospital_name"],
    {
        "facility_id": 20,
        "hospital_name": 255,
        "address": 255,
        "city": 100,
        "county_name": 100,
    },
)
STATE_DIM_CONSTRAINTS = Constraints(
    max_length={"state_code": 2, "state_name": 100, "census_region": 50}
)
TYPE_DIM_CONSTRAINTS = Constraints(max_length={"hospital_type": 200})
OWNERSHIP_DIM_CONSTRAINTS = Constraints(max_length={"ownership_group": 50})
VIOLATIONS_SCHEMA = {
    "natural_key": "string",
    "first_date": "date",
    **string_schema(["column_name", "rule", "stored_value"]),
}

HOSPITAL_FACT_SCHEMA = {
    **dict.fromkeys(["date_dim_id", "fact_insert_date_dim_id"], "int"),
    **dict.fromkeys(
        ["hospital_dim_id", "county_dim_id", "hospital_type_dim_id"], "bigint"
    ),
    **HOSPITAL_MEASURES,
    **string_schema(BAND_COLUMNS),
}
STATE_FACT_SCHEMA = {
    "date_dim_id": "int",
    **dict.fromkeys(["state_dim_id", "hospital_ownership_dim_id"], "bigint"),
    **STATE_MEASURES,
    "average_hospital_rating": "decimal(10,2)",
}
STATE_RAW_OWNERSHIP_FACT_SCHEMA = {
    "date_dim_id": "int",
    "state_dim_id": "bigint",
    "hospital_ownership": "string",
    **STATE_MEASURES,
}

AUDIT_LOG_SCHEMA = {
    "log_id": "bigint",
    "snapshot_date": "date",
    **string_schema(["process_name", "target_table", "action_type"]),
    "rows_processed": "bigint",
    **string_schema(["status", "message", "source_file"]),
    "log_tms": "timestamp_ntz",
}
PROGRESS_SCHEMA = {
    "snapshot_date": "date",
    "stage": "string",
    "finished_at": "timestamp_ntz",
}


class Dimension(Table):
    """A table whose first column is the surrogate key and whose second is the natural key.

    Surrogate keys are assigned in order of ``first_date``, then natural key. Members that violate the
    ``constraints`` are still stored, and are also recorded in ``violations``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: Schema,
        constraints: Constraints,
        first_date: str = "first_snapshot_date",
        partition_by: str | None = None,
    ):
        super().__init__(spark, root, name, schema, partition_by)
        self.key, self.natural_key, *_ = schema
        self.first_date = first_date
        self.constraints = constraints
        self.violations = Table(
            spark, root, f"etl.violations.{name}", VIOLATIONS_SCHEMA, "first_date"
        )

    def last_key(self) -> int:
        """Return the highest surrogate key ever assigned. Keys deleted by a repair are never reused."""
        return self.mark("last_key", 0)

    def deliveries(self) -> list[date]:
        """Return the snapshot dates merged so far, oldest first."""
        return [
            date.fromisoformat(iso_date) for iso_date in self.mark("deliveries", [])
        ]

    def due(self, snapshot_dates: Sequence[date]) -> list[date]:
        """Filter ``snapshot_dates`` to those on or after the latest merged date.

        Merging an earlier date would overwrite newer history, so it is skipped if already merged
        and raises ``ValueError`` otherwise.
        """
        merged_dates = self.deliveries()
        past_dates = [
            day for day in snapshot_dates if merged_dates and day < merged_dates[-1]
        ]
        if missed_dates := [day for day in past_dates if day not in merged_dates]:
            raise ValueError(
                f"{self.name} has moved on to {merged_dates[-1]}; cannot merge {missed_dates[0]} any more"
            )
        return [day for day in snapshot_dates if day not in past_dates]

    def numbered(self, df: DataFrame, new_member_count: int) -> DataFrame:
        """Assign the next surrogate keys to the ``new_member_count`` rows that have no key."""
        return assign_keys(
            df,
            self.key,
            [self.first_date, self.natural_key],
            self.last_key(),
            new_member_count,
        )

    def marks_after(
        self,
        new_member_count: int,
        merged_dates: Iterable[date],
        removed_dates: Iterable[date] = (),
    ) -> CommitMetadata:
        """Build the commit metadata for a write that adds members and merges or removes snapshot dates."""
        snapshot_dates = {*self.deliveries(), *merged_dates} - {*removed_dates}
        return {
            "last_key": self.last_key() + new_member_count,
            "deliveries": sorted(map(str, snapshot_dates)),
        }


class SnapshotDimension(Dimension):
    """A dimension stored as one full snapshot per delivery, exposed through ``rosters``.

    SCD types 1 and 3 overwrite history, so snapshots are needed to load facts for an earlier date or replay
    merges from it. The latest snapshot is the current dimension, so each delivery needs only one write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: Schema,
        constraints: Constraints,
        delivery_schema: Schema,
        derived: Mapping[str, Column] | None = None,
    ):
        storage_schema = {
            **schema,
            **delivery_schema,
            "change": "string",
            "snapshot_date": "date",
        }
        super().__init__(
            spark, root, name, storage_schema, constraints, partition_by="snapshot_date"
        )
        self.rosters = Table(
            spark, root, name, storage_schema, self.partition_by, derived
        )
        self.derived = self.rosters.derived
        self.member_columns = list(schema)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the members from the given snapshot partitions, defaulting to the latest snapshot."""
        return (
            super()
            .read(self.deliveries()[-1:] if partitions is None else partitions)
            .select(*self.member_columns)
        )

    def before(self, snapshot_date: date) -> DataFrame:
        """Read the members from the latest snapshot before ``snapshot_date``."""
        return self.read(
            [
                merged_date
                for merged_date in self.deliveries()
                if merged_date < snapshot_date
            ][-1:]
        )


class Warehouse:
    """The tables under a warehouse root folder. Unwritten tables read as empty, so no setup is required.

    Staging tables, dimension snapshots and facts are partitioned by snapshot date. The county dimension is
    partitioned by SCD2 end date, so a merge rewrites current versions but never expired ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: PovertyThresholds = FRACTION_THRESHOLDS,
    ):
        self.spark = spark
        self.root = str(root)
        self.thresholds = thresholds
        table, dimension, snapshot_dimension = (
            partial(table_cls, spark, root)
            for table_cls in (Table, Dimension, SnapshotDimension)
        )
        clean_hash = {"record_hash": default_clean_hash()}
        member_hash = {"record_hash": default_member_hash()}

        self.county_dock = table("dock.county", COUNTY_LANDING_SCHEMA, "snapshot_date")
        self.county_staging = table(
            "staging.county", COUNTY_STAGING_SCHEMA, "snapshot_date"
        )
        self.county_clean = table(
            "staging.county_clean", COUNTY_CLEAN_SCHEMA, "snapshot_date"
        )
        self.county_infirmary = table(
            "staging.county_infirmary", QUARANTINE_SCHEMA, "snapshot_date"
        )
        self.hospital_staging = table(
            "staging.hospital", HOSPITAL_STAGING_SCHEMA, "snapshot_date"
        )
        self.hospital_clean = table(
            "staging.hospital_clean", HOSPITAL_CLEAN_SCHEMA, "snapshot_date", clean_hash
        )
        self.hospital_infirmary = table(
            "staging.hospital_infirmary", QUARANTINE_SCHEMA, "snapshot_date"
        )

        self.county_dim = dimension(
            "dim.county",
            COUNTY_DIM_SCHEMA,
            COUNTY_DIM_CONSTRAINTS,
            "scd2_start_date",
            "scd2_end_date",
        )
        self.hospital_dim = snapshot_dimension(
            "dim.hospital",
            HOSPITAL_DIM_SCHEMA,
            HOSPITAL_DIM_CONSTRAINTS,
            HOSPITAL_DELIVERY_SCHEMA,
            member_hash,
        )
        self.state_dim = snapshot_dimension(
            "dim.state", STATE_DIM_SCHEMA, STATE_DIM_CONSTRAINTS, {}
        )
        self.type_dim = dimension(
            "dim.hospital_type", TYPE_DIM_SCHEMA, TYPE_DIM_CONSTRAINTS
        )
        self.ownership_dim = dimension(
            "dim.hospital_ownership", OWNERSHIP_DIM_SCHEMA, OWNERSHIP_DIM_CONSTRAINTS
        )
        self.date_dim = table("dim.date", DATE_DIM_SCHEMA)
        self.hospital_roster, self.state_roster = (
            self.hospital_dim.rosters,
            self.state_dim.rosters,
        )

        self.hospital_fact = table(
            "fact.hospital_access", HOSPITAL_FACT_SCHEMA, "date_dim_id"
        )
        self.state_fact = table(
            "fact.state_ownership_access", STATE_FACT_SCHEMA, "date_dim_id"
        )
        self.state_wording_fact = table(
            "fact.state_wording_access", STATE_RAW_OWNERSHIP_FACT_SCHEMA, "date_dim_id"
        )

        self.log = table("etl.log", AUDIT_LOG_SCHEMA)
        self.progress = table("etl.progress", PROGRESS_SCHEMA)

    @property
    def dimensions(self) -> dict[str, Dimension]:
        """The dimensions populated from the feeds, keyed by load step name."""
        return {
            "county_scd2": self.county_dim,
            "hospital_scd3": self.hospital_dim,
            "state_scd1": self.state_dim,
            "hospital_type_dim": self.type_dim,
            "hospital_ownership_dim": self.ownership_dim,
        }

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view named after its attribute."""
        for name, table in vars(self).items():
            if isinstance(table, Table):
                table.read().createOrReplaceTempView(name)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))
