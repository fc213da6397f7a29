"""Views of a stored warehouse, with surrogate keys resolved to natural keys."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.scores import BAND_COLUMNS
from caremart.plans.facts import HOSPITAL_FACT_COLUMNS, STATE_MEASURES
from caremart.plans.hospitals import CLASSIFICATION_COLUMNS, deduplicate_per_delivery
from caremart.warehouse.layout import Dimension, Warehouse


class StoredStar:
    """A ``StarSchema`` backed by a stored warehouse, used by production reports."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def deliveries(self) -> list[date]:
        """The delivery dates merged so far."""
        return self.warehouse.county_dim.deliveries()

    @property
    def county_versions(self) -> DataFrame:
        """The county dimension, excluding versions superseded on their start date and so never in effect."""
        return self.warehouse.county_dim.read().filter(
            "scd2_start_date <= scd2_end_date"
        )

    @property
    def hospitals(self) -> DataFrame:
        """The hospital dimension without classifications. Reports read type and ownership per delivery."""
        return self.warehouse.hospital_dim.read().drop(*CLASSIFICATION_COLUMNS)

    @property
    def states(self) -> DataFrame:
        """The state dimension."""
        return self.warehouse.state_dim.read()

    @property
    def regions(self) -> DataFrame:
        """The census region of each state."""
        return self.states.select("state_code", "census_region")

    @property
    def delivered_hospitals(self) -> DataFrame:
        """Clean hospital rows, deduplicated by facility and delivery."""
        return deduplicate_per_delivery(self.warehouse.hospital_clean.read())

    @property
    def state_fact(self) -> DataFrame:
        """The state fact, with the ``population`` used to compute its rates."""
        warehouse = self.warehouse
        join_keys = ["snapshot_date", "state_code"]
        fact = _join_dimension(
            self._dated(warehouse.state_fact.read()), warehouse.state_dim, "state_code"
        )
        return (
            _join_dimension(fact, warehouse.ownership_dim, "ownership_group")
            .join(
                warehouse.state_roster.read().select(*join_keys, "population"),
                join_keys,
                "left",
            )
            .select(
                *join_keys,
                "ownership_group",
                *STATE_MEASURES,
                "average_hospital_rating",
                "population"
            )
        )

    @property
    def state_wording_fact(self) -> DataFrame:
        """The state fact by ownership description, with dates left as ``date_dim_id``."""
        fact = _join_dimension(
            self.warehouse.state_wording_fact.read(),
            self.warehouse.state_dim,
            "state_code",
        )
        return fact.select(
            "date_dim_id", "state_code", "hospital_ownership", *STATE_MEASURES
        )

    def hospital_fact(self, *county_columns: str) -> DataFrame:
        """Return the hospital fact with ``county_columns`` from each row's county version."""
        return self.natural_keys(*county_columns)(self.warehouse.hospital_fact.read())

    def latest_hospital_fact(self) -> DataFrame:
        """Return the latest non-empty snapshot of the hospital fact."""
        fact = self.warehouse.hospital_fact
        return self.natural_keys()(fact.read(fact.partitions()[-1:]))

    def hospital_type_counts(self) -> DataFrame:
        """Return the ``count`` of hospital fact rows per date, state and type, pre-aggregating before the joins."""
        warehouse = self.warehouse
        counts = (
            warehouse.hospital_fact.read()
            .groupBy("date_dim_id", "county_dim_id", "hospital_type_dim_id")
            .count()
        )
        with_state = _join_dimension(counts, warehouse.county_dim, "state_code")
        enriched = self._dated(
            _join_dimension(with_state, warehouse.type_dim, "hospital_type")
        )
        return enriched.groupBy("snapshot_date", "state_code", "hospital_type").agg(
            F.sum("count").alias("count")
        )

    def natural_keys(self, *county_columns: str) -> Callable[[DataFrame], DataFrame]:
        """Return a function that resolves hospital fact rows to natural keys, using the dimensions as of this call."""
        warehouse = self.warehouse
        version_columns = (
            "fips_code",
            "scd2_start_date AS county_start_date",
            *county_columns,
        )
        # Join the large dimensions first, while the shuffled rows are still narrow.
        lookups = (
            _read_dimension(warehouse.county_dim, *version_columns),
            _read_dimension(warehouse.hospital_dim, "facility_id"),
            _read_dimension(warehouse.type_dim, "hospital_type"),
            self._dates(),
        )

        def resolve_keys(fact: DataFrame) -> DataFrame:
            fact = fact.drop(*BAND_COLUMNS)
            for lookup_df in lookups:
                fact = fact.join(lookup_df, lookup_df.columns[0])
            return fact.select(*HOSPITAL_FACT_COLUMNS, *county_columns)

        return resolve_keys

    def _dated(self, fact: DataFrame) -> DataFrame:
        return fact.join(self._dates(), "date_dim_id")

    def _dates(self) -> DataFrame:
        return self.warehouse.date_dim.read().selectExpr(
            "date_dim_id", "full_date AS snapshot_date"
        )


def _join_dimension(fact: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
    return fact.join(_read_dimension(dimension, *columns), dimension.key)


def _read_dimension(dimension: Dimension, *columns: str) -> DataFrame:
    return dimension.read().selectExpr(dimension.key, *columns)
