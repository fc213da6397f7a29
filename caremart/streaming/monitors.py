"""Streaming monitors for the input feeds, using landing time as event time.

A file may be read weeks after other rows with the same landing time. A watermark would silently drop its rows,
so state is persisted in tables instead: late rows are processed normally and their count is logged.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import timestamp_ntz_literal
from caremart.operators.joins import skew_safe_join
from caremart.plans.hospitals import HospitalRules, validate_hospitals
from caremart.schemas import MEASURE_ATTRIBUTES, string_schema
from caremart.sources.inputs import get_snapshot_dates
from caremart.sources.table import Table
from caremart.streaming.sinks import MicroBatch, for_each_batch
from caremart.warehouse.audit import Load
from caremart.warehouse.layout import Warehouse

# A row is reported as late if it trails the latest landing time of earlier batches by more than this.
READ_DELAY = timedelta(days=1)

WINDOW_DAYS = 7
# A window alerts if it has at least ALERT_MIN_ROWS rows and its reject rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_MIN_ROWS = 20
ALERT_RATE_DENOMINATOR = 10

MAX_JOIN_INTERVAL = timedelta(days=14)
_COUNTY_JOIN_KEYS = ["snapshot_date", "state", "county"]

REJECT_RATES_SCHEMA = {
    "window_start": "date",
    "state_code": "string",
    "landed": "bigint",
    "rejected": "bigint",
    "reject_rate": "double",
    "alert": "boolean",
}
INCOME_PAIRS_SCHEMA = {
    "snapshot_date": "date",
    "facility_id": "string",
    "hospital_landed": "timestamp_ntz",
    "fips_code": "string",
    "income_text": "string",
    "income_landed": "timestamp_ntz",
}
PAIRED_ROWS_SCHEMA = {
    "snapshot_date": "date",
    **string_schema(["state", "county", "facility_id", "fips_code", "income_text"]),
    "is_hospital": "boolean",
    "insert_timestamp": "timestamp_ntz",
}
READ_PROGRESS_SCHEMA = {
    "batch": "bigint",
    "newest_landing": "timestamp_ntz",
    "delayed_rows": "bigint",
}


class Monitors:
    """Builds a warehouse's monitors. Each method returns a writer; the caller sets a trigger and starts it."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._table = partial(Table, warehouse.spark, warehouse.root)
        self.reject_rates = self._table("monitor.reject_rates", REJECT_RATES_SCHEMA)
        self.income_pairs = self._table("monitor.income_pairs", INCOME_PAIRS_SCHEMA)
        self._paired_rows = self._table(
            "monitor.paired_rows", PAIRED_ROWS_SCHEMA, "snapshot_date"
        )

    def watch_reject_rates(
        self, hospital_feed: DataFrame, rules: HospitalRules
    ) -> DataStreamWriter:
        """Count landed and rejected hospital rows per state, in seven-day sliding windows starting each midnight.

        Each batch updates its windows immediately, so alerts do not wait for a window to close.
        """
        key_columns = ["window_start", "state_code"]
        landed = F.col("landed")
        rejected = F.col("rejected")
        alert = (landed >= ALERT_MIN_ROWS) & (
            rejected * ALERT_RATE_DENOMINATOR > landed
        )
        metric_columns = {"reject_rate": rejected / landed, "alert": alert}

        def write_batch(batch: MicroBatch) -> None:
            daily_counts = batch.rows.groupBy(
                F.to_date("insert_timestamp").alias("day"), "state_code"
            ).agg(F.count("*").alias("landed"), F.count("reason").alias("rejected"))
            new_counts = daily_counts.withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")),
            )
            existing_counts = skew_safe_join(
                self.reject_rates.read(),
                new_counts.select(*key_columns),
                key_columns,
                "left_semi",
            )
            windows = existing_counts.unionByName(
                new_counts, allowMissingColumns=True
            ).groupBy(*key_columns)
            totals = windows.agg(
                F.sum(landed).alias("landed"), F.sum(rejected).alias("rejected")
            )
            batch.upsert(
                self.reject_rates, totals.withColumns(metric_columns), key_columns
            )

        return self._writer(
            validate_hospitals(hospital_feed, rules), self.reject_rates, write_batch
        )

    def pair_incomes(
        self, hospital_feed: DataFrame, county_feed: DataFrame
    ) -> DataStreamWriter:
        """Join hospital rows to income rows of the same county and delivery that landed within two weeks of them.

        Each batch is joined to the stored rows of its deliveries and the matches are appended. These are batch
        joins, so adaptive query execution splits whichever county is skewed at the time.
        """

        def write_batch(batch: MicroBatch) -> None:
            previous_df = self._paired_rows.read(get_snapshot_dates(batch.rows))
            pairs = income_pairs(previous_df.unionByName(batch.rows), batch.rows).union(
                income_pairs(batch.rows, previous_df)
            )
            # Write the pairs first so that a retried batch is not joined to its own stored rows.
            batch.append(self.income_pairs, pairs)
            batch.append(self._paired_rows, batch.rows)

        income_records = county_feed.filter(
            F.col("attribute") == MEASURE_ATTRIBUTES["median_household_income"]
        )
        incomes = income_records.select(
            *_county_join_columns("county_name", False),
            "fips_code",
            F.col("value").alias("income_text"),
        )
        hospitals = hospital_feed.select(
            *_county_join_columns("county_parish", True), "facility_id"
        )
        combined_df = hospitals.unionByName(incomes, allowMissingColumns=True)
        return self._writer(
            combined_df.dropna(subset=_COUNTY_JOIN_KEYS), self.income_pairs, write_batch
        )

    def _writer(
        self,
        stream: DataFrame,
        target: Table,
        write_batch: Callable[[MicroBatch], None],
    ) -> DataStreamWriter:
        progress = self._table(f"{target.name}_progress", READ_PROGRESS_SCHEMA)

        def write_and_count_late_rows(batch: MicroBatch) -> None:
            write_batch(batch)
            if batch.is_new_to(progress):
                self._count_delayed(batch, target, progress)

        return for_each_batch(
            stream,
            f"{self.warehouse.root}/checkpoints/{target.name}",
            write_and_count_late_rows,
        )

    def _count_delayed(self, batch: MicroBatch, target: Table, progress: Table) -> None:
        landing_time = F.col("insert_timestamp")
        previous_max_time = timestamp_ntz_literal(
            datetime.fromisoformat(progress.mark("newest", "1900-01-01"))
        )
        is_late = landing_time + READ_DELAY < previous_max_time
        max_time, late_count = batch.rows.agg(
            F.greatest(F.max(landing_time), previous_max_time), F.count_if(is_late)
        ).first()
        if late_count:
            with Load(self.warehouse, []) as load, load.step(
                "delayed_rows", target, "I"
            ) as step:
                step.log(
                    "I",
                    "warning",
                    {None: late_count},
                    "rows were read late, and counted all the same",
                )
        progress.append_few(
            [(batch.number, max_time, late_count)],
            {**batch.marks, "newest": str(max_time)},
        )


def income_pairs(hospitals: DataFrame, incomes: DataFrame) -> DataFrame:
    """Join the hospital rows in ``hospitals`` to the income rows in ``incomes``, within ``MAX_JOIN_INTERVAL``."""
    hospital_df = hospitals.filter("is_hospital").selectExpr(
        *_COUNTY_JOIN_KEYS, "facility_id", "insert_timestamp AS hospital_landed"
    )
    income_columns = ("fips_code", "income_text", "insert_timestamp AS income_landed")
    income_df = incomes.filter("NOT is_hospital").selectExpr(
        *_COUNTY_JOIN_KEYS, *income_columns
    )
    within_interval = F.abs(F.col("income_landed") - F.col("hospital_landed")) <= F.lit(
        MAX_JOIN_INTERVAL
    )
    return (
        hospital_df.join(income_df, _COUNTY_JOIN_KEYS)
        .filter(within_interval)
        .select(*INCOME_PAIRS_SCHEMA)
    )


def _county_join_columns(county_column: str, is_hospital: bool) -> list[Column | str]:
    location_columns = F.lower("state_code").alias("state"), F.lower(
        county_column
    ).alias("county")
    return [
        "snapshot_date",
        *location_columns,
        F.lit(is_hospital).alias("is_hospital"),
        "insert_timestamp",
    ]
