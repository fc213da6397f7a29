"""Transform hospital register rows into clean staging rows and the SCD Type 3 hospital dimension."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal
from caremart.functions.text import as_count, record_hash, zip_problem
from caremart.operators.grouping import get_max_row_per_key
from caremart.operators.quarantine import get_valid_rows, build_quarantine_rows
from caremart.operators.scd import (
    INSERTED,
    UPDATED,
    build_type3_history,
    with_latest_values,
)
from caremart.operators.shuffles import build_encoding_dictionary, repartition_packed
from caremart.operators.sieve import with_candidate_flag
from caremart.operators.text_rules import TextRules
from caremart.schemas import HOSPITAL_COLUMNS, LOOKUP_SCHEMAS, REGISTER_COLUMNS
from caremart.sources.frames import create_local_df
from caremart.sources.inputs import Lookups

# Quarantine reasons; ZIP code errors take precedence over these.
EMERGENCY_UNMAPPED = "invalid emergency flag value found, unmapped source value"
BIRTHING_UNMAPPED = "invalid birthing friendly designation, unmapped source value"

# Columns that validation and standardization add to a clean row.
STANDARDIZED_COLUMNS = {
    "emergency_flag": "int",
    "birthing_friendly_flag": "int",
    "ownership_group": "string",
    "hospital_type_normalized": "string",
    "record_hash": "string",
}

HASHED_COLUMNS = (
    "facility_id",
    "emergency_flag",
    "birthing_friendly_flag",
    "hospital_overall_rating",
)

# Dimension columns set from a facility's first row and never updated.
DESCRIPTIVE_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "state_code",
    "zip_code",
    "county_name",
)
FIXED_COLUMNS = ("hospital_dim_id", "first_snapshot_date", *DESCRIPTIVE_COLUMNS)

# Current and prior dimension columns. Despite the years in their names, they shift on every change.
TRACKED_COLUMNS = {
    "emergency_flag_2025": "emergency_flag_2024",
    "birthing_friendly_flag_2025": "birthing_friendly_flag_2024",
    "overall_rating_2025": "overall_rating_2024",
}

# The current hospital type, and the current and prior ownership groups.
CLASSIFICATION_COLUMNS = (
    "hospital_type",
    "ownership_group_2025",
    "ownership_group_2024",
)

# Per-delivery classifications that the facts need in addition to the dimension values, with their source text.
DELIVERED_COLUMNS = (
    "hospital_type_normalized",
    "type_wording",
    "ownership_group",
    "hospital_ownership",
)

# Repartitions a DataFrame by the named column without changing its contents.
Shuffle = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class HospitalRules:
    """Lookups and rules for cleaning hospital rows. See ``record_hash`` for ``hash_null_marker``."""

    emergency_map: DataFrame
    birthing_map: DataFrame
    ownership: TextRules
    types: TextRules
    hash_null_marker: str | None = None

    @classmethod
    def from_lookups(cls, lookups: Lookups) -> HospitalRules:
        """Build the rules from the lookup tables."""
        return cls(
            lookups.emergency_map,
            lookups.birthing_map,
            load_ownership_rules(lookups),
            load_type_rules(lookups),
        )

    def accepting(self, entries: Mapping[str, int]) -> HospitalRules:
        """Return a copy of these rules with ``entries`` upserted into both flag maps."""
        added = create_local_df(
            self.emergency_map.sparkSession,
            LOOKUP_SCHEMAS["emergency_map"],
            list(entries.items()),
        )
        emergency, birthing = (
            flag_map.filter(~F.col("source_value").isin(*entries)).unionByName(added)
            for flag_map in (self.emergency_map, self.birthing_map)
        )
        return replace(self, emergency_map=emergency, birthing_map=birthing)


def load_ownership_rules(lookups: Lookups) -> TextRules:
    """Load the ownership rules. Patterns are used as is, so they must be lowercase to match."""
    return TextRules(lookups.ownership_map, "ownership_group", fold_case=False)


def load_type_rules(lookups: Lookups) -> TextRules:
    """Load the case-insensitive hospital type rules."""
    return TextRules(lookups.type_map, "hospital_type", fold_case=True)


def with_mapped_flag(
    rows: DataFrame, source_col: str, flag_map: DataFrame, flag_col: str
) -> DataFrame:
    """Map ``source_col`` to a 0/1 flag by exact match; the flag is null if the value maps to neither."""
    valid_map = flag_map.filter("standardized_flag IN (0, 1)")
    lookup_df = valid_map.selectExpr(
        f"source_value AS {source_col}", f"standardized_flag AS {flag_col}"
    )
    return rows.join(lookup_df, source_col, "left")


def emergency_reject_reason() -> Column:
    """Return a reject reason if the required emergency services value is missing or unmapped."""
    return F.when(F.col("emergency_flag").isNull(), EMERGENCY_UNMAPPED)


def birthing_reject_reason() -> Column:
    """Return a reject reason if the optional birthing designation is present but unmapped."""
    has_designation = F.col("birthing_friendly_designation").isNotNull()
    return F.when(
        has_designation & F.col("birthing_friendly_flag").isNull(), BIRTHING_UNMAPPED
    )


def validate_hospitals(raw_df: DataFrame, rules: HospitalRules) -> DataFrame:
    """Add both service flags and, for rejected rows, the first applicable ``reason``. Supports streaming input."""
    rows = with_mapped_flag(
        raw_df, "emergency_services", rules.emergency_map, "emergency_flag"
    )
    rows = with_mapped_flag(
        rows,
        "birthing_friendly_designation",
        rules.birthing_map,
        "birthing_friendly_flag",
    )
    reason = F.coalesce(
        zip_problem(F.col("zip_code")),
        emergency_reject_reason(),
        birthing_reject_reason(),
    )
    return rows.select(
        *raw_df.columns,
        "emergency_flag",
        "birthing_friendly_flag",
        reason.alias("reason"),
    )


def standardize_hospitals(validated_df: DataFrame, rules: HospitalRules) -> DataFrame:
    """Return the valid rows with their ownership group, normalized type and record hash."""
    clean_df = rules.ownership.classify(
        get_valid_rows(validated_df), "hospital_ownership", "ownership_group"
    )
    clean_df = rules.types.classify(
        clean_df, "hospital_type", "hospital_type_normalized"
    )
    return clean_df.withColumn("record_hash", hospital_hash(rules))


def hospital_hash(rules: HospitalRules) -> Column:
    """Return the hash of the values that the dimension tracks."""
    return record_hash(*HASHED_COLUMNS, null_marker=rules.hash_null_marker)


def default_clean_hash() -> Column:
    """Return the record hash of a clean row under the default rules."""
    return record_hash(*HASHED_COLUMNS)


def default_member_hash(*rating_cols: str) -> Column:
    """Recompute ``default_clean_hash`` from a dimension row.

    The hashes match if the source rating was a plain number or is available in one of ``rating_cols``.
    """
    flags = (
        F.col(name).cast("int")
        for name in ("emergency_flag_2025", "birthing_friendly_flag_2025")
    )
    return record_hash(
        "facility_id",
        *flags,
        F.coalesce(*rating_cols, F.col("overall_rating_2025").cast("string")),
    )


def build_hospital_quarantine_rows(
    validated_df: DataFrame, created_at: Column
) -> DataFrame:
    """Return the rejected rows, with all their columns, in the quarantine table's format."""
    return build_quarantine_rows(
        mask_unvalidated_flags(validated_df), validated_df.columns, created_at
    )


def mask_unvalidated_flags(rejected_df: DataFrame) -> DataFrame:
    """Null out each flag unless its check passed before the row was rejected."""
    emergency = F.when(F.col("reason") == BIRTHING_UNMAPPED, F.col("emergency_flag"))
    birthing = F.lit(None).cast("int")
    return rejected_df.withColumns(
        {"emergency_flag": emergency, "birthing_friendly_flag": birthing}
    )


def clean_hospitals(raw_df: DataFrame, rules: HospitalRules) -> DataFrame:
    """Return the register rows that pass validation, with all derived columns."""
    return standardize_hospitals(validate_hospitals(raw_df, rules), rules)


def deduplicate_per_delivery(
    clean_df: DataFrame, with_quality: bool = False, sift: bool = True
) -> DataFrame:
    """Keep the latest row per facility and delivery, and parse its rating. ``copies`` counts the input rows.

    Ties are broken by the greatest hash, then the greatest values in register column order. The quality columns
    come last in that order, so excluding them from the shuffle does not affect the other columns.
    With ``sift``, only duplicate rows are shuffled; without it, ``clean_df`` is scanned only once.
    """
    register_cols = REGISTER_COLUMNS if with_quality else HOSPITAL_COLUMNS
    keyed_df = clean_df.filter("facility_id IS NOT NULL")
    latest_df = get_max_row_per_key(
        keyed_df.select(
            "snapshot_date", "insert_timestamp", *register_cols, *STANDARDIZED_COLUMNS
        ),
        keys=["facility_id", "snapshot_date"],
        order=["insert_timestamp", "record_hash", *register_cols[1:]],
        count_as="copies",
        sift=sift,
    )
    return latest_df.withColumn(
        "overall_rating", as_count(F.col("hospital_overall_rating"))
    )


def dimension_values() -> dict[str, Column]:
    """Return expressions that derive the descriptive and current dimension columns from a clean row."""
    return {
        "hospital_name": F.col("facility_name"),
        "address": F.col("address"),
        "city": F.col("city_town"),
        "state_code": F.substring("state_code", 1, 2),
        "zip_code": F.col("zip_code"),
        "county_name": F.col("county_parish"),
        "emergency_flag_2025": F.col("emergency_flag") == 1,
        "birthing_friendly_flag_2025": F.col("birthing_friendly_flag") == 1,
        "overall_rating_2025": as_count(F.col("hospital_overall_rating")),
    }


def nullify_redundant_descriptions(
    incoming_df: DataFrame, first_seen_df: DataFrame
) -> DataFrame:
    """Null out names and addresses in rows that cannot set them, to avoid shuffling them with every delivery.

    ``first_seen_df`` must hold the ``facility_id`` and ``first_snapshot_date`` of every facility new to the dimension.
    """
    hashes_df = first_seen_df.select(
        F.xxhash64("facility_id", "first_snapshot_date").alias("hash")
    )
    flagged_df = with_candidate_flag(
        incoming_df, F.xxhash64("facility_id", "snapshot_date"), hashes_df, "_first"
    )
    text_cols = (
        "facility_name",
        "address",
        "city_town",
        "state_code",
        "zip_code",
        "county_parish",
    )
    return flagged_df.withColumns(
        {name: F.when(F.col("_first"), F.col(name)) for name in text_cols}
    ).drop("_first")


def build_encoded_shuffle(stored_df: DataFrame, df: DataFrame) -> Shuffle:
    """Build a dictionary-encoded shuffle for merging many clean deliveries in ``df`` into full ``stored_df`` rows.

    Most register rows repeat a few strings, and only first and stored rows populate the other text columns.
    Spark cannot prune the packed columns.
    """
    codes = build_encoding_dictionary(
        df.withColumnRenamed("hospital_type", "type_wording").select(*DELIVERED_COLUMNS)
    )
    sparse_groups = [
        ("hospital_dim_id", *TRACKED_COLUMNS.values(), *CLASSIFICATION_COLUMNS),
        DESCRIPTIVE_COLUMNS,
    ]
    row_count = stored_df.select().union(df.select()).count()
    return partial(
        repartition_packed, book=codes, sparse=sparse_groups, row_count=row_count
    )


def hospital_history(
    dim_df: DataFrame | None, incoming_df: DataFrame, shuffle: Shuffle | None = None
) -> DataFrame:
    """Return each hospital's dimension row after applying each of its ``deduplicate_per_delivery`` rows."""
    batch_df = _to_dimension_rows(incoming_df).withColumns(
        {
            "first_snapshot_date": F.col("snapshot_date"),
            "hospital_dim_id": F.lit(None).cast("bigint"),
        }
    )
    repartition = partial(by_facility, shuffle=shuffle)
    return build_type3_history(
        dim_df, batch_df, "facility_id", FIXED_COLUMNS, TRACKED_COLUMNS, repartition
    )


def build_next_snapshot(
    stored_df: DataFrame, incoming_df: DataFrame, keys_df: DataFrame, day: date
) -> DataFrame:
    """Upsert one day's ``deduplicate_per_delivery`` rows and return the full hospital snapshot.

    ``keys_df`` must provide surrogate keys for all hospitals not in ``stored_df``.

    Equivalent to ``hospital_history`` plus ``with_classifications`` for a single delivery. Each hospital then has at
    most two rows, so one join replaces their five window passes.
    """
    keys_df = keys_df.select("facility_id", "hospital_dim_id")
    source_df = by_facility(_to_dimension_rows(incoming_df).drop("snapshot_date")).join(
        keys_df, "facility_id", "left"
    )
    source_df = source_df.withColumns(
        {"first_snapshot_date": date_literal(day), "delivered": F.lit(True)}
    )
    target_df = by_facility(stored_df).withColumn("known", F.lit(True))
    joined_df = target_df.alias("old").join(
        source_df.alias("new"), "facility_id", "full"
    )

    def update_if(condition: str, new_value: str, name: str) -> str:
        return f"if({condition}, {new_value}, old.{name}) AS {name}"

    change = f"CASE WHEN known IS NULL THEN '{INSERTED}' WHEN old.record_hash <> new.record_hash THEN '{UPDATED}' END"
    ownership_changed = (
        "delivered AND old.ownership_group_2025 IS DISTINCT FROM new.ownership_group"
    )
    return joined_df.withColumn("change", F.expr(change)).selectExpr(
        "facility_id",
        *(update_if("known IS NULL", f"new.{name}", name) for name in FIXED_COLUMNS),
        *(
            update_if("change IS NOT NULL", f"new.{name}", name)
            for name in (*TRACKED_COLUMNS, "record_hash")
        ),
        *(
            update_if(f"change = '{UPDATED}'", f"old.{name}", prior)
            for name, prior in TRACKED_COLUMNS.items()
        ),
        update_if("delivered", "new.hospital_type_normalized", "hospital_type"),
        update_if("delivered", "new.ownership_group", "ownership_group_2025"),
        update_if(
            ownership_changed, "old.ownership_group_2025", "ownership_group_2024"
        ),
        "delivered",
        *DELIVERED_COLUMNS,
        "change",
        f"DATE'{day}' AS snapshot_date",
    )


def _to_dimension_rows(incoming_df: DataFrame) -> DataFrame:
    return incoming_df.withColumnRenamed("hospital_type", "type_wording").select(
        "snapshot_date",
        "facility_id",
        "record_hash",
        "hospital_overall_rating",
        *DELIVERED_COLUMNS,
        *(value.alias(name) for name, value in dimension_values().items()),
    )


def by_facility(rows: DataFrame, shuffle: Shuffle | None = None) -> DataFrame:
    """Repartition dimension rows by facility, minimizing shuffle size.

    The record hash is a third of a compressed row, so it is shuffled only when it cannot be recomputed from the
    row. The raw ``hospital_overall_rating``, if present, is used to recompute it and is then dropped.
    """
    default_hash = default_member_hash(*{"hospital_overall_rating"} & {*rows.columns})
    # Rows compress better when low-cardinality columns are grouped ahead of the free-text columns.
    free_text_cols = (
        "zip_code",
        "facility_id",
        "county_name",
        "city",
        "address",
        "hospital_name",
        "record_hash",
    )
    leading_cols = sorted(
        (dtype == "string", name)
        for name, dtype in rows.dtypes
        if name not in free_text_cols
    )
    compact_df = rows.withColumn(
        "record_hash", F.nullif(F.col("record_hash"), default_hash)
    )
    compact_df = compact_df.select(*(name for _, name in leading_cols), *free_text_cols)
    shuffled_df = (
        shuffle(compact_df, "facility_id")
        if shuffle
        else compact_df.repartition("facility_id")
    )
    restored_df = shuffled_df.withColumn(
        "record_hash", F.coalesce("record_hash", default_hash)
    )
    return restored_df.select(
        [name for name in rows.columns if name != "hospital_overall_rating"]
    )


def recompute_classifications(
    snapshots_df: DataFrame, prior_df: DataFrame, end_date: date
) -> DataFrame:
    """Rerun ``with_classifications`` on the stored snapshots through the latest, dated ``end_date``.

    ``prior_df`` holds the dimension members before those snapshots. Descriptive columns are identical across
    snapshots and the latest contains every member, so only its descriptive values are shuffled.
    """
    fixed_cols = ("hospital_dim_id", *DESCRIPTIVE_COLUMNS)
    is_latest = F.col("snapshot_date") == date_literal(end_date)
    history_df = snapshots_df.drop(*CLASSIFICATION_COLUMNS).unionByName(
        prior_df.select("facility_id", *CLASSIFICATION_COLUMNS),
        allowMissingColumns=True,
    )
    history_df = by_facility(
        history_df.withColumns(
            {name: F.when(is_latest, F.col(name)) for name in fixed_cols}
        )
    )
    facility_window = Window.partitionBy("facility_id").orderBy("snapshot_date")
    unbounded_window = facility_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    backfilled_df = history_df.withColumns(
        {name: F.last(name).over(unbounded_window) for name in fixed_cols}
    )
    return with_classifications(backfilled_df).filter("snapshot_date IS NOT NULL")


def with_classifications(history_df: DataFrame) -> DataFrame:
    """Fill ``CLASSIFICATION_COLUMNS`` from each facility's stored row and its rows flagged as ``delivered``."""
    cols = {
        "hospital_type": "hospital_type_normalized",
        "ownership_group_2025": "ownership_group",
    }
    return with_latest_values(
        history_df,
        "facility_id",
        cols,
        priors={"ownership_group_2025": "ownership_group_2024"},
    )
