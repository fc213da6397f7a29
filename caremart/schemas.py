"""Feed and lookup schemas. A schema is an ordered mapping of column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def string_schema(names: Iterable[str]) -> dict[str, str]:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


# Hospital register columns used to build the dimension and fact tables.
HOSPITAL_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state_code",
    "zip_code",
    "county_parish",
    "telephone_number",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "birthing_friendly_designation",
    "hospital_overall_rating",
)

# The register's quality measure groups. Only the first three are compared with a national benchmark.
COMPARED_GROUPS = ("mort", "safety", "readm")
COUNTED_GROUPS = ("pt_exp", "te")
OUTCOMES = ("better", "no_different", "worse")
QUALITY_COLUMNS = (
    "rating_footnote",
    *(
        f"{group}_{suffix}"
        for group in COMPARED_GROUPS
        for suffix in ("group_count", "facility_count", *OUTCOMES, "footnote")
    ),
    *(
        f"{group}_{suffix}"
        for group in COUNTED_GROUPS
        for suffix in ("group_count", "facility_count", "footnote")
    ),
)
REGISTER_COLUMNS = (*HOSPITAL_COLUMNS, *QUALITY_COLUMNS)

PLACE_COLUMNS = ("fips_code", "state_code", "county_name")
COUNTY_COLUMNS = (*PLACE_COLUMNS, "attribute", "value")

# The four county measures: the source attribute of each, and its data type after cleaning.
MEASURE_ATTRIBUTES = {
    "median_household_income": "Median_HH_Inc_ACS",
    "poverty_rate": "Poverty_Rate_ACS",
    "poverty_rate_0_17": "Poverty_Rate_0_17_ACS",
    "deep_poverty_rate": "Deep_Pov_All",
}
MEASURE_TYPES = {
    "median_household_income": "decimal(12,2)",
    "poverty_rate": "decimal(6,4)",
    "poverty_rate_0_17": "decimal(6,4)",
    "deep_poverty_rate": "decimal(6,4)",
}
MEASURES = tuple(MEASURE_TYPES)

LINEAGE_SCHEMA = {
    "snapshot_date": "date",
    "source_file": "string",
    "insert_timestamp": "timestamp_ntz",
}
PROCESSING_SCHEMA = {"processed_flag": "int", "processed_date": "timestamp_ntz"}

HOSPITAL_FEED_SCHEMA = {**string_schema(REGISTER_COLUMNS), **LINEAGE_SCHEMA}
COUNTY_LANDING_SCHEMA = {
    **string_schema(COUNTY_COLUMNS),
    **LINEAGE_SCHEMA,
    **PROCESSING_SCHEMA,
}
FEED_FILES_SCHEMA = {
    "file_name": "string",
    "dataset": "string",
    "snapshot_date": "date",
    "received_at": "timestamp_ntz",
    "content": "binary",
}

LOOKUP_SCHEMAS = {
    "header_map": {
        "id": "bigint",
        **string_schema(["target_table", "source_column", "target_column"]),
        "is_active": "boolean",
    },
    "emergency_map": {"source_value": "string", "standardized_flag": "int"},
    "birthing_map": {"source_value": "string", "standardized_flag": "int"},
    "ownership_map": {
        "priority": "bigint",
        "match_text": "string",
        "ownership_group": "string",
    },
    "type_map": {
        "priority": "bigint",
        "match_text": "string",
        "hospital_type": "string",
    },
    "state_map": string_schema(
        ["state_code", "state_name", "census_region", "current_flag"]
    ),
    "state_population": {
        "state_code": "string",
        "snapshot_date": "date",
        "population": "bigint",
    },
}

INPUT_SCHEMAS = {
    "hospital_feed": HOSPITAL_FEED_SCHEMA,
    "county_dock": COUNTY_LANDING_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    **LOOKUP_SCHEMAS,
}
