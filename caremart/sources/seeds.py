"""Seed lookup data for the public United States hospital registry and county income tables."""

from pyspark.sql import SparkSession

from caremart.schemas import LOOKUP_SCHEMAS
from caremart.sources.frames import create_local_df
from caremart.sources.inputs import input_path

# Mapping from CSV header to target column for each dataset.
HEADER_MAPPINGS = {
    "hospital": {
        "Facility ID": "facility_id",
        "Facility Name": "facility_name",
        "Address": "address",
        "City/Town": "city_town",
        "State": "state_code",
        "ZIP Code": "zip_code",
        "County/Parish": "county_parish",
        "Telephone Number": "telephone_number",
        "Hospital Type": "hospital_type",
        "Hospital Ownership": "hospital_ownership",
        "Emergency Services": "emergency_services",
        "Meets criteria for birthing friendly designation": "birthing_friendly_designation",
        "Hospital overall rating": "hospital_overall_rating",
    },
    "county": {
        "FIPS": "fips_code",
        "State": "state_code",
        "County": "county_name",
        "Attribute": "attribute",
        "Value": "value",
    },
}

FLAG_MAPPINGS = {"Yes": 1, "No": 0, "Y": 1, "N": 0}

# Text patterns and their labels, highest priority first.
OWNERSHIP_RULES = {
    "non-profit": "NON_PROFIT",
    "for-profit": "FOR_PROFIT",
    "proprietary": "FOR_PROFIT",
    "government": "GOVERNMENT",
}
TYPE_RULES = {"Acute Care": "ACUTE_CARE", "Critical Access": "CRITICAL_ACCESS"}

# The fifty states and the District of Columbia, by census region.
STATES = {
    "Northeast": "CT Connecticut, ME Maine, MA Massachusetts, NH New Hampshire, NJ New Jersey, NY New York, "
    "PA Pennsylvania, RI Rhode Island, VT Vermont",
    "Midwest": "IL Illinois, IN Indiana, IA Iowa, KS Kansas, MI Michigan, MN Minnesota, MO Missouri, "
    "NE Nebraska, ND North Dakota, OH Ohio, SD South Dakota, WI Wisconsin",
    "South": "AL Alabama, AR Arkansas, DE Delaware, DC District of Columbia, FL Florida, GA Georgia, "
    "KY Kentucky, LA Louisiana, MD Maryland, MS Mississippi, NC North Carolina, OK Oklahoma, "
    "SC South Carolina, TN Tennessee, TX Texas, VA Virginia, WV West Virginia",
    "West": "AK Alaska, AZ Arizona, CA California, CO Colorado, HI Hawaii, ID Idaho, MT Montana, NV Nevada, "
    "NM New Mexico, OR Oregon, UT Utah, WA Washington, WY Wyoming",
}


def build_seed_lookups() -> dict[str, list[tuple]]:
    """Return the seed rows for each lookup table. Populations vary by delivery and must be supplied by the user."""
    headers = (
        (dataset, *pair, True)
        for dataset, mapping in HEADER_MAPPINGS.items()
        for pair in mapping.items()
    )
    return {
        "header_map": [(row_id, *row) for row_id, row in enumerate(headers, 1)],
        "emergency_map": list(FLAG_MAPPINGS.items()),
        "birthing_map": list(FLAG_MAPPINGS.items()),
        "ownership_map": [
            (10 * rank, *rule) for rank, rule in enumerate(OWNERSHIP_RULES.items(), 1)
        ],
        "type_map": [
            (10 * rank, *rule) for rank, rule in enumerate(TYPE_RULES.items(), 1)
        ],
        "state_map": [
            (*state.split(" ", 1), region, "Y")
            for region, states in STATES.items()
            for state in states.split(", ")
        ],
        "state_population": [],
    }


def write_seed_lookups(spark: SparkSession, data_dir: str) -> None:
    """Write any lookup tables missing from ``data_dir``, leaving existing tables unchanged."""
    for table, rows in build_seed_lookups().items():
        create_local_df(spark, LOOKUP_SCHEMAS[table], rows).write.mode(
            "ignore"
        ).parquet(input_path(data_dir, table))
