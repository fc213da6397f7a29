"""Queries over the archived CSV files in an input data folder."""

from pyspark.sql import DataFrame, SparkSession

from caremart.sources.csv_files import (
    COUNTY_CSV,
    HOSPITAL_CSV,
    HeaderMap,
    compare_headers,
)
from caremart.sources.feed_folder import read_archive
from caremart.sources.inputs import Lookups


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the active header map to diagnose failed loads and detect schema drift."""
    header_map = HeaderMap(Lookups(spark, data_dir).header_map)
    hospital_headers, county_headers = (
        compare_headers(
            read_archive(spark, data_dir, (csv_spec.dataset,)), csv_spec, header_map
        )
        for csv_spec in (HOSPITAL_CSV, COUNTY_CSV)
    )
    return hospital_headers.union(county_headers)
