"""Quarantine rejected rows as JSON and restore them losslessly."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.schemas import Schema, to_ddl

# By default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated_df.filter("reason IS NULL").drop("reason")


def build_quarantine_rows(
    validated_df: DataFrame, payload_cols: Iterable[str], created_at: Column
) -> DataFrame:
    """Convert rejected rows to quarantine records with an id, a JSON payload and the rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        F.expr("uuid()").alias("id"),
        "snapshot_date",
        pack_payload(payload_cols).alias("row_data"),
        "reason",
        created_at.alias("created_at"),
    )


def pack_payload(columns: Iterable[str]) -> Column:
    """Serialize the columns as one JSON object."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


def unpack_payload(quarantine_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the payload fields in ``schema`` into columns, skipping those already in ``quarantine_df``."""
    payload_schema = {
        name: data_type
        for name, data_type in schema.items()
        if name not in quarantine_df.columns
    }
    parsed_df = quarantine_df.withColumn(
        "_payload",
        F.from_json("row_data", to_ddl(payload_schema), _LOSSLESS_JSON_OPTIONS),
    )
    return parsed_df.select(*quarantine_df.columns, "_payload.*")
