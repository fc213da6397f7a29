"""Helpers for moving small, bounded sets of rows between Python and Spark."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from caremart.schemas import Schema


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan, so reading it starts no Python worker."""
    if not rows:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
    string_columns = {
        name: pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        for name, values in zip(schema, zip(*rows, strict=True), strict=True)
    }
    return conform_to_schema(
        spark.createDataFrame(pa.table(string_columns)), schema
    ).coalesce(1)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{description}: more than {limit} rows")
    return rows
