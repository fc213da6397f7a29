"""Reference implementation of the parsing rules, built on Python's csv module, for validating the Spark reader."""

import csv
import io
import re

from caremart.sources.csv_files import COUNTY_CSV, HOSPITAL_CSV

FORMATS = {"hospital": HOSPITAL_CSV, "county": COUNTY_CSV}
# Tokens parsed as null. Deliberately duplicated here so that tests catch changes in the library.
NULL_TOKENS = {
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
}
# Placeholder for a lone CR, which Python's reader would otherwise treat as a record terminator.
_LONE_CR = "\ue000"


def parse_records(file: dict) -> list[list[str]]:
    """Parse an archived file into its header and records."""
    text = file["content"].decode(
        "utf-8-sig" if file["dataset"] == "hospital" else "latin-1"
    )
    records = csv.reader(
        io.StringIO(re.sub(r"\r(?!\n|\Z)", _LONE_CR, text), newline="")
    )
    return [
        [field.replace(_LONE_CR, "\r") for field in fields]
        for fields in records
        if fields
    ]


def read_file(file: dict, header_map: list[dict]) -> list[dict] | None:
    """Return the rows ingested from an archived file, or ``None`` if it fails validation."""
    csv_format = FORMATS[file["dataset"]]
    source_by_target = {
        row["target_column"]: row["source_column"]
        for row in sorted(header_map, key=lambda row: row["id"])
        if row["is_active"] and row["target_table"] == csv_format.dataset
    }
    header, *records = parse_records(file) or [None]
    if header is None or not set(source_by_target.values()) <= set(header):
        return None
    if csv_format.strict and any(len(record) > len(header) for record in records):
        return None
    lineage = {
        "snapshot_date": file["snapshot_date"],
        "source_file": file["file_name"],
        "insert_timestamp": file["received_at"],
        "processed_flag": 0,
        "processed_date": None,
    }
    rows = []
    for record in records:
        if len(record) <= len(header):
            cells = {
                position: cell
                for position, cell in enumerate(record)
                if cell not in NULL_TOKENS
            }
            rows.append(
                {
                    name: cells.get(header.index(source_by_target[name]))
                    for name in csv_format.columns
                }
                | lineage
            )
    return rows


def read_dataset(tables: dict[str, list[dict]], dataset: str) -> list[dict]:
    """Return the rows ingested from all archived files of a dataset."""
    files = (file for file in tables["feed_files"] if file["dataset"] == dataset)
    return [
        row for file in files for row in read_file(file, tables["header_map"]) or []
    ]
