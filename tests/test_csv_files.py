"""Tests for CSV ingestion. The malformed files are synthetic and exercise each parsing rule."""

import os
import random
from collections import defaultdict
from datetime import datetime

import pytest

from caremart.session import session_settings
from caremart.sources.csv_files import (
    HeaderMap,
    file_outcomes,
    extract_records,
    parse_files,
)
from caremart.sources.feed_folder import read_feed_folder
from caremart.sources.inputs import Lookups
from caremart.sources.queries import header_mapping
from caremart.streaming.queries import stream_file_ingest
from caremart.warehouse import queries
from tests.building import (
    DAY_1,
    DAY_2,
    to_csv_bytes,
    write_feed_file,
    make_feed_file_row,
    make_hospital_row,
    read_inputs,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.plain_csv import FORMATS, read_dataset, read_file, parse_records

COUNTY_HEADER = b"FIPS,State,County,Attribute,Value\r\n"


def generate_edge_case_hospitals(count: int) -> list[dict]:
    rng = random.Random(count)
    fragments = ["a", ",", '"', "\n", "\r\n", "\\", " ", "é", "🏥", "NULL", '""']
    return [
        make_hospital_row(
            f"{i:04}",
            facility_name="".join(rng.choices(fragments, k=rng.randrange(40))),
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, medium_dir) -> str:
    """Create an input directory with the sample files plus an edge-case file for each parsing rule."""
    valid_csv = to_csv_bytes("hospital", generate_edge_case_hospitals(30))
    files = [
        make_feed_file_row("marked.csv", "hospital", b"\xef\xbb\xbf\r\n" + valid_csv),
        make_feed_file_row(
            "_hidden?/a b+c%41.csv.gz",
            "hospital",
            valid_csv.rstrip() + b"\n\n0099,SHORT\n \n" + b'""',
        ),
        make_feed_file_row("too long.csv", "hospital", valid_csv + b"," * 13),
        make_feed_file_row(
            "renamed.csv", "hospital", valid_csv.replace(b"ZIP Code", b"Zip code")
        ),
        make_feed_file_row("nothing.csv", "hospital", b"\xef\xbb\xbf"),
        make_feed_file_row("no bytes.csv", "hospital", b""),
        make_feed_file_row("header only.csv", "county", COUNTY_HEADER, DAY_2),
        make_feed_file_row("blank.csv", "county", b"\r\n\r\n", DAY_2),
        make_feed_file_row(
            "mixed.csv",
            "county",
            b'Value,"Note, long",FIPS,State,County,Attribute,FIPS\r\n'
            b'"N/A",5" pipe,01001,AL,Pe\xf1as,POVALL,second\r\n1,,2,AL,Skipped,POVALL,,\r\n 7 ,,3',
            DAY_2,
        ),
        make_feed_file_row("other.csv", "pharmacy", b"Licence Number\n1"),
    ]
    tables = read_inputs(medium_dir)
    folder = tmp_path_factory.mktemp("files")
    return write_inputs(
        folder, feed_files=tables["feed_files"] + files, header_map=tables["header_map"]
    )


@pytest.fixture(scope="module")
def tables(awkward_dir) -> dict:
    tables = read_inputs(awkward_dir)
    return tables | {
        "feed_files": [
            file for file in tables["feed_files"] if file["dataset"] in FORMATS
        ]
    }


@pytest.mark.parametrize(
    ("query", "dataset"),
    [(queries.csv_ingest, "hospital"), (queries.csv_ingest_tolerant, "county")],
)
def test_records_match_reference_reader(spark, awkward_dir, tables, query, dataset):
    columns = ("source_file", "snapshot_date", *FORMATS[dataset].columns)
    expected = (
        [row[name] for name in columns] for row in read_dataset(tables, dataset)
    )
    assert_same_rows(query(spark, awkward_dir).collect(), expected)


def test_bulk_load_logs_every_file_and_retains_only_latest_hospital_snapshot(
    spark, awkward_dir, tables
):
    latest_date = max(file["snapshot_date"] for file in tables["feed_files"])
    expected = []
    for file in tables["feed_files"]:
        name = file["file_name"]
        dataset = file["dataset"]
        snapshot_date = file["snapshot_date"]
        rows = read_file(file, tables["header_map"])
        outcome = ("E", "error", 0) if rows is None else ("I", "success", len(rows))
        retained_count = (
            outcome[2] if dataset == "county" or snapshot_date == latest_date else 0
        )
        expected.append(
            (
                name,
                dataset,
                snapshot_date,
                f"insert {name} into {dataset}",
                *outcome,
                retained_count,
            )
        )
    log_df = queries.staging_bulk_load(spark, awkward_dir)
    assert_same_rows(log_df.drop("message").collect(), expected)

    messages = dict(collect_sorted_rows(log_df, "file_name", "message"))
    assert messages["renamed.csv"] == "missing columns: ZIP Code"
    assert messages["too long.csv"] == "a record has more fields than the header"
    assert (
        messages["blank.csv"]
        == messages["nothing.csv"]
        == messages["no bytes.csv"]
        == "the file is empty"
    )


def test_county_staging_retains_all_snapshots(spark, awkward_dir, tables):
    expected = (row.values() for row in read_dataset(tables, "county"))
    assert_same_rows(queries.staging_append(spark, awkward_dir).collect(), expected)


def test_hospital_staging_retains_only_latest_snapshot(spark, small_dir):
    rows = read_dataset(read_inputs(small_dir), "hospital")
    latest_date = max(row["snapshot_date"] for row in rows)
    expected = (row.values() for row in rows if row["snapshot_date"] == latest_date)
    assert_same_rows(queries.staging_reload(spark, small_dir).collect(), expected)


def test_stream_ingests_each_record_exactly_once(spark, awkward_dir, tables):
    groups = defaultdict(list)
    for dataset in FORMATS:
        for row in read_dataset(tables, dataset):
            groups[dataset, row["snapshot_date"], row["state_code"]].append(row)
    expected = [
        (
            *key,
            len(rows),
            len({row["source_file"] for row in rows}),
            max(r["insert_timestamp"] for r in rows),
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(stream_file_ingest(spark, awkward_dir).collect(), expected)


def test_headers_are_checked_against_active_mappings(spark, awkward_dir, tables):
    expected = []
    for file in tables["feed_files"]:
        header = next(iter(parse_records(file)), [])
        target_by_source = {
            row["source_column"]: row["target_column"]
            for row in tables["header_map"]
            if row["is_active"] and row["target_table"] == file["dataset"]
        }
        for name in {*header, *target_by_source}:
            status = (
                "missing"
                if name not in header
                else "mapped" if name in target_by_source else "ignored"
            )
            position = header.index(name) + 1 if name in header else None
            expected.append(
                (file["file_name"], name, status, position, target_by_source.get(name))
            )
    assert_same_rows(header_mapping(spark, awkward_dir).collect(), expected)


def test_latest_mapping_takes_precedence_and_unmapped_columns_are_null(spark, tmp_path):
    header_map = [
        (1, "county", "Old", "fips_code", True),
        (2, "county", "Code", "fips_code", True),
        (3, "county", "Name", "county_name", False),
    ]
    files = [make_feed_file_row("a.csv", "county", b"Name,Code\nAlder,01001")]
    data_dir = write_inputs(tmp_path, header_map=header_map, feed_files=files)
    records_df = queries.csv_ingest_tolerant(spark, data_dir)
    assert collect_sorted_rows(records_df, "fips_code", "county_name") == [
        ("01001", None)
    ]


def test_feed_folder_uses_mtime_as_received_at_and_rejects_invalid_utf8(
    spark, tmp_path, empty_dir
):
    path = write_feed_file(
        tmp_path, DAY_1, "hospital", "50%+.csv", to_csv_bytes("hospital", []) + b"\xff"
    )
    os.utime(path, (0, 1_714_600_000))
    header_map = HeaderMap(Lookups(spark, empty_dir).header_map)
    parsed_df = parse_files(
        read_feed_folder(spark, tmp_path, "hospital"), FORMATS["hospital"], header_map
    )
    assert collect_sorted_rows(
        file_outcomes(parsed_df), "file_name", "received_at", "error"
    ) == [("50%+.csv", datetime(2024, 5, 1, 21, 46, 40), "not valid UTF-8")]


@pytest.mark.parametrize("piece_bytes", [23, 1_000])
def test_large_files_are_read_in_chunks_and_fail_atomically(
    spark, tmp_path, empty_dir, piece_bytes
):
    large_csv = b"\xef\xbb\xbf" + to_csv_bytes(
        "hospital", generate_edge_case_hospitals(200)
    )
    contents = {
        "large file.csv": large_csv.rstrip(),
        "spoilt at the end.csv": large_csv + b"," * 13,
        "small.csv": to_csv_bytes("hospital", generate_edge_case_hospitals(3)),
    }
    for name, content in contents.items():
        write_feed_file(tmp_path, DAY_1, "hospital", name, content)
    files = read_feed_folder(spark, tmp_path, "hospital", DAY_1, large_bytes=5_000)
    csv_format = FORMATS["hospital"]
    header_map = HeaderMap(Lookups(spark, empty_dir).header_map)
    parsed_df = parse_files(files, csv_format, header_map, piece_bytes)

    archived_files = [
        make_feed_file_row(name, "hospital", content)
        for name, content in contents.items()
    ]
    expected = read_dataset(
        read_inputs(empty_dir) | {"feed_files": archived_files}, "hospital"
    )
    assert parsed_df.count() > 40
    assert_same_rows(
        extract_records(parsed_df, csv_format).select(*csv_format.columns).collect(),
        ([row[name] for name in csv_format.columns] for row in expected),
    )
    assert collect_sorted_rows(
        file_outcomes(parsed_df), "file_name", "record_count"
    ) == [
        ("large file.csv", 200),
        ("small.csv", 3),
        ("spoilt at the end.csv", 0),
    ]


# Each entry is (raw CSV line, expected county name, expected value).
EDGE_CASE_LINES = [
    (b'1,AL,5" North,POVALL,1\r\n', '5" North', "1"),
    (b'2,AL,"Suite\n2",POVALL,2\n\n', "Suite\n2", "2"),
    (b"3,AL,Al\rder,POVALL,3\r\r\n", "Al\rder", "3\r"),
    (
        b'4,AL,"a ""b"",\r\n\r\n9,AL,c,POVALL,9\r\n",POVALL,"\n4"\r\n',
        'a "b",\r\n\r\n9,AL,c,POVALL,9\r\n',
        "\n4",
    ),
    (b'5,AL,"Pe\xf1as" 7" wide,POVALL,5"\n', '"Peñas" 7" wide', '5"'),
    (b'"\n",AL,"""",POVALL,""\n', '"', None),
]


@pytest.mark.parametrize(
    ("large_bytes", "piece_bytes", "split_bytes"),
    [(9999, 1, 9999), (0, 1, 97), (0, 300, 9999)],
)
def test_rows_and_outcomes_are_independent_of_split_boundaries(
    spark, tmp_path, empty_dir, large_bytes, piece_bytes, split_bytes
):
    header = b'\r\n\n"Long\nnote",' + COUNTY_HEADER
    body = b"".join(b"," + line for line, _, _ in EDGE_CASE_LINES) * 8
    contents = {
        "awkward +%41.csv": header + body.rstrip(),
        "blank.csv": b"\r\n\n",
        "header.csv": header,
        "marked.csv": b"\xef\xbb\xbf" + COUNTY_HEADER,
        "unclosed.csv": COUNTY_HEADER
        + b'1,AL,A,POVALL,1\n2,AL,"B\n'
        + b"3,AL,C,POVALL,3\n" * 9,
    }
    for name, content in contents.items():
        write_feed_file(tmp_path, DAY_1, "county", name, content)
    csv_format = FORMATS["county"]
    header_map = HeaderMap(Lookups(spark, empty_dir).header_map)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        files = read_feed_folder(spark, tmp_path, "county", DAY_1, large_bytes)
        parsed_df = parse_files(files, csv_format, header_map, piece_bytes)

    records = (
        extract_records(parsed_df, csv_format).select("county_name", "value").collect()
    )
    assert_same_rows(records, [line[1:] for line in EDGE_CASE_LINES] * 8)
    assert collect_sorted_rows(
        file_outcomes(parsed_df), "file_name", "error", "record_count"
    ) == [
        ("awkward +%41.csv", None, 48),
        ("blank.csv", "the file is empty", 0),
        ("header.csv", None, 0),
        ("marked.csv", "missing columns: FIPS", 0),
        ("unclosed.csv", "a quoted field is never closed", 0),
    ]
    if not large_bytes:
        assert max(collect_sorted_rows(parsed_df, "record_count")) <= (
            12,
        ), "a stray quote must not make one huge piece"
