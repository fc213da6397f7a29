"""Builders for small test input tables. All names, addresses, numbers and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caremart.schemas import (
    COMPARED_GROUPS,
    INPUT_SCHEMAS,
    MEASURE_ATTRIBUTES,
    OUTCOMES,
)
from caremart.sources.seeds import HEADER_MAPPINGS, build_seed_lookups

DAY_1 = date(2024, 4, 30)
DAY_2 = date(2024, 8, 31)
DAY_3 = date(2024, 12, 31)
DAY_4 = date(2025, 4, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def landed(day: date, days_later: float = 1) -> datetime:
    """Return an ingestion timestamp ``days_later`` days after the snapshot date."""
    return datetime.combine(day, time()) + timedelta(days=days_later)


def make_hospital_row(facility_id: str | None, day: date = DAY_1, **overrides) -> dict:
    """Build a valid hospital feed row located in the default county of ``make_county_rows()``."""
    return {
        "facility_id": facility_id,
        "facility_name": f"HOSPITAL {facility_id}",
        "address": f"{facility_id} MAIN STREET",
        "city_town": "MILLTOWN",
        "state_code": "AL",
        "zip_code": "01234",
        "county_parish": "ALDER",
        "hospital_type": "Acute Care Hospitals",
        "hospital_ownership": "Voluntary non-profit",
        "emergency_services": "Yes",
        "birthing_friendly_designation": "Yes",
        "hospital_overall_rating": "4",
        "snapshot_date": day,
        "source_file": "hospitals.csv",
        "insert_timestamp": landed(day),
        **overrides,
    }


def make_county_rows(
    fips_code: str | None,
    day: date = DAY_1,
    figures: Sequence[str | None] = ("40000", "25", "30", "12"),
    **overrides,
) -> list[dict]:
    """Build one ``county_dock`` row per given measure, in order: income, poverty, child poverty, deep poverty."""
    return [
        {
            "fips_code": fips_code,
            "state_code": "AL",
            "county_name": "Alder",
            "attribute": attribute,
            "value": value,
            "snapshot_date": day,
            "source_file": "counties.csv",
            "insert_timestamp": landed(day),
            "processed_flag": 0,
            **overrides,
        }
        for attribute, value in zip(MEASURE_ATTRIBUTES.values(), figures, strict=False)
    ]


def to_csv_bytes(dataset: str, rows: Iterable[dict]) -> bytes:
    """Serialize rows as a well-formed CSV file with the dataset's header and encoding."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(HEADER_MAPPINGS[dataset])
    writer.writerows(
        [row.get(column) for column in HEADER_MAPPINGS[dataset].values()]
        for row in rows
    )
    return buffer.getvalue().encode(
        "utf-8" if dataset == "hospital" else "latin-1", errors="replace"
    )


def make_feed_file_row(
    name: str, dataset: str, content: bytes, day: date = DAY_1, days_later: float = 1
) -> dict:
    """Build a row for the ``feed_files`` archive table."""
    return {
        "file_name": name,
        "dataset": dataset,
        "snapshot_date": day,
        "received_at": landed(day, days_later),
        "content": content,
    }


def write_feed_file(
    feed_dir: Path, day: date, dataset: str, name: str, content: bytes
) -> Path:
    """Write a feed file under ``<feed_dir>/<day>/<dataset>`` and return its path."""
    path = feed_dir / day.isoformat() / dataset / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def write_inputs(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables as Parquet. Omitted lookups default to their seed rows; omitted feeds are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {**build_seed_lookups(), **tables}
    for name, columns in INPUT_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_inputs(data_dir: str) -> dict[str, list[dict]]:
    """Read all input tables as row dicts that can be modified and passed back to ``write_inputs()``."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def generate_edge_case_inputs(seed: int) -> dict[str, list]:
    """Generate small inputs with many edge cases: ties, nulls, duplicate names, late rows and malformed values.

    One snapshot has no hospitals and another has no counties. The data is skewed toward one ID and one county.
    """
    rng = random.Random(seed)
    days = [date(2023, 12, 31), date(2024, 2, 29), DAY_1, DAY_2, DAY_3, DAY_4]
    hospitals = [
        row
        for day in days
        if day != DAY_1
        for row in _generate_edge_case_hospitals(rng, day)
    ]
    counties = [
        row
        for day in days
        if day != DAY_3
        for row in _generate_edge_case_counties(rng, day)
    ]
    files = [
        make_feed_file_row(
            f"{dataset} {day} ü+{part}%.csv",
            dataset,
            to_csv_bytes(
                dataset, [row for row in rows if row["snapshot_date"] == day][part::2]
            ),
            day,
            days_later=rng.uniform(0, 200),
        )
        for dataset, rows in (("hospital", hospitals), ("county", counties))
        for day in (DAY_2, DAY_4)
        for part in range(2)
    ]
    files += [
        make_feed_file_row("_empty", "county", b"", DAY_2),
        make_feed_file_row("x", "pharmacy", b"a\n1"),
    ]
    flag_mappings = [("Yes", 1), ("No", 0), ("yes", 2), ("Unknown", None)]
    return {
        "hospital_feed": hospitals,
        "county_dock": counties,
        "feed_files": files,
        "emergency_map": flag_mappings,
        "birthing_map": flag_mappings,
        "ownership_map": [
            (30, "govern%t", "GOVERNMENT"),
            (10, "non_profit", "NON_PROFIT"),
            (20, "100\\% private", "FOR_PROFIT"),
            (40, "Army", "MILITARY"),
            (50, "(n.k.)", "UNKNOWN"),
        ],
        "type_map": [
            (2, "ACUTE_care", "ACUTE_CARE"),
            (1, "Child", "CHILDRENS"),
            (3, "_é\\x", "ODD"),
        ],
        "state_map": [
            ("AL", "Alabama", "South", "Y"),
            ("AK", "Alaska", None, "N"),
            ("WY", "Wyoming", "West", None),
            ("VT", "Vermont", "Northeast", "Y"),
        ],
        "state_population": [
            (state, day, rng.choice([None, 0, 3, 800_000, 800_000, 40_000_000]))
            for state in ("AL", "AK", "WY")
            for day in days
            for _ in range(rng.randrange(3))
        ],
    }


def _pick_default_or_edge_case(rng: random.Random, default, *edge_cases):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_edge_case_hospitals(rng: random.Random, day: date) -> list[dict]:
    rows = []
    for index in [*range(40), *[7] * 15, *rng.choices(range(40), k=15)]:
        if rng.random() < 0.15:
            continue
        name = f"{('OAK', 'ÉLM', 'FIR 🏥')[index % 3]} VALLEY HOSPITAL {index // 6}"
        row = make_hospital_row(
            _pick_default_or_edge_case(
                rng,
                f"{index:03}",
                None,
                str(index),
                f"{index:03} ",
                "9" * 21,
                "😀",
                "～",
            ),
            day,
            facility_name=_pick_default_or_edge_case(
                rng, name, None, "", name[1:], 'A "B",\nC\\', "x" * 256
            ),
            address=_pick_default_or_edge_case(
                rng,
                f"{index // 2} MILL LANE",
                None,
                " ",
                f" {index // 2 + 1} mill lane",
            ),
            state_code=_pick_default_or_edge_case(
                rng, "AK" if index % 4 == 0 else "AL", None, "al", "ALABAMA", "ZZ"
            ),
            zip_code=_pick_default_or_edge_case(
                rng,
                "01234",
                None,
                "",
                "012345678",
                " 01234",
                "0123７",
                "01234\n",
                "01235",
            ),
            county_parish=_pick_default_or_edge_case(
                rng,
                _county_name(index % 3 and index % 14).upper(),
                None,
                "Alder County",
                "ALDR",
                "PEÑAS ",
            ),
            telephone_number=_pick_default_or_edge_case(
                rng,
                f"(555) 010-{index:04}",
                None,
                "(000) 000-0000",
                f"555010{index + 1:04}",
                "12",
            ),
            hospital_type=_pick_default_or_edge_case(
                rng, "Acute Care", None, " ", "Children's acute-care", "🏥ÉX", "Spa"
            ),
            hospital_ownership=rng.choice(
                [
                    "Non-Profit",
                    "non\nprofit",
                    "Government",
                    "100% Private",
                    "army",
                    "(N.K.)",
                    "",
                    None,
                ]
            ),
            emergency_services=_pick_default_or_edge_case(
                rng, rng.choice(["Yes", "No"]), None, "yes", "NO", "Unknown"
            ),
            birthing_friendly_designation=_pick_default_or_edge_case(
                rng, rng.choice(["Yes", "No", None]), "yes", "", None
            ),
            hospital_overall_rating=_pick_default_or_edge_case(
                rng,
                rng.choice(["1", None, "4"]),
                "03",
                "4.0",
                "-1",
                "143",
                "2147483647",
                "9" * 12,
            ),
            insert_timestamp=landed(
                day, rng.choice([1, 1, 1, 10.1, 30.9, 31, 140, -2])
            ),
        )
        for group in COMPARED_GROUPS:
            counts = [rng.randrange(3) for _ in OUTCOMES]
            row[f"{group}_facility_count"] = _pick_default_or_edge_case(
                rng, str(sum(counts)), None, "*", "99", "1" * 10
            )
            row |= {
                f"{group}_{outcome}": str(count)
                for outcome, count in zip(OUTCOMES, counts, strict=True)
            }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _county_name(index: int) -> str:
    names = [
        "Alder",
        "Peñas",
        "St. Birch",
        "Cedar",
        "Cedars",
        "The Long Valley of the Upper Dogwood River",
    ]
    return names[index % len(names)]


def _generate_edge_case_counties(rng: random.Random, day: date) -> list[dict]:
    rows = []
    for index in range(24):
        if rng.random() < 0.15:
            continue
        income = rng.choice(
            [str(30_000 + 4_000 * index)] * 3
            + ["50000", "+80000.00", "49999.995", "-1"]
        )
        possible_rates = [f"{index}.5", f"{index}.50004", "0.2", "0.09995", "-0.00001"]
        rates = [rng.choice(possible_rates) for _ in range(3)]
        county_rows = make_county_rows(
            _pick_default_or_edge_case(
                rng, str(1_000 + index), None, f"0{1_000 + index}", "100001"
            ),
            day,
            [income, *rates],
            state_code=_pick_default_or_edge_case(
                rng, ("AL", "AL", "AL", "AK", "WY")[index % 5], None, "al", "ZZ"
            ),
            county_name=_pick_default_or_edge_case(
                rng, _county_name(index), None, "ALDER", "y" * 101
            ),
        )
        for row in county_rows:
            row["insert_timestamp"] = landed(
                day, _pick_default_or_edge_case(rng, 1, 15, 15.00001, 30.9, 31, 140)
            )
            row["processed_flag"] = rng.choice([0, 1, 1])
            if rng.random() < 0.08:
                edge_case_values = [
                    None,
                    "",
                    ".5",
                    "1e3",
                    "7\n",
                    "9",
                    "100",
                    "99.99995",
                    "9" * 45,
                ]
                rows.append(
                    row
                    | {
                        "value": rng.choice(edge_case_values),
                        "insert_timestamp": landed(day, 45),
                    }
                )
        rows += [
            *county_rows,
            county_rows[0]
            | {"attribute": rng.choice(["MedHHInc", None, "median_hh_inc_acs"])},
        ]
        if rng.random() < 0.2:
            rows += [
                row | {"county_name": "Twin", "insert_timestamp": landed(day, 50)}
                for row in county_rows
            ]
    return rows + rng.sample(rows, 10)
