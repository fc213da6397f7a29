"""Tests for detecting duplicate facility registrations and merging them into golden records."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from caremart.definitions import build_sql_definition
from caremart.matching import facilities
from tests.building import DAY_1, DAY_2, DAY_3, make_hospital_row, write_inputs
from tests.comparing import assert_matches_sql, run_reference_sql, collect_sorted_rows

# Synthetic hospitals: one with four IDs, one sharing its phone, one sharing its name, and two with placeholder phones.
PHONE = "(555) 010-0001"
REGISTER = [
    make_hospital_row(
        "010", DAY_1, facility_name="OAK VALLEY HOSPITAL", telephone_number=PHONE
    ),
    make_hospital_row(
        "010", DAY_2, facility_name="OAK VALLEY HOSPITAL", address="9 NEW ROAD"
    ),
    make_hospital_row(
        "10",
        DAY_3,
        facility_name="OAK VALLEY HOSPITAL",
        address=" ",
        hospital_overall_rating="999",
    ),
    make_hospital_row(
        "020", DAY_2, facility_name="Oak Valey Hosp, Inc", telephone_number="5550100001"
    ),
    make_hospital_row(
        "030", DAY_1, facility_name="OAK VALEY HSOPITAL", address="020 main street"
    ),
    make_hospital_row(
        "040", DAY_1, facility_name="BIRCH VALLEY HOSPITAL", telephone_number=PHONE
    ),
    make_hospital_row("050", DAY_1, facility_name="OAK VALLEY HOSPITAL"),
    make_hospital_row(
        "060", DAY_1, facility_name="FIR CLINIC", telephone_number="(000) 000-0000"
    ),
    make_hospital_row(
        "070", DAY_1, facility_name="FIR CLINIC", telephone_number="(000) 000-0000"
    ),
]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_similar_pairs_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs_df = facilities.similar_facility_pairs(spark, data_dir)
    assert_matches_sql(
        pairs_df, data_dir, build_sql_definition("all_similar_facilities")
    )


def test_two_duplicate_groups_near_similarity_threshold_yield_all_pairs(
    spark, tmp_path
):
    feed_rows = [
        make_hospital_row(
            f"{street_number}-{copy_index}",
            facility_name="ash valley hospital",
            address=f"{street_number} main street",
        )
        for street_number in (1024, 8956)
        for copy_index in range(10)
    ]
    assert (
        facilities.similar_facility_pairs(
            spark, write_inputs(tmp_path, hospital_feed=feed_rows)
        ).count()
        == 190
    )


def test_distinct_hospitals_with_similar_names_and_shared_phone_are_not_merged(
    spark, tmp_path
):
    distinct_pairs = [
        ("MERCY HOSPITAL EAST", "MERCY HOSPITAL WEST", {"zip_code": "01299"}),
        ("NORTH VALLEY HOSPITAL", "SOUTH VALLEY HOSPITAL", {"zip_code": "01299"}),
        ("ST MARY HOSPITAL", "ST MARK HOSPITAL", {"zip_code": "01299"}),
        (
            "MEMORIAL HOSPITAL",
            "MEMORIAL HOSPITAL",
            {"zip_code": "98101", "state_code": "WA"},
        ),
        ("GRACE HOSPITAL EAST", "GRACE HOSPITAL WEST", {}),
        ("CITY CLINIC 1", "CITY CLINIC 2", {}),
    ]
    feed_rows = []
    for i, (name_a, name_b, location_overrides) in enumerate(distinct_pairs):
        phone = {"telephone_number": f"(123) 456-789{i}"}
        feed_rows += [make_hospital_row(f"{i}A", facility_name=name_a, **phone)]
        feed_rows += [
            make_hospital_row(
                f"{i}B", facility_name=name_b, **phone, **location_overrides
            )
        ]
    crosswalk_df = facilities.facility_crosswalk(
        spark, write_inputs(tmp_path, hospital_feed=feed_rows)
    )
    assert collect_sorted_rows(crosswalk_df, "registrations") == [(1,)] * len(feed_rows)


def test_crosswalk_precision_and_recall_against_ground_truth(spark, tmp_path):
    """Each synthetic town has two similarly named hospitals sharing a phone number, some with duplicate records."""
    rng, feed_rows = random.Random(0), []
    qualifier_pairs = [
        ("MARY", "MARK"),
        ("JOHN", "JOAN"),
        ("LUKE", "JUDE"),
        ("EAST", "WEST"),
    ]
    for town in range(120):
        prefix = "".join(rng.choices("BCDFGKLMNPRTAEIOU", k=8))
        shared_fields = {
            "zip_code": f"{10_000 + town}",
            "telephone_number": f"(555) 010-{town:04}",
        }
        for qualifier in rng.choice(qualifier_pairs):
            name = f"{prefix} {qualifier} HOSPITAL"
            for copy_index in range(rng.choice([1, 2, 3])):
                typo_index = rng.randrange(len(name)) if copy_index else len(name)
                name_variant = (
                    name[:typo_index]
                    + rng.choice(["", "X"] if copy_index else [""])
                    + name[typo_index + 1 :]
                )
                feed_rows.append(
                    make_hospital_row(
                        f"{town}-{qualifier}/{copy_index}",
                        facility_name=name_variant,
                        **shared_fields,
                    )
                )

    def get_intra_cluster_pairs(labels: dict[str, str]) -> set[tuple[str, str]]:
        clusters = defaultdict(list)
        for facility_id, label in sorted(labels.items()):
            clusters[label].append(facility_id)
        return {
            pair for cluster in clusters.values() for pair in combinations(cluster, 2)
        }

    crosswalk_df = facilities.facility_crosswalk(
        spark, write_inputs(tmp_path, hospital_feed=feed_rows)
    )
    master_ids = dict(collect_sorted_rows(crosswalk_df, "facility_id", "master_id"))
    predicted_pairs = get_intra_cluster_pairs(master_ids)
    true_pairs = get_intra_cluster_pairs(
        {facility_id: facility_id.split("/")[0] for facility_id in master_ids}
    )
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs), "precision"
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs), "recall"


def test_ids_merge_only_with_shared_contact_and_similar_name(spark, tmp_path):
    crosswalk_df = facilities.facility_crosswalk(
        spark, write_inputs(tmp_path, hospital_feed=REGISTER)
    )
    merged = collect_sorted_rows(
        crosswalk_df.filter("facility_id <> master_id"), "facility_id", "master_id"
    )
    assert merged == [("020", "010"), ("030", "010"), ("10", "010")]


def test_golden_record_uses_latest_valid_values(spark, tmp_path):
    golden_df = facilities.facility_golden_records(
        spark, write_inputs(tmp_path, hospital_feed=REGISTER)
    )
    columns = (
        "address",
        "telephone_number",
        "overall_rating",
        "registrations",
        "first_seen",
        "last_seen",
    )
    assert collect_sorted_rows(golden_df, "master_id") == [
        ("010",),
        ("040",),
        ("050",),
        ("060",),
        ("070",),
    ]
    assert collect_sorted_rows(golden_df.filter("master_id = '010'"), *columns) == [
        ("9 NEW ROAD", "5550100001", 4, 4, DAY_1, DAY_3)
    ]


def test_golden_record_prefers_spelling_used_by_other_hospitals(spark, tmp_path):
    names = {"010": "ASH HSOP", "020": "ASH HOSP", "030": "ELM HOSP"}
    feed_rows = [
        make_hospital_row(facility_id, facility_name=name, telephone_number=PHONE)
        for facility_id, name in names.items()
    ]
    golden_df = facilities.facility_golden_records(
        spark, write_inputs(tmp_path, hospital_feed=feed_rows)
    )
    assert collect_sorted_rows(golden_df, "facility_name", "registrations") == [
        ("ASH HOSP", 2),
        ("ELM HOSP", 1),
    ]


def test_golden_records_account_for_every_facility_id(spark, odd_dir):
    ids = {
        row["facility_id"] for row in run_reference_sql(odd_dir, "hospital_batch_dedup")
    }
    records = facilities.facility_golden_records(spark, odd_dir).collect()
    assert {row.master_id for row in records} < ids
    assert sum(row.registrations for row in records) == len(ids)
