"""Entity resolution: find the facility ids that refer to the same site or hospital."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.text import is_blank
from caremart.operators.components import connected_components, build_shared_key_edges
from caremart.operators.edit_distance import edit_distance_join
from caremart.operators.grouping import aggregate_with_hash_prefix, get_max_row_per_key
from caremart.operators.joins import skew_safe_join
from caremart.operators.sieve import filter_candidate_matches
from caremart.operators.similarity import find_similar_pairs
from caremart.plans.star import FeedStarSchema
from caremart.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.7

# Words and numbers that distinguish hospital branches, so they are never treated as typos of each other.
BRANCH_QUALIFIER_PATTERN = (
    "north|south|east|west|northeast|northwest|southeast|southwest|i|ii|iii|iv|[0-9]+"
)
# Any other two words both count as real if each appears in names in at least this many ZIP codes,
# and their ZIP code counts differ by no more than this ratio.
REAL_WORD_MIN_LOCATIONS = 3
TYPO_FREQUENCY_RATIO = 10

# Hospital attributes included in a master record.
MASTER_COLUMNS = (
    "facility_name",
    "address",
    "city_town",
    "state_code",
    "zip_code",
    "county_parish",
    "telephone_number",
    "ownership_group",
    "hospital_type_normalized",
    "overall_rating",
)


def similar_facility_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: facilities in the same state with a similar name and address."""
    return find_similar_facilities(
        FeedStarSchema(spark, data_dir, sift=True).delivered_hospitals
    )


def facility_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facility ids that are transitively linked by shared phone numbers or addresses."""
    return cluster_sites(FeedStarSchema(spark, data_dir, sift=True).delivered_hospitals)


def facility_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every facility id to its master id, so that each hospital can be counted once."""
    return assign_master_ids(_load_registrations(spark, data_dir))


def facility_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per hospital, merging re-registrations and misspelt duplicates."""
    return master_records(_load_registrations(spark, data_dir))


def find_similar_facilities(
    delivered: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of facilities in the same state by trigram similarity of their latest name and address.

    Identical texts are deduplicated before the search and expanded back to their facilities in the result.
    """
    key_cols = ["block", "text"]
    descriptions = delivered.selectExpr(
        "facility_id",
        "snapshot_date",
        "state_code AS block",
        "facility_name || ' ' || address AS text",
    )
    latest = get_max_row_per_key(descriptions, ["facility_id"], ["snapshot_date"])
    facilities = materialize(
        latest.withColumn("text", F.lower("text")).filter(
            "block IS NOT NULL AND length(text) >= 3"
        )
    )
    texts = materialize(
        aggregate_with_hash_prefix(
            facilities,
            key_cols,
            F.min("facility_id").alias("id"),
            F.count("*").alias("copies"),
        )
    )
    duplicates = texts.filter("copies > 1")
    exact_matches = duplicates.selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    singletons = texts.filter("copies = 1").selectExpr(
        "id", "id AS facility_id", "block"
    )
    id_mapping = singletons.union(
        filter_candidate_matches(facilities, duplicates.select(key_cols))
        .join(duplicates, key_cols)
        .select(singletons.columns)
    )
    return (
        find_similar_pairs(texts, threshold)
        .union(exact_matches)
        .join(
            id_mapping.selectExpr(
                "id AS id_a", "facility_id AS a", "block AS state_code"
            ),
            "id_a",
        )
        .join(id_mapping.selectExpr("id AS id_b", "facility_id AS b"), "id_b")
        .filter("id_a <> id_b OR a < b")
        .selectExpr(
            "least(a, b) AS facility_a",
            "greatest(a, b) AS facility_b",
            "state_code",
            "similarity",
        )
    )


def cluster_sites(delivered: DataFrame) -> DataFrame:
    """Cluster facilities by shared contact details and return each with its cluster's minimum id and size."""
    contacts = delivered.select(
        "facility_id", _normalize_phone().alias("phone"), _site_key().alias("site")
    )
    contacts = materialize(contacts.distinct())
    contact_keys = contacts.unpivot(
        "facility_id", ["phone", "site"], "kind", "contact"
    ).dropna()
    components = connected_components(
        build_shared_key_edges(contact_keys, "facility_id", ["kind", "contact"])
    )
    clusters = aggregate_with_hash_prefix(
        components,
        ["component"],
        F.min("node").alias("first"),
        F.count("*").alias("size"),
    )
    linked = skew_safe_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "facility_id"
    )
    facilities = contacts.select("facility_id").distinct()
    return facilities.join(linked, "facility_id", "left").selectExpr(
        "facility_id",
        "coalesce(first, facility_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def assign_master_ids(delivered: DataFrame) -> DataFrame:
    """Return each ``facility_id`` and its ``deliveries``, with its hospital's ``master_id`` and ``registrations``.

    Two ids match if they ever had nearly the same name while sharing a phone number, an address, or
    the same id ignoring padding and leading zeros. Shared contact details alone are not enough, because
    different hospitals share switchboards and campuses. A phone number matches only within a ZIP code,
    since a chain may use one number for all its sites. Names that differ by real words, such as
    "St Mary" and "St Mark", do not match. The most frequently delivered id becomes the master id.
    """
    blocking_keys = {
        "phone": F.concat("zip_code", _normalize_phone()),
        "site": _site_key(),
        "id": F.regexp_replace(F.trim("facility_id"), "^0+", ""),
    }
    normalized = delivered.withColumns(
        {**blocking_keys, "name": F.lower("facility_name")}
    )
    observations = materialize(
        normalized.select("facility_id", "name", "zip_code", *blocking_keys).distinct()
    )
    candidates = (
        observations.withColumn("text", F.explode(_name_variants()))
        .unpivot(["facility_id", "name", "text"], list(blocking_keys), "kind", "value")
        .dropna()
        .select(
            "facility_id",
            "name",
            "text",
            F.concat_ws(":", "kind", "value").alias("block"),
        )
    )
    components = connected_components(
        _build_match_edges(materialize(candidates), observations)
    ).toDF("facility_id", "component")

    registrations = materialize(
        delivered.groupBy("facility_id")
        .agg(F.count("*").alias("deliveries"))
        .join(components, "facility_id", "left")
        .withColumn("component", F.coalesce("component", "facility_id"))
    )
    master_id = F.min(F.struct(-F.col("deliveries"), "facility_id"))["facility_id"]
    master_ids = aggregate_with_hash_prefix(
        registrations,
        ["component"],
        master_id.alias("master_id"),
        F.count("*").alias("registrations"),
    )
    return skew_safe_join(registrations, master_ids, ["component"]).drop("component")


def master_records(delivered: DataFrame) -> DataFrame:
    """Merge registrations into one master record per hospital.

    Each column takes its latest valid value. Ties between registrations in the same delivery are broken
    by the highest name spelling score, then by the number of deliveries.
    """
    cleaned_cols = {
        name: F.when(~is_blank(F.col(name)), F.col(name)) for name in MASTER_COLUMNS
    }
    cleaned_cols["telephone_number"] = _normalize_phone()
    cleaned_cols["overall_rating"] = F.when(
        F.col("overall_rating").between(1, 5), F.col("overall_rating")
    )
    records = delivered.withColumns(cleaned_cols).join(
        assign_master_ids(delivered), "facility_id"
    )
    priority_cols = ("snapshot_date", "spelling", "deliveries")
    return aggregate_with_hash_prefix(
        records.join(_spelling_scores(delivered), "facility_id", "left"),
        ["master_id"],
        *(
            F.max(F.when(F.isnotnull(name), F.struct(*priority_cols, name)))[
                name
            ].alias(name)
            for name in cleaned_cols
        ),
        F.max("registrations").alias("registrations"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def _load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the delivered rows with only the columns needed for master records."""
    delivered = FeedStarSchema(spark, data_dir, sift=True).delivered_hospitals
    return materialize(
        delivered.select("facility_id", "snapshot_date", *MASTER_COLUMNS)
    )


def _spelling_scores(delivered: DataFrame) -> DataFrame:
    """Score each facility's names by average word frequency across all names. Typos are rare, so score lower."""
    names = delivered.select("facility_id", "facility_name").distinct()
    word = F.explode(
        F.regexp_extract_all(F.lower("facility_name"), F.lit(r"\p{L}+"), 0)
    )
    words = names.withColumn("word", word)
    words_with_counts = skew_safe_join(words, words.groupBy("word").count(), ["word"])
    return words_with_counts.groupBy("facility_id").agg(
        F.avg("count").alias("spelling")
    )


def _build_match_edges(candidates: DataFrame, observations: DataFrame) -> DataFrame:
    """Build edges between ids that share a blocking key and whose names are equal or differ by a typo."""
    has_multiple_ids = (F.min("facility_id") < F.max("facility_id")).alias("contested")
    shared_blocks = materialize(
        aggregate_with_hash_prefix(candidates, ["block"], has_multiple_ids)
        .filter("contested")
        .select("block")
    )
    candidates = materialize(
        skew_safe_join(
            filter_candidate_matches(candidates, shared_blocks),
            shared_blocks,
            ["block"],
            "left_semi",
        )
    )
    names = aggregate_with_hash_prefix(
        candidates,
        ["block", "text"],
        F.min("facility_id").alias("a"),
        F.min("name").alias("name_a"),
    )
    fuzzy_matches = materialize(
        edit_distance_join(candidates, candidates)
        .filter("text < known_text")
        .join(names, ["block", "text"])
        .join(names.toDF("block", "known_text", "b", "name_b"), ["block", "known_text"])
        .filter("a <> b")
    )
    return build_shared_key_edges(candidates, "facility_id", ["block", "text"]).union(
        _filter_typo_pairs(fuzzy_matches, observations)
    )


def _filter_typo_pairs(fuzzy_matches: DataFrame, observations: DataFrame) -> DataFrame:
    """Keep the fuzzy matches that are likely typos, based on the words that appear in only one of the names.

    Substituting one real word for another indicates different hospitals. Otherwise each name links only to its
    closest match among the names with no rarer word, so that a typo cannot transitively merge two hospitals.
    """
    occurrences = observations.select(
        F.explode(_words("name")).alias("word"), "zip_code", "facility_id"
    ).distinct()
    word_stats = materialize(
        occurrences.groupBy("word").agg(F.count_distinct("zip_code"), F.count("*"))
    )
    word_pairs = fuzzy_matches
    for side, other_side in ("ab", "ba"):
        differing_word = F.explode_outer(
            F.array_except(_words(f"name_{side}"), _words(f"name_{other_side}"))
        )
        counts = word_stats.toDF(f"word_{side}", f"places_{side}", f"uses_{side}")
        word_pairs = word_pairs.withColumn(f"word_{side}", differing_word).join(
            counts, f"word_{side}", "left"
        )
    min_locations = F.least(F.zeroifnull("places_a"), F.zeroifnull("places_b"))
    max_locations = F.greatest("places_a", "places_b")
    both_qualifiers = F.concat("word_a", F.lit(" "), "word_b").rlike(
        f"^({BRANCH_QUALIFIER_PATTERN}) ({BRANCH_QUALIFIER_PATTERN})$"
    )
    both_real_words = both_qualifiers | (
        (min_locations >= REAL_WORD_MIN_LOCATIONS)
        & (min_locations * TYPO_FREQUENCY_RATIO >= max_locations)
    )
    pairs = word_pairs.groupBy(*fuzzy_matches.columns).agg(
        F.count_if(both_real_words).alias("real_words"),
        F.zeroifnull(F.min("uses_a") - F.min("uses_b")).alias("lead"),
    )
    directed_pairs = pairs.filter("real_words = 0").selectExpr(
        "*", "stack(2, text, lead, known_text, -lead) AS (chooser, own_lead)"
    )
    best_match = F.min(F.struct("edit_distance", "own_lead", "a", "b")).alias("pair")
    return (
        directed_pairs.filter("own_lead <= 0")
        .groupBy("block", "chooser")
        .agg(best_match)
        .select("pair.a", "pair.b")
    )


def _words(name: str) -> Column:
    return F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0)


def _normalize_phone() -> Column:
    """Return the ten-digit phone number, or null if it is malformed or a repeated-digit placeholder."""
    digits = F.regexp_replace("telephone_number", "[^0-9]", "")
    return F.when(digits.rlike(r"^(?!(.)\1{9}).{10}\z"), digits)


def _site_key() -> Column:
    address = F.trim(F.lower("address"))
    return F.when(address != "", F.concat("zip_code", F.lit(" "), address))


def _name_variants() -> Column:
    """Return alphanumeric name variants: the original, and one with legal suffixes removed and "hosp" expanded."""
    original = F.col("name")
    normalized = F.regexp_replace(
        F.regexp_replace(original, r"\bhosp\b", "hospital"), r"\b(inc|llc|ltd)\b", ""
    )
    variants = (
        F.regexp_replace(variant, r"[^\p{L}\p{N}]", "")
        for variant in (original, normalized)
    )
    return F.array_remove(F.array_distinct(F.array(*variants)), "")
