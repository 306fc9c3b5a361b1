"""Entity resolution between new supplier names in the feed and stored suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null, folded, words
from orderloom.operators.keys import (
    first_per_key,
    repartition_evenly,
    semi_join,
    anti_join,
)
from orderloom.operators.similarity import MAX_EDITS, find_similar_pairs
from orderloom.plans.migration.feed import (
    SUPPLIER_COLUMNS,
    parse_suppliers,
    normalize_feed,
)
from orderloom.plans.models.fitting import fit_probability
from orderloom.schema import SUPPLIERS
from orderloom.sources.scratch import materialize

MATCH_ATTRIBUTES = ("contact", "address", "email", "domain", "number")
MAX_BLOCK_SIZE = 20


def supplier_matches(
    staging: DataFrame,
    suppliers: DataFrame,
    threshold: float = 0.5,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return the most likely stored supplier, if any, for each new name and contact pair in the feed.

    There are no labelled matches, but most feed rows name a stored firm, allowing for typos. Comparing
    those rows with their own firm and with other firms trains a logistic regression that weights matches
    on contact, address, email, email domain and phone number. ``match_score`` uses only those attributes,
    with name distance as the tiebreaker. ``is_match`` is also true if the names differ only in case,
    spacing or punctuation.

    A value shared by more than ``max_block_size`` stored firms, such as a bookkeeper's address, is too common
    to be a blocking key by itself. It is used in every combination with the other attributes, and each
    combination is also paired with similar names and with each name token. A firm counts once, regardless
    of how many records it has.
    """
    key = list(SUPPLIERS.key)
    incoming = parse_suppliers(
        normalize_feed(staging.select(*SUPPLIER_COLUMNS).distinct())
    ).dropna(subset=key)
    incoming = materialize(
        _extract_match_attributes(
            incoming.withColumn("id", F.monotonically_increasing_id())
        ),
        "spellings",
    )
    stored = materialize(
        _extract_match_attributes(suppliers.withColumnRenamed("supplier_id", "id")),
        "stored-suppliers",
    )
    candidates = materialize(
        _compare_candidates(
            _generate_candidate_pairs(incoming, stored, max_block_size),
            incoming,
            stored,
        ),
        "supplier-candidates",
    )

    features = [F.col(name).cast("int") for name in MATCH_ATTRIBUTES]
    score = fit_probability(
        materialize(_label_training_pairs(candidates), "labelled"),
        features,
        "same_firm",
    )

    scored = candidates.select(
        *key,
        "matched_supplier_id",
        "matched_name",
        "name_distance",
        F.concat_ws(
            ",", *(F.when(F.col(name), name) for name in MATCH_ATTRIBUTES)
        ).alias("shared_details"),
        score.alias("match_score"),
        ((F.col("name_distance") == 0) | (score > threshold)).alias("is_match"),
    )
    rank_order = [
        F.desc("is_match"),
        F.desc("match_score"),
        F.asc_nulls_last("name_distance"),
        "matched_supplier_id",
    ]
    new_suppliers = anti_join(incoming.select(*key).distinct(), suppliers, key)
    return new_suppliers.join(
        first_per_key(scored, key, rank_order), key, "left"
    ).fillna({"match_score": 0.0, "is_match": False})


def _extract_match_attributes(records: DataFrame) -> DataFrame:
    """Extract each record's normalized name (``firm``), name tokens (``words``) and an array of values per attribute."""
    email = F.lower(F.trim("supp_email"))
    attributes = {
        "contact": [folded(F.col("supp_contact_name"))],
        "address": [folded(F.col("supp_address"))],
        "email": [email],
        "domain": [F.regexp_extract(email, "@(.+)", 1)],
        "number": [
            F.regexp_replace(name, "[^0-9]", "")
            for name in ("supp_mobile_number", "supp_phone_number")
        ],
    }
    return records.select(
        "id",
        *SUPPLIERS.key,
        empty_to_null(folded(F.col("supplier_name"))).alias("firm"),
        F.coalesce(F.array_distinct(words(F.col("supplier_name"))), F.array()).alias(
            "words"
        ),
        *(
            F.array_compact(F.array(*map(empty_to_null, values))).alias(name)
            for name, values in attributes.items()
        ),
    )


def _generate_candidate_pairs(
    incoming: DataFrame, stored: DataFrame, max_block_size: int
) -> DataFrame:
    """Pair each incoming ``id`` with the stored suppliers (``holder``) that share a blocking key with it.

    Blocks with more than ``max_block_size`` firms are skipped. Other blocks with more than that many records
    keep only each firm's oldest record. A record that matches on more attributes than the oldest is still
    found through the composite key of all its matching attributes.
    """
    similar_names = find_similar_pairs(
        incoming.unionByName(stored).selectExpr("firm AS text")
    )
    similar_names = similar_names.selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (firm, like_firm)"
    )
    common_values = (
        stored.select(F.explode(_hash_attribute_values()).alias("value"))
        .groupBy("value")
        .count()
        .filter(F.col("count") > max_block_size)
    )
    common_values = materialize(common_values.select("value"), "common-values")
    incoming = _with_common_values(incoming, common_values)
    stored = _with_common_values(stored, common_values)
    name_variants = incoming.join(similar_names, "firm").withColumns(
        {"firm": F.col("like_firm"), "words": F.slice("words", 1, 0)}
    )
    incoming_keys = _build_blocking_keys(
        incoming.unionByName(name_variants.drop("like_firm"))
    )

    stored_keys = materialize(_build_blocking_keys(stored), "clues")
    block_firms = stored_keys.groupBy("clue", "firm").agg(
        F.count("*").alias("records"), F.min("id").alias("id")
    )
    block_size_flags = block_firms.groupBy("clue").agg(
        (F.count("*") > max_block_size).alias("crowded"),
        (F.sum("records") > max_block_size).alias("many"),
    )
    large_blocks = materialize(block_size_flags.filter("many"), "large-clues")
    oldest_per_firm = semi_join(
        block_firms, large_blocks.filter("NOT crowded"), ["clue"]
    ).select("clue", "id")
    candidate_keys = (
        anti_join(stored_keys, large_blocks, ["clue"])
        .select("clue", "id")
        .unionByName(oldest_per_firm)
    )
    # Force a sort-merge join: Spark estimates the exploded keys' size from the input records and might broadcast them.
    return (
        incoming_keys.join(candidate_keys.toDF("clue", "holder").hint("merge"), "clue")
        .select("id", "holder")
        .distinct()
    )


def _hash_attribute_values() -> Column:
    """Return the distinct hashes of a record's attribute values."""
    hash_exprs = ", ".join(
        f"transform({name}, value -> xxhash64('{name}', value))"
        for name in MATCH_ATTRIBUTES
    )
    return F.expr(f"array_distinct(concat({hash_exprs}))")


def _with_common_values(records: DataFrame, common_values: DataFrame) -> DataFrame:
    """Add ``common``, a sorted array of the record's value hashes that appear in ``common_values``."""
    record_values = semi_join(
        records.select("id", F.explode(_hash_attribute_values()).alias("value")),
        common_values,
        ["value"],
    )
    record_values = record_values.groupBy("id").agg(
        F.array_sort(F.collect_set("value")).alias("common")
    )
    return records.join(record_values, "id", "left").withColumn(
        "common", F.coalesce("common", F.array())
    )


def _build_blocking_keys(records: DataFrame) -> DataFrame:
    """Build hashed blocking keys (``clue``) from the firm, each attribute value and each subset of common values.

    Each subset is hashed alone, with the firm and with each name token. Rare values need no composite
    keys because they already retrieve every record that contains them.
    """
    subsets_sql = "aggregate(common, array(0L), (made, item) -> concat(made, transform(made, one -> xxhash64(one, item))))"
    subset_keys_sql = "transform(array_compact(concat(array('', firm), words)), part -> xxhash64(subset, part))"
    composite_keys = F.expr(
        f"flatten(transform(array_remove({subsets_sql}, 0L), subset -> {subset_keys_sql}))"
    )
    name_keys = F.expr("IF(firm IS NULL, array(), array(xxhash64(firm)))")
    blocking_keys = F.array_distinct(
        F.concat(_hash_attribute_values(), composite_keys, name_keys)
    )
    return repartition_evenly(records).select(
        "id", F.xxhash64("firm").alias("firm"), F.explode(blocking_keys).alias("clue")
    )


def _compare_candidates(
    pairs: DataFrame, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """For each feed supplier and candidate, flag the attributes on which any of the supplier's feed records match."""
    joined = pairs.join(incoming, "id").join(
        stored.selectExpr("id AS holder", "struct(*) AS other"), "holder"
    )
    return joined.groupBy(
        *SUPPLIERS.key,
        F.col("holder").alias("matched_supplier_id"),
        F.col("other.supplier_name").alias("matched_name"),
        F.levenshtein("firm", "other.firm").alias("name_distance"),
    ).agg(
        *(
            F.bool_or(F.arrays_overlap(name, f"other.{name}")).alias(name)
            for name in MATCH_ATTRIBUTES
        )
    )


def _label_training_pairs(candidates: DataFrame) -> DataFrame:
    """Return attribute match flags for feed suppliers matched by name, labelled with ``same_firm`` as 1 or 0.

    Pairs with only a similar name and no shared attribute are ambiguous and are excluded. Blocking only
    yields pairs that share something, so each known supplier also gets one synthetic negative with no
    matching attributes, representing all the unrelated firms.
    """
    informative_pairs = candidates.filter(
        f"name_distance = 0 OR {' OR '.join(MATCH_ATTRIBUTES)}"
    )
    same_firm = F.when(F.col("name_distance") <= MAX_EDITS, 1).otherwise(0)
    known_suppliers = (
        informative_pairs.filter(same_firm == 1).select(*SUPPLIERS.key).distinct()
    )
    pairs = semi_join(informative_pairs, known_suppliers, SUPPLIERS.key).select(
        *MATCH_ATTRIBUTES, same_firm.alias("same_firm")
    )
    return pairs.unionByName(
        known_suppliers.selectExpr(
            *(f"false AS {name}" for name in MATCH_ATTRIBUTES), "0 AS same_firm"
        )
    )
