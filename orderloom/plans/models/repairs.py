"""Repair suggestions for amounts, dates and statuses that the load's cleansing rules cannot parse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import parse_amount, repair_slip
from orderloom.functions.dates import parse_day_first
from orderloom.functions.refs import is_header, is_invoiced, is_line, parent_ref
from orderloom.functions.text import article
from orderloom.operators.keys import first_per_key, skew_join
from orderloom.plans.migration.feed import normalize_feed
from orderloom.plans.models.fitting import STABLE_DIGITS, deterministic_sum
from orderloom.schema import LINE_STATUSES, ORDER_STATUSES, PAYMENT_STATUSES, REF_LEN
from orderloom.sources.scratch import materialize

# Letters commonly mistaken for digits, and their replacements.
_LOOK_ALIKES, _DIGITS = "SsOoIl", "550011"
_FALLBACK_DATE_FORMATS = ("yyyy-M-d", "d-M-yy", "ddMMyyyy", "M-d-yyyy")

# There is no ground truth for unparseable text, so lenient parsing gets a fixed confidence.
_LENIENT_PARSE_CONFIDENCE = 0.9
_MAX_CONFIDENCE = 0.999
_PRIOR_ROWS = 2


class RepairSpec(NamedTuple):
    """How to repair a column: the rows that require it, its strict and lenient parses, and its imputation contexts."""

    column: str
    needed: Column
    value: Column
    reading: Column
    contexts: Column


def build_repair_suggestions(staging: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Return one row per missing or invalid value, with the best ``suggested_value``, if any, and its evidence.

    Text that can be parsed leniently, such as ``$27,500`` or ``Canceled``, uses the parsed value. Other
    values are imputed from valid rows in the same context, such as the same order or invoice, and the
    reliability of each context type is estimated from those rows. Suggestions that agree on a value
    combine into a higher ``confidence``. The results are for manual review and should not be loaded.
    """
    feed = normalize_feed(staging)
    specs = _build_repair_specs(ref_len)
    invalid_cells = materialize(_find_invalid_cells(feed, specs), "broken-cells")
    cell_contexts = invalid_cells.selectExpr(
        "*", "explode(contexts) AS (evidence, context)"
    )
    context_suggestions = skew_join(
        cell_contexts, _compute_context_modes(feed, specs), ["evidence", "context"]
    )
    parsed_suggestions = invalid_cells.filter("reading IS NOT NULL").withColumns(
        {
            "evidence": F.lit("its own text"),
            "suggested_value": F.col("reading"),
            "trust": F.lit(_LENIENT_PARSE_CONFIDENCE),
        }
    )
    key = ["src_seq", "column_name"]
    error_probability = F.exp(
        deterministic_sum(F.log1p(-F.least("trust", F.lit(_MAX_CONFIDENCE))))
    )
    suggestions = (
        context_suggestions.filter("reading IS NULL OR reading = suggested_value")
        .drop("context")
        .unionByName(parsed_suggestions)
        .groupBy(*key, "suggested_value")
        .agg(
            F.round(1 - error_probability, STABLE_DIGITS).alias("confidence"),
            F.array_join(F.array_sort(F.collect_list("evidence")), ", ").alias(
                "evidence"
            ),
        )
    )
    best_suggestions = first_per_key(
        suggestions, key, [F.desc("confidence"), "suggested_value"]
    )
    return invalid_cells.select(*key, "raw_value").join(best_suggestions, key, "left")


def _find_invalid_cells(feed: DataFrame, specs: list[RepairSpec]) -> DataFrame:
    def build_cell_struct(spec: RepairSpec) -> Column:
        return F.struct(
            F.lit(spec.column).alias("column_name"),
            F.col(spec.column).alias("raw_value"),
            spec.reading.cast("string").alias("reading"),
            spec.contexts.alias("contexts"),
        )

    cells = F.array(
        *(
            F.when(spec.needed & spec.value.isNull(), build_cell_struct(spec))
            for spec in specs
        )
    )
    return feed.select("src_seq", F.inline(F.array_compact(cells)))


def _compute_context_modes(feed: DataFrame, specs: list[RepairSpec]) -> DataFrame:
    """Return each context's most common valid value, with ``trust`` as the probability that another row matches it."""
    cells = (
        F.struct(
            spec.value.cast("string").alias("value"), spec.contexts.alias("contexts")
        )
        for spec in specs
    )
    valid_cells = feed.select(
        F.inline(F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull()))
    )
    observations = valid_cells.selectExpr(
        "value AS suggested_value", "explode(contexts) AS (evidence, context)"
    )
    value_count = F.col("copies")
    context_modes = (
        observations.filter("context IS NOT NULL")
        .groupBy("evidence", "context", "suggested_value")
        .agg(F.count("*").alias("copies"))
        .groupBy("context", "evidence")
        .agg(
            F.min_by(
                "suggested_value", F.struct(-value_count, "suggested_value")
            ).alias("suggested_value"),
            F.max(value_count).alias("agreeing"),
            F.sum(value_count).alias("rows"),
        )
    )
    context_modes = materialize(context_modes, "contexts")
    # A row always matches itself, so exclude one row from both counts.
    match_count = F.col("agreeing") - 1
    peer_count = F.col("rows") - 1
    # One row per context type, so this is small enough to broadcast.
    hit_rates = context_modes.groupBy("evidence").agg(
        ((F.sum(match_count) + 1) / (F.sum(peer_count) + 2)).alias("hit_rate")
    )
    confidence = (
        (match_count + _PRIOR_ROWS * F.col("hit_rate")) / (peer_count + _PRIOR_ROWS)
    ).alias("trust")
    return context_modes.join(F.broadcast(hit_rates), "evidence").select(
        "evidence", "context", "suggested_value", confidence
    )


def _build_repair_specs(ref_len: int) -> list[RepairSpec]:
    header = is_header(ref_len)
    line = is_line(ref_len)
    invoiced = line & is_invoiced()
    order_ref = parent_ref(ref_len)
    invoice_ref = F.col("invoice_reference")
    amount_contexts = {
        "the row's other amount": F.col("src_seq"),
        "amounts of the article": article(F.col("order_description")),
    }
    return [
        _build_amount_spec(
            "order_total_amount",
            header,
            F.col("order_total_amount"),
            {"totals of the order": order_ref},
        ),
        _build_amount_spec(
            "order_line_amount",
            line,
            repair_slip(F.col("order_line_amount")),
            amount_contexts,
        ),
        _build_amount_spec(
            "invoice_amount",
            invoiced,
            repair_slip(F.col("invoice_amount")),
            amount_contexts,
        ),
        _build_date_spec("order_date", header, {"dates of the order": order_ref}),
        _build_date_spec(
            "invoice_date", invoiced, {"dates of the invoice": invoice_ref}
        ),
        _build_status_spec(
            "order_status",
            header,
            ORDER_STATUSES,
            {
                "statuses of the order": order_ref,
                "the supplier's orders": F.col("supplier_name"),
            },
        ),
        _build_status_spec(
            "order_status",
            line,
            LINE_STATUSES,
            {"lines invoiced alike": F.isnull("invoice_reference")},
        ),
        _build_status_spec(
            "invoice_status",
            invoiced,
            PAYMENT_STATUSES,
            {
                "statuses of the invoice": invoice_ref,
                "payments held alike": F.isnull("invoice_hold_reason"),
            },
        ),
    ]


def _hash_contexts(contexts: dict[str, Column]) -> Column:
    """Build a map from each context name to a hash of the row's grouping key for that context."""
    hashes = (F.when(key.isNotNull(), F.xxhash64(key)) for key in contexts.values())
    return F.map_from_arrays(F.lit(list(contexts)), F.array(*hashes))


def _build_amount_spec(
    column: str, is_required: Column, text: Column, contexts: dict[str, Column]
) -> RepairSpec:
    stripped = F.regexp_replace(column, r"[\p{Sc}()\s]", "")
    return RepairSpec(
        column,
        is_required,
        parse_amount(text),
        parse_amount(F.translate(stripped, _LOOK_ALIKES, _DIGITS)),
        _hash_contexts(contexts),
    )


def _build_date_spec(
    column: str, is_required: Column, contexts: dict[str, Column]
) -> RepairSpec:
    normalized = F.translate(F.trim(column), "/. ", "---")
    lenient_value = F.coalesce(
        *(F.try_to_date(normalized, fmt) for fmt in _FALLBACK_DATE_FORMATS)
    )
    return RepairSpec(
        column,
        is_required,
        parse_day_first(F.col(column)),
        lenient_value,
        _hash_contexts(contexts),
    )


def _build_status_spec(
    column: str,
    is_required: Column,
    allowed: tuple[str, ...],
    contexts: dict[str, Column],
) -> RepairSpec:
    normalized = F.lower(F.trim(column))
    lenient_value = F.coalesce(
        *(
            F.when(F.levenshtein(normalized, F.lit(status.lower())) <= 1, status)
            for status in allowed
        )
    )
    value = F.when(is_required & F.col(column).isin(*allowed), F.col(column))
    # An unknown status such as "Disputed" may be intentional, so don't impute it from other rows.
    is_unknown_status = (
        value.isNull() & normalized.rlike("[a-z]{3}") & lenient_value.isNull()
    )
    return RepairSpec(
        column,
        is_required,
        value,
        lenient_value,
        F.when(is_unknown_status, None).otherwise(_hash_contexts(contexts)),
    )
