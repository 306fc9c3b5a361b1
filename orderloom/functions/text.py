"""Normalization helpers for free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{N}"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as the feed does not distinguish the two. Whitespace is preserved."""
    return F.nullif(text, F.lit(""))


def replace_by_first_matching_rule(
    text: Column, rules: Sequence[tuple[str, str]], chosen_by: Column | None = None
) -> Column:
    """Apply only the first matching ``(old, new)`` rule, replacing every occurrence of ``old``.

    Rules are matched against ``chosen_by``, which defaults to ``text``. That column is also
    returned when no rule matches.
    """
    match_col = text if chosen_by is None else chosen_by
    result = match_col
    for old, new in reversed(rules):
        result = F.when(
            match_col.contains(old), F.replace(text, F.lit(old), F.lit(new))
        ).otherwise(result)
    return result


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and digits: ``D'ULVO-KEV 4X`` gives ``D'Ulvo-Kev 4x``.

    Spark's ``initcap`` starts a word only after a space, so it cannot be used.
    """
    runs = F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )
    cased = F.transform(
        runs,
        lambda run: F.concat(
            F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))
        ),
    )
    return F.array_join(cased, "")


def folded(text: Column) -> Column:
    """Normalize to uppercase alphanumerics so that comparisons ignore case, whitespace and punctuation."""
    return F.upper(F.regexp_replace(text, f"[^{_WORD_CHARACTERS}]+", ""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def article(line_description: Column) -> Column:
    """Derive the article name by trimming and lowercasing the line description."""
    return F.lower(F.trim(line_description))


def spend_category(order_description: Column) -> Column:
    """Extract the spend category: the order description up to the first comma."""
    return F.substring_index(order_description, ",", 1)
