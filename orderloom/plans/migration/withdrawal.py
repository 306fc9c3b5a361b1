"""Roll back an incorrectly loaded delivery from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import union_all, anti_join
from orderloom.schema import FOREIGN_KEYS, STORED_TABLES, Table
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import LOAD_COLUMN, Warehouse, replace_load


def roll_back_load(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Delete a load's rows in one commit, child tables first, keeping rows still referenced by a foreign key.

    Returns ``table_name``, ``row_key`` and ``outcome`` (``removed`` or ``kept``) for each row the load added.
    Rows that a later delivery only duplicated are also deleted; reloading that delivery restores them.

    The load's files are replaced in full, and only its retained rows are rewritten. If a merge has
    since rewritten those files, the rows are looked up by id.
    """
    warehouse.recover()
    child_by_parent = {
        parent: (child, fk_column) for child, fk_column, parent in FOREIGN_KEYS
    }
    remaining, writes, outcomes = {}, [], []
    for table in reversed(STORED_TABLES):
        added_rows = warehouse.written_by(table, load_id)
        key = table.id_column
        if table in child_by_parent:
            child, fk_column = child_by_parent[table]
            referenced_keys = _get_references_in_key_range(
                added_rows, key, remaining[child].select(F.col(fk_column).alias(key))
            )
        else:
            referenced_keys = added_rows.select(key).limit(0)
        row_outcomes = added_rows.select(key).join(
            referenced_keys.withColumn("outcome", F.lit("kept")), key, "left"
        )
        row_outcomes = materialize(row_outcomes.fillna("removed", "outcome"), "judged")
        outcomes.append(format_rollback_outcomes(table, row_outcomes))

        if warehouse.in_place(table, load_id):
            retained_rows = added_rows.join(referenced_keys, key, "left_semi")
            other_load_rows = (
                warehouse.read_with_load(table)
                .filter(F.col(LOAD_COLUMN) != load_id)
                .drop(LOAD_COLUMN)
            )
            remaining[table] = other_load_rows.unionByName(retained_rows)
            writes.append(replace_load(table, load_id, retained_rows))
        else:
            keys_to_delete = row_outcomes.filter("outcome = 'removed'").drop("outcome")
            remaining[table] = anti_join(warehouse.read(table), keys_to_delete, [key])
            writes.append(warehouse.exchange(table, keys_to_delete))
    warehouse.commit(*writes)
    return union_all(outcomes)


def _get_references_in_key_range(
    added_rows: DataFrame, key: str, references: DataFrame
) -> DataFrame:
    """Return the distinct foreign key values between the minimum and maximum added key.

    The result is materialized and usually small, in which case Spark broadcasts it and avoids a shuffle.
    """
    key_range = F.broadcast(
        added_rows.agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
    )
    in_range = references.join(
        key_range, F.col(key).between(F.col("lowest"), F.col("highest")), "left_semi"
    )
    return materialize(in_range.distinct(), "references")


def format_rollback_outcomes(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.id_column}) AS row_key",
        "outcome",
    )
