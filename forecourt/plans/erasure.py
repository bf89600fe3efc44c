"""Erase the personal data (PII) of deleted accounts, which the append-only lake would otherwise retain forever."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from forecourt.functions.json_rows import parse_json_row
from forecourt.operators.changes import DELETE, filter_table_changes
from forecourt.operators.keyed import latest, join_dimension
from forecourt.schemas import (
    BIGINT,
    PROFILES,
    TEXT,
    TIMESTAMP,
    USERS,
    ShopTable,
    columns,
)
from forecourt.sources.lake import Lake
from forecourt.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# ``id`` is the change's log position. ``user_id`` is a separate column so that it survives erasure of the row images.
ACCOUNT_CHANGES = ShopTable(
    name="change_log",
    source_name="change_log",
    lake_folder="accountChanges",
    schema=columns(
        id=BIGINT,
        user_id=BIGINT,
        source_table=TEXT,
        op=TEXT,
        changed_at=TIMESTAMP,
        before_row=TEXT,
        after_row=TEXT,
    ),
)
PERSONAL_COLUMNS = {
    USERS: ("email", "firstname", "lastname", "username"),
    PROFILES: ("address", "city", "country", "postcode"),
    ACCOUNT_CHANGES: ("before_row", "after_row"),
}

_OWNER_SCHEMA = columns(id=BIGINT, user_id=BIGINT)


def retain_account_changes(change_log: DataFrame, lake: Lake) -> int:
    """Append the deduplicated user and profile changes that aren't in the lake yet, and return their count."""
    changes = (
        filter_table_changes(change_log, USERS, PROFILES)
        .withColumnRenamed("log_pos", "id")
        .dropDuplicates(["id"])
    )
    new_changes = changes.join(
        lake.read(ACCOUNT_CHANGES).select("id"), "id", "left_anti"
    )
    user_id_candidates = []
    for image in ("after", "before"):
        new_changes = new_changes.withColumn(
            image, parse_json_row(col(f"{image}_row"), _OWNER_SCHEMA)
        )
        is_user_change = col("source_table") == USERS.source_name
        user_id_candidates.append(
            when(is_user_change, col(f"{image}.id")).otherwise(col(f"{image}.user_id"))
        )
    return lake.append(
        ACCOUNT_CHANGES,
        new_changes.withColumn("user_id", coalesce(*user_id_candidates)),
    )


def get_deleted_accounts(lake: Lake) -> DataFrame:
    """Return the ``user_id`` of each account whose latest retained change is a delete."""
    changes = (
        lake.read(ACCOUNT_CHANGES)
        .filter(col("source_table") == USERS.source_name)
        .dropna(subset="user_id")
    )
    latest_changes = latest(changes.select("user_id", "id", "op"), ["user_id"], ["id"])
    return latest_changes.filter(col("op") == DELETE).select("user_id")


def get_erasure_status(
    lake: Lake, table: ShopTable, deleted_accounts: DataFrame
) -> DataFrame:
    """Return a dataset with each row's ``user_id``, account ``deleted`` flag and non-null PII count (``values_left``)."""
    df = lake.read(table).withColumn(
        "user_id", col("id" if table == USERS else "user_id")
    )
    flagged = join_dimension(
        df, deleted_accounts.withColumn("deleted", lit(True)), "user_id", "left"
    ).fillna({"deleted": False})
    return flagged.withColumn(
        "values_left",
        sum(isnotnull(name).cast("int") for name in PERSONAL_COLUMNS[table]),
    )


def erase_deleted_accounts(lake: Lake) -> list[str]:
    """Rewrite users, profiles and retained changes with the PII columns of deleted accounts set to null.

    No rows are removed, so the ingest high-water marks stay valid. Datasets with nothing left to erase are skipped,
    so the job is idempotent. Returns the superseded folders, which still hold the old values: this library never
    deletes the output of an earlier run, so the erasure is complete only once the caller has removed them.
    """
    with scratch_scope():
        deleted_accounts = materialize(get_deleted_accounts(lake))
        for table, pii_cols in PERSONAL_COLUMNS.items():
            status_df = get_erasure_status(lake, table, deleted_accounts)
            if not status_df.filter("deleted AND values_left > 0").isEmpty():
                erased = status_df.withColumns(
                    {name: when(~col("deleted"), col(name)) for name in pii_cols}
                )
                log.info("%s: rewrote %d rows", table.name, lake.compact(table, erased))
    return [
        folder
        for table in PERSONAL_COLUMNS
        for folder in lake.superseded_folders(table)
    ]
