"""Erase accounts from the stored history, latest views and audience summaries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewlytics.operators.summaries import audience_summaries
from viewlytics.operators.views import (
    AUDIENCE_VALUES,
    clean_views,
    has_account,
    latest_views,
)
from viewlytics.plans.incremental import LATEST_VIEWS
from viewlytics.schema import FEED_VIEW_COLUMNS
from viewlytics.scratch import lookup_side
from viewlytics.sinks.store import TableStore

log = logging.getLogger(__name__)

VIEW_HISTORY = "view_history"
_TABLES_WITH_ACCOUNTS = (VIEW_HISTORY, LATEST_VIEWS)


@dataclass(frozen=True)
class ErasureReport:
    """Counts of erased and remaining history rows, and the folders still to be purged."""

    rows_erased: int
    rows_left: int
    folders_to_purge: list[str]


def store_audience(events: DataFrame, target: str) -> None:
    """Write the cleaned event history, the latest views and both audience summaries."""
    with TableStore(events.sparkSession, target).commit() as commit:
        history_df = commit.replace(
            VIEW_HISTORY, clean_views(events).select(*FEED_VIEW_COLUMNS)
        )
        latest_df = commit.replace(
            LATEST_VIEWS, latest_views(history_df, AUDIENCE_VALUES)
        )
        commit.replace_all(audience_summaries(latest_df))


def erase_accounts(
    requests: DataFrame, target: str, purge: Callable[[str], None] | None = None
) -> ErasureReport:
    """Rewrite the :func:`store_audience` tables without the accounts in ``requests``.

    Duplicate requests and those without a positive ``user_id`` are ignored. All four tables are
    updated in a single commit, which is skipped if no rows match.

    Folders from earlier versions still contain the erased rows, and the library never deletes from
    a target. Each folder is passed to the ``purge`` callback for deletion. Without a callback, the
    folders are listed in the report, and erasure is complete only once they are deleted. An
    interrupted run can safely be retried.
    """
    store = TableStore(requests.sparkSession, target)
    accounts = lookup_side(requests.filter(has_account()).select("user_id").distinct())
    rows_erased = store.read(VIEW_HISTORY).join(accounts, "user_id", "semi").count()
    if rows_erased:
        with store.commit() as commit:
            commit.replace_all(
                {
                    t: commit.read(t).join(accounts, "user_id", "anti")
                    for t in _TABLES_WITH_ACCOUNTS
                }
            )
            commit.replace_all(audience_summaries(commit.read(LATEST_VIEWS)))

    def list_stale_folders() -> list[str]:
        return [
            folder
            for table in _TABLES_WITH_ACCOUNTS
            for folder in store.unused_folders(table)
        ]

    if purge is not None:
        for folder in list_stale_folders():
            purge(folder)
    report = ErasureReport(
        rows_erased, store.read(VIEW_HISTORY).count(), list_stale_folders()
    )
    if report.folders_to_purge:
        log.warning(
            "erased rows remain until these are deleted: %s", report.folders_to_purge
        )
    return report
