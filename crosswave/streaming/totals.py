"""Incremental maintenance of small aggregate tables from a large table's changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crosswave.sinks.snapshots import SnapshotTable


def apply_pending_deltas(
    totals: SnapshotTable,
    state: SnapshotTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Update ``totals`` with the deltas from changes to ``state`` since the last applied version.

    The totals are committed together with the state version they reflect, so a failure between the state commit and
    the totals commit neither loses nor double-counts a change.
    """
    deltas = compute_deltas(
        state.changes_since(totals.version.notes.get("state_version", 0))
    )
    if totals.exists:
        deltas = deltas.union(totals.read().select(deltas.columns))
    totals.replace(aggregate(deltas), state_version=state.version.number)
