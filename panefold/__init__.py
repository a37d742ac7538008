"""panefold: event-stream and change-log analytics on Spark DataFrames.

The package turns raw captured inputs (broker messages, socket lines and
database change envelopes) into typed records, and offers the event-time
machinery that stream jobs need: tumbling panes, watermarks with disorder
and allowed lateness, early and per-record firings, per-key running state,
as-of enrichment from a side stream, change-log compaction and routed,
retried or idempotent delivery.

Every order-dependent operator takes an explicit arrival order, so a stored
log replays deterministically in batch and gives the same rows as the
stream form.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    # Functions handed to mapInPandas and applyInPandas are pickled with their
    # code, so executors need no installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
