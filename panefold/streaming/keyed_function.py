"""A caller's function with state per key, in a stream.

The state lies in Spark's state store and is saved with every micro-batch, so that a restarted stream goes on with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor

#: Gets the key, the key's new rows in order and its state (None at first); returns rows to emit and the new state.
KeyedFunction = Callable[[tuple, list[Row], tuple | None], tuple[Iterable[Row], tuple]]


class _Processor(StatefulProcessor):
    def __init__(self, function: KeyedFunction, order: Sequence[str], state_schema: str):
        self.function, self.order, self.state_schema = function, list(order), state_schema

    def init(self, handle) -> None:
        self.state = handle.getValueState("state", self.state_schema)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        ordered = sorted(rows, key=lambda row: tuple(row[c] for c in self.order))
        out, state = self.function(key, ordered, self.state.get() if self.state.exists() else None)
        self.state.update(state)
        return iter(out)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update(tuple(initialState))

    def close(self) -> None:
        pass


def with_keyed_state(records: DataFrame, keys: Sequence[str], order: Sequence[str], function: KeyedFunction, schema: str,
                     state_schema: str, initial: DataFrame | None = None) -> DataFrame:
    """Run ``function`` over a stream's rows of each key. Within a micro-batch a key's rows come in ``order``, whose
    columns are never null; they are held in memory, so a hot key needs micro-batches of limited size
    (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``). A new stream starts from ``initial``, a row of state per key that
    also has the key's columns, if given."""
    start = None if initial is None else initial.groupBy(*keys)
    return records.groupBy(*keys).transformWithState(_Processor(function, order, state_schema), schema, "append", "none", start)
