"""Figures about groups of current rows, kept up to date from a stream of row changes.

One function keeps the last image of every row and passes on what a batch adds to or takes from each group. A second one
keeps, per group, how often each name and each birth date occurs, and reports the group's new figures. So a change costs
the same however many rows there are, and the state store keeps both exact when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor

from panefold.streaming.keyed_function import with_keyed_state

ORDER = ["snap", "file", "pos", "row"]
_IMAGE = "snap int, file string, pos long, row int, op string, server string, s_name string, s_birth date"
_MOVE = "server string, birth_year int, s_name string, s_birth date, step int"
FIGURES = "server string, birth_year int, n_students long, n_names long, first_birth date, last_birth date"


def moves(key: tuple, changes: list[Row], held: tuple | None) -> tuple[Iterable[Row], tuple]:
    """What the last change of a row takes out of its old group and adds to its new one; older changes change nothing."""
    last = tuple(changes[-1][c] for c in (*ORDER, "op", "server", "s_name", "s_birth"))
    if held is not None and held[:4] >= last[:4]:
        return [], held
    rows = []
    for image, step in ((held, -1), (last, 1)):
        if image is not None and image[4] != "d":
            server, name, birth = image[5:]
            rows.append(Row(server=server, birth_year=birth and birth.year, s_name=name, s_birth=birth, step=step))
    if len(rows) == 2 and rows[0][:4] == rows[1][:4]:
        rows = []
    return rows, last


class _GroupFigures(StatefulProcessor):
    def init(self, handle) -> None:
        self.students = handle.getValueState("students", "n long, names long")
        self.names = handle.getMapState("names", "s_name string", "n long")
        self.births = handle.getMapState("births", "s_birth date", "n long")

    @staticmethod
    def _step(counts, value, step: int) -> int:
        """Count a value up or down; returns how many distinct values that adds."""
        before = counts.getValue((value,))[0] if counts.containsKey((value,)) else 0
        if before + step:
            counts.updateValue((value,), (before + step,))
        else:
            counts.removeKey((value,))
        return bool(before + step) - bool(before)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        n, names = self.students.get() if self.students.exists() else (0, 0)
        for row in rows:
            n += row.step
            if row.s_name is not None:
                names += self._step(self.names, row.s_name, row.step)
            if row.s_birth is not None:
                self._step(self.births, row.s_birth, row.step)
        self.students.update((n, names))
        births = [birth for birth, in self.births.keys()]  # a year's days at most
        yield Row(server=key[0], birth_year=key[1], n_students=n, n_names=names, first_birth=min(births, default=None),
                  last_birth=max(births, default=None))

    def close(self) -> None:
        pass


def group_figures(changes: DataFrame) -> DataFrame:
    """New figures of every server and birth year that a batch of student changes touches; a group without students has 0."""
    moved = with_keyed_state(changes, ["s_id"], ORDER, moves, _MOVE, _IMAGE)
    return moved.groupBy("server", "birth_year").transformWithState(_GroupFigures(), FIGURES, "append", "none")
