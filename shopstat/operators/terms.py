"""Model terms learned from one table and applied to another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LEVELS = 1000


@dataclass
class TermList:
    """Numeric terms and categorical ones with the levels they had when they were learned, in order.

    A term is a group of columns: a numeric one has its own, a categorical one an indicator for each level
    but the first. A level that was not there when the terms were learned gives zeros, like the first one.
    """

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def learn(cls, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> "TermList":
        """The terms of ``rows``; a column with more than MOST_LEVELS levels is refused, as its model would not fit the driver."""
        found = rows.agg(*[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in categorical]) if _bounded(rows, categorical) else None
        return cls(list(numeric), {c: list(found.first()[c]) for c in categorical} if found is not None else {})

    @property
    def groups(self) -> dict[str, list[str]]:
        """The names of each term's columns."""
        return {c: [c] for c in self.numeric} | {c: [f"{c}={level}" for level in levels[1:]] for c, levels in self.levels.items()}

    @property
    def columns(self) -> dict[str, Column]:
        """All columns by name, to be evaluated over any rows that have the terms' own columns."""
        found = {c: F.col(c).cast("double") for c in self.numeric}
        for c, levels in self.levels.items():
            found |= {f"{c}={level}": F.coalesce(F.col(c).cast("string") == level, F.lit(False)).cast("double") for level in levels[1:]}
        return found


def _bounded(rows: DataFrame, categorical: Sequence[str]) -> bool:
    if not categorical:
        return False
    counts = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in categorical]).first()
    for c in categorical:
        if counts[c] > MOST_LEVELS:
            raise ValueError(f"{c} has about {counts[c]} levels, more than {MOST_LEVELS}")
    return True
