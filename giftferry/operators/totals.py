"""Control totals collected while a table is written, without an extra scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class ControlTotals:
    """Named aggregates over a single table. Distinct aggregates are not supported."""

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation: Observation | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an ``Observation`` to ``df``. The result must be written without further transformations.

        The metrics are then collected by the write tasks, which Spark counts exactly once even if they are retried.
        A subsequent shuffle would lose that guarantee.
        """
        self._observation = Observation()
        return df.observe(self._observation, *self._aggregates)

    def of(self, written_df: DataFrame) -> dict[str, object]:
        """Return the totals after the write completes. Scans ``written_df`` only if the write was not observed."""
        return (
            self._observation.get
            if self._observation
            else written_df.agg(*self._aggregates).first().asDict()
        )
