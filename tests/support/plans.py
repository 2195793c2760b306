"""Looking at the physical plans of the steps that a job runs on its way."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def noted_steps() -> Iterator[list[DataFrame]]:
    """A list that gets every table which the block checkpoints or writes."""
    steps = []

    def noting(action: Callable, rows_of: Callable[..., DataFrame]) -> Callable:
        def act(owner, *args, **options):
            steps.append(rows_of(owner))
            return action(owner, *args, **options)

        return act

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", noting(DataFrame.checkpoint, lambda rows: rows)
        )
        for write in (
            DataFrameWriter.parquet,
            DataFrameWriter.text,
            DataFrameWriter.csv,
            DataFrameWriter.json,
        ):
            patch.setattr(
                DataFrameWriter,
                write.__name__,
                noting(write, lambda writer: writer._df),
            )
        yield steps


def get_operator_columns(operator: str, steps: Iterable[DataFrame]) -> set[str]:
    """The columns that pass through an operator, such as `Sort`, in the plans that the steps started with."""

    def below(node) -> Iterator[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == operator:
            yield from node.schema().fieldNames()
        children = node.children()
        for place in range(children.size()):
            yield from below(children.apply(place))

    return {
        name
        for step in steps
        for name in below(step._jdf.queryExecution().executedPlan())
    }
