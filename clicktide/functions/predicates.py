"""Multi-column predicates and conditional aggregates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to support thousands of terms."""
    terms = list(conditions) or [F.lit(False)]
    while len(terms) > 1:
        terms = [
            reduce(operator.or_, terms[i : i + 2]) for i in range(0, len(terms), 2)
        ]
    return terms[0]


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in columns)


def sum_if(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows that match the condition, returning 0 if none match."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(F.when(condition, column)), F.lit(0))
