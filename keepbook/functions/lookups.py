"""Column expressions for lookups in small constant lists and mappings."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from keepbook.functions.numbers import ColumnOrName, as_column


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_col, as_column(key))


def position_in(values: Sequence, value: ColumnOrName) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or 0 if it is absent."""
    return array_position(lit(list(values)), as_column(value)).cast("int")


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    branches = [when(condition, name) for name, condition in cases.items()]
    return coalesce(*branches, lit(otherwise).cast("string"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
