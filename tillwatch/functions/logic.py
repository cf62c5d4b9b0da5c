"""Helpers for combining conditions and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

NAME_SEPARATOR = ", "


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none.

    Builds a balanced expression tree, which stays shallow even with hundreds of conditions.
    """
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Unlike ``array_compact``, this supports whole-stage codegen.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order.

    The result is an empty string or null if no condition is true.
    """
    names = [when(condition, name) for name, condition in conditions.items()]
    return names[0] if len(names) == 1 else concat_ws(NAME_SEPARATOR, *names)


def lookup_literal_map(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a string column in a small map literal embedded in the query plan; null if absent."""
    if not mapping:
        return lit(None).cast("string")
    literals = [lit(text) for pair in mapping.items() for text in pair]
    return try_element_at(create_map(*literals), key)
