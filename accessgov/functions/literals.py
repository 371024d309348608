"""Complex-type literals for inlining small policy lookups into expressions, avoiding a join."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def typed_lit(value: dict | list, data_type: str) -> Column:
    """Return a map, struct or array of the given type. The optimiser constant-folds it into a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_lit(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal that keeps its element type when empty."""
    return typed_lit(list(values), "array<string>")


def lookup_string_array(key: Column | str, mapping: dict[str, Iterable[str]]) -> Column:
    """Return the string array for ``key`` in ``mapping``, or null if the key is missing."""
    lookup_map = typed_lit(
        {name: list(values) for name, values in mapping.items()},
        "map<string,array<string>>",
    )
    return try_element_at(lookup_map, key)
