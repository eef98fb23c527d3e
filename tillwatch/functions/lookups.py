"""Small lookup tables inlined as literal expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, parse_json, try_element_at


def literal_array(values: Sequence[str] | Sequence[int]) -> Column:
    """Return an array literal. ``lit`` would make several JVM calls per element."""
    element_type = (
        "string" if any(isinstance(value, str) for value in values) else "int"
    )
    return parse_json(lit(json.dumps(values))).cast(f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping[str, str] | Mapping[str, int]) -> Column:
    """Return the value for ``key``, or null. Lookup is a linear scan, so keep the mapping small."""
    map_column = map_from_arrays(
        literal_array(list(mapping)), literal_array(list(mapping.values()))
    )
    return try_element_at(map_column, key)
