"""Small lookup maps and constants embedded in the query plan as literals."""

import json
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, expr, from_json, lit, try_element_at


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if it is not found."""
    entries = [lit(item) for item in chain.from_iterable(mapping.items())]
    return try_element_at(create_map(*entries), key) if entries else lit(None)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a literal column of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def year_array(years: range) -> Column:
    return expr(f"sequence({years[0]}, {years[-1]})")
