"""Array expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent in one JVM call instead of ``F.lit``'s one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def has_duplicates(values: Column | str) -> Column:
    """Return whether an array contains duplicates, treating nulls as equal."""
    return F.size(F.array_distinct(values)) < F.size(values)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so the optimizer won't inline it into later filters."""
    return F.explode(F.array(expr))
