"""Literals that are too large to build with one expression per entry."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a ``map<string, value_type>`` that the optimizer constant-folds into one literal."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type}>")
