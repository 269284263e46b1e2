"""Column helpers shared by the text operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(*columns: Column) -> list[Column]:
    """The columns, out of the optimizer's reach: a filter on them would else be moved below and compute them again."""
    return [F.inline(F.array(F.struct(*columns)))]
