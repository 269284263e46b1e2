"""Min-max scaling within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votecast.functions.columns import null_safe_min_max_scale


def scale_within_groups(df: DataFrame, columns: Sequence[str], group_by: Sequence[str]) -> DataFrame:
    """Replace each column by (x - min) / (max - min) over its group; NULL when max equals min.

    One window per group, so one shuffle on the group keys. It is meant for small groups such
    as the players of a match: all rows of a group meet in one task. NULL keys form a group of their own.
    """
    group = Window.partitionBy(*group_by)
    return df.withColumns({c: null_safe_min_max_scale(F.col(c), F.min(c).over(group), F.max(c).over(group)) for c in columns})
