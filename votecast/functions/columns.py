"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
it stays inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from votecast.functions.constants import FINAL_ROUND_NAMES

# Text that reads as a whole number once trimmed, such as "7" or "-2".
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# Text that reads as a plain decimal number once trimmed, such as "-12" or "88.5".
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Fantasy text the feed may legitimately carry: an optional minus and digits.
FANTASY_TEXT_PATTERN = r"^-?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: str | Column) -> Column:
    """Trimmed text as an int when it is a whole number, else NULL (finals, '1.5', junk)."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def lenient_double(text: str | Column) -> Column:
    """Trimmed text as a double when it is a plain number; NULL, 'NA', empty or junk give NULL."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def season_of(date: str | Column = "match_date") -> Column:
    return F.year(col_of(date)).cast("int")


def full_name(first: str | Column = "player_first_name",
              last: str | Column = "player_last_name") -> Column:
    """First and last name joined by one space, a missing part written as 'NA'."""
    return F.concat_ws(" ", F.coalesce(col_of(first), F.lit("NA")),
                       F.coalesce(col_of(last), F.lit("NA")))


def game_outcome(winner: str | Column = "match_winner",
                 team: str | Column = "player_team") -> Column:
    """'Win' when the winner is the player's team, 'Loss' otherwise (a draw too), NULL if unknown."""
    w, t = col_of(winner), col_of(team)
    return (F.when(w.isNull() | t.isNull(), F.lit(None).cast("string"))
            .when(w == t, F.lit("Win"))
            .otherwise(F.lit("Loss")))


def signed_margin(margin: str | Column = "match_margin",
                  team: str | Column = "player_team",
                  home: str | Column = "match_home_team") -> Column:
    """Home-minus-away margin from the player's side: negated unless the player is at home."""
    m = col_of(margin)
    return F.when(col_of(team) == col_of(home), m).otherwise(-m)


def in_levels(value: str | Column, levels: Sequence[str]) -> Column:
    """The value when it is exactly one of the levels, else NULL."""
    v = col_of(value)
    return F.when(v.isin(list(levels)), v)


def is_final_name(text: str | Column) -> Column:
    return col_of(text).isin(FINAL_ROUND_NAMES)


def null_safe_min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), NULL when the range is empty or any part is NULL."""
    return F.try_divide(x - lo, hi - lo)


def indicator(value: str | Column, level: str) -> Column:
    """1.0 when the value equals the level, 0.0 otherwise, NULL when the value is NULL."""
    v = col_of(value)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise((v == F.lit(level)).cast("double"))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns; stable across partitionings and runs."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])
