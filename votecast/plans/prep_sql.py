"""Reference SQL (DuckDB dialect) for the preparation jobs, used to test them."""

from votecast.plans.features_sql import FEATURES_WITH
from votecast.plans.prep import CATEGORICAL_PREDICTORS, SCREENED_NUMERIC, indicator_name

_HISTORY = """
history AS (SELECT * FROM features WHERE season <> 2021 AND award_votes IS NOT NULL)"""

_NAMES = ", ".join(f"('{c}')" for c in SCREENED_NUMERIC)

NEAR_ZERO_VARIANCE_SQL = f"""{FEATURES_WITH},{_HISTORY},
long AS (
    UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in SCREENED_NUMERIC)} FROM history)
    ON {", ".join(SCREENED_NUMERIC)} INTO NAME column_name VALUE value
),
value_counts AS (SELECT column_name, value, count(*) AS cnt FROM long GROUP BY 1, 2),
ranked AS (
    SELECT column_name, cnt, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC) AS rn FROM value_counts
),
stats AS (
    SELECT column_name, max(cnt) FILTER (WHERE rn = 1) AS top1, max(cnt) FILTER (WHERE rn = 2) AS top2,
           count(*) AS n_distinct, sum(cnt) AS n_rows
    FROM ranked GROUP BY 1
),
names AS (SELECT * FROM (VALUES {_NAMES}) t(column_name))
SELECT n.column_name,
       CASE WHEN s.n_distinct > 1 THEN s.top1::DOUBLE / s.top2 END AS freq_ratio,
       100.0 * s.n_distinct / s.n_rows AS percent_unique,
       coalesce(s.n_distinct <= 1 OR (s.top1::DOUBLE / s.top2 > 19 AND 100.0 * s.n_distinct / s.n_rows <= 10), true)
           AS dropped
FROM names n LEFT JOIN stats s ON s.column_name = n.column_name"""

_ZV_COLUMNS = SCREENED_NUMERIC + list(CATEGORICAL_PREDICTORS)

ZERO_VARIANCE_SQL = f"""{FEATURES_WITH},{_HISTORY},
distinct_counts AS (
    SELECT {", ".join(f"count(DISTINCT {c}) AS {c}" for c in _ZV_COLUMNS)} FROM history
)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct <= 1 AS dropped
FROM (UNPIVOT distinct_counts ON {", ".join(_ZV_COLUMNS)} INTO NAME column_name VALUE n_distinct)"""


def _indicator(c: str, level: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '{level}' THEN 1.0 ELSE 0.0 END AS {indicator_name(c, level)}"


INDICATOR_COLUMNS_SQL = f"""{FEATURES_WITH}
SELECT match_id, player_id,
       {", ".join(_indicator(c, lv) for c, levels in CATEGORICAL_PREDICTORS.items() for lv in levels[1:])}
FROM features"""
