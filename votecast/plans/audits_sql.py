"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from votecast.functions.constants import FINAL_ROUND_NAMES, MEDIA_VOTE_LEVELS, PERCENTAGE_STATISTICS
from votecast.plans.audits import COUNT_STATISTICS
from votecast.plans.features_sql import CURRENT_ROWS

_LEVELS = ", ".join(f"'{v}'" for v in MEDIA_VOTE_LEVELS)
_FINALS = ", ".join(f"'{v}'" for v in FINAL_ROUND_NAMES)


def _bad_text(c: str) -> str:
    return (f"({c} IS NOT NULL AND trim({c}) <> 'NA' AND trim({c}) <> '' "
            f"AND NOT regexp_matches(trim({c}), '^-?[0-9]+$'))")


FEED_VALIDATION_FAILURES_SQL = f"""
SELECT match_id, player_id, ingested_at, reason FROM (
    SELECT match_id, player_id, ingested_at, 'null_key' AS reason FROM player_match_stats
    WHERE match_id IS NULL OR player_id IS NULL
    UNION ALL
    SELECT match_id, player_id, ingested_at, 'negative_count' FROM player_match_stats
    WHERE {" OR ".join(f"coalesce({s} < 0, false)" for s in COUNT_STATISTICS)}
    UNION ALL
    SELECT match_id, player_id, ingested_at, 'bad_percentage' FROM player_match_stats
    WHERE {" OR ".join(f"coalesce({s} < 0 OR {s} > 100, false)" for s in PERCENTAGE_STATISTICS)}
    UNION ALL
    SELECT match_id, player_id, ingested_at, 'disposal_sum' FROM player_match_stats
    WHERE coalesce(disposals <> kicks + handballs, false)
    UNION ALL
    SELECT match_id, player_id, ingested_at, 'bad_fantasy_text' FROM player_match_stats
    WHERE {_bad_text("afl_fantasy_score")} OR {_bad_text("supercoach_score")}
    UNION ALL
    SELECT match_id, player_id, ingested_at, 'bad_round' FROM player_match_stats
    WHERE NOT coalesce(regexp_matches(match_round, '^[0-9]+$') OR match_round IN ({_FINALS}), false)
)"""

MEDIA_CODE_COUNTS_SQL = f"""
SELECT season, aflvotes, aflvotes IN ({_LEVELS}) AS valid, count(*) AS n_rows
FROM media_votes GROUP BY season, aflvotes"""

INCOMPLETE_CORRECTION_MATCHES_SQL = """
SELECT season, match_round, match_home_team, match_away_team, n_rows, total_votes, has_3, has_2, has_1 FROM (
    SELECT season, match_round, match_home_team, match_away_team, count(*) AS n_rows,
           CAST(sum(votes) AS BIGINT) AS total_votes,
           count(*) FILTER (WHERE votes = 3) AS n3, count(*) FILTER (WHERE votes = 2) AS n2,
           count(*) FILTER (WHERE votes = 1) AS n1,
           bool_or(votes = 3) AS has_3, bool_or(votes = 2) AS has_2, bool_or(votes = 1) AS has_1
    FROM vote_corrections GROUP BY 1, 2, 3, 4)
WHERE NOT (n_rows = 3 AND n3 = 1 AND n2 = 1 AND n1 = 1)"""

FEED_DELIVERY_QUALITY_SQL = """
WITH per_key AS (
    SELECT CAST(year(match_date) AS INTEGER) AS season, match_id, player_id, count(*) AS n,
           count(DISTINCT ingested_at) AS n_times, max(ingested_at) AS latest, max(match_date) AS match_date
    FROM player_match_stats GROUP BY 1, 2, 3
)
SELECT season, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_player_matches,
       CAST(sum(n - n_times) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE n_times > 1) AS n_corrected,
       count(*) FILTER (WHERE date_diff('day', match_date, CAST(latest AS DATE)) >= 2) AS n_late
FROM per_key GROUP BY season"""

IRREGULAR_AWARD_MATCHES_SQL = f"""WITH {CURRENT_ROWS}
SELECT season, match_id, n_rows, total_votes, n_voted, has_3, has_2, has_1 FROM (
    SELECT season, match_id, count(*) AS n_rows, CAST(sum(award_votes) AS BIGINT) AS total_votes,
           count(*) FILTER (WHERE award_votes > 0) AS n_voted,
           count(*) FILTER (WHERE award_votes = 3) AS n3, count(*) FILTER (WHERE award_votes = 2) AS n2,
           count(*) FILTER (WHERE award_votes = 1) AS n1,
           bool_or(award_votes = 3) AS has_3, bool_or(award_votes = 2) AS has_2, bool_or(award_votes = 1) AS has_1
    FROM regular WHERE season BETWEEN 2016 AND 2019 GROUP BY 1, 2)
WHERE NOT (n3 = 1 AND n2 = 1 AND n1 = 1 AND n_voted = 3)"""
