"""Reference SQL (DuckDB dialect) for the feature jobs, used to test them.

Each constant states what one job returns over the raw tables registered as
views under their own names. The tests run them in DuckDB and compare.
"""

from votecast.functions.constants import FINAL_ROUND_NAMES, MEDIA_VOTE_LEVELS
from votecast.plans.features import FEATURE_COLUMNS, SCALED_COLUMNS, kept_statistics

_LEVELS = ", ".join(f"'{v}'" for v in MEDIA_VOTE_LEVELS)
_FINALS = ", ".join(f"'{v}'" for v in FINAL_ROUND_NAMES)
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _lenient(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '{_NUMBER}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


CURRENT_ROWS = """
current_rows AS (
    SELECT * EXCLUDE (_delivery) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, player_id
                                     ORDER BY ingested_at DESC NULLS LAST) AS _delivery
        FROM player_match_stats)
    WHERE _delivery = 1
),
regular AS (
    SELECT * REPLACE (TRY_CAST(trim(match_round) AS INTEGER) AS match_round),
           CAST(year(match_date) AS INTEGER) AS season
    FROM current_rows
    WHERE regexp_matches(trim(match_round), '^[+-]?[0-9]+$')
)"""

# The latest delivery of every feed record, all rounds and columns.
LATEST_FEED_DELIVERIES_SQL = f"""
WITH {CURRENT_ROWS}
SELECT * FROM current_rows"""

SIDE_TABLES = """
media AS (SELECT match_id, player_id, any_value(aflvotes) AS aflvotes FROM media_votes GROUP BY 1, 2),
coach AS (SELECT match_id, player_id, any_value(cc_votes) AS cc_votes FROM coach_votes GROUP BY 1, 2),
fantasy AS (SELECT match_id, player_id, any_value(sc_new) AS sc_new, any_value(af_new) AS af_new
            FROM fantasy_scores GROUP BY 1, 2)"""

PRIOR_RATES = """
season_rates AS (
    SELECT season, player_id,
           CASE WHEN count(award_votes) = count(*) THEN sum(award_votes)::DOUBLE / count(*) END AS rate
    FROM regular WHERE season BETWEEN 2016 AND 2021 GROUP BY 1, 2
),
prior_rates AS (
    SELECT season, player_id, coalesce(lag_rate, 0.0) AS lag_award_votes FROM (
        SELECT season, player_id, lag(rate) OVER (PARTITION BY player_id ORDER BY season) AS lag_rate
        FROM season_rates)
    WHERE season BETWEEN 2017 AND 2021
)"""

_STATS = [s for s in kept_statistics() if s not in ("afl_fantasy_score", "supercoach_score")]
_REQUIRED = [c for c in FEATURE_COLUMNS if c not in ("award_votes", "aflvotes")]
_DOUBLE_REQUIRED = ["lag_award_votes"] + SCALED_COLUMNS


def _scaled(c: str) -> str:
    w = "OVER (PARTITION BY season, match_id)"
    return (f"CASE WHEN max({c}) {w} = min({c}) {w} THEN NULL "
            f"ELSE ({c} - min({c}) {w}) / (max({c}) {w} - min({c}) {w}) END AS {c}")


FEATURE_ROWS = f"""
wide AS (
    SELECT r.season, r.match_round, r.match_id, r.match_date, r.match_home_team, r.match_away_team,
           CASE WHEN r.match_winner IS NULL OR r.player_team IS NULL THEN NULL
                WHEN r.match_winner = r.player_team THEN 'Win' ELSE 'Loss' END AS game_outcome,
           CASE WHEN r.player_team = r.match_home_team THEN r.match_margin ELSE -r.match_margin END AS game_margin,
           r.player_id,
           coalesce(r.player_first_name, 'NA') || ' ' || coalesce(r.player_last_name, 'NA') AS player_name,
           r.player_team, r.award_votes, p.lag_award_votes, m.aflvotes,
           {", ".join("r." + s for s in _STATS)},
           coalesce({_lenient("r.afl_fantasy_score")}, f.af_new) AS afl_fantasy_score,
           coalesce({_lenient("r.supercoach_score")}, f.sc_new) AS supercoach_score,
           c.cc_votes
    FROM regular r
    LEFT JOIN prior_rates p ON p.season = r.season AND p.player_id = r.player_id
    LEFT JOIN media m ON m.match_id = r.match_id AND m.player_id = r.player_id
    LEFT JOIN coach c ON c.match_id = r.match_id AND c.player_id = r.player_id
    LEFT JOIN fantasy f ON f.match_id = r.match_id AND f.player_id = r.player_id
    WHERE r.season BETWEEN 2017 AND 2021
),
complete AS (
    SELECT * FROM wide
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)}
      AND {" AND ".join(f"NOT isnan({c})" for c in _DOUBLE_REQUIRED)}
),
corrections AS (
    SELECT season, match_round, match_home_team, match_away_team, player_id, any_value(votes) AS votes
    FROM vote_corrections WHERE season = 2020 GROUP BY 1, 2, 3, 4, 5
),
patched AS (
    SELECT c.* REPLACE (
               CASE WHEN c.season = 2020 THEN coalesce(v.votes, 0) ELSE c.award_votes END AS award_votes,
               CASE WHEN c.aflvotes IN ({_LEVELS}) THEN c.aflvotes END AS aflvotes)
    FROM complete c
    LEFT JOIN corrections v
      ON v.season = c.season AND v.match_round = c.match_round AND v.match_home_team = c.match_home_team
     AND v.match_away_team = c.match_away_team AND v.player_id = c.player_id
),
features AS (
    SELECT {", ".join(c for c in FEATURE_COLUMNS if c not in SCALED_COLUMNS)},
           {", ".join(_scaled(c) for c in SCALED_COLUMNS)}
    FROM patched
)"""

FEATURES_WITH = f"WITH {CURRENT_ROWS},{SIDE_TABLES},{PRIOR_RATES},{FEATURE_ROWS}"

MATCH_FEATURES_SQL = f"{FEATURES_WITH}\nSELECT {', '.join(FEATURE_COLUMNS)} FROM features"

REGULAR_SEASON_ROWS_SQL = f"""WITH {CURRENT_ROWS}
SELECT season, match_round, match_id, player_id, player_team FROM regular"""

PLAYER_MATCH_BASE_SQL = f"""WITH {CURRENT_ROWS}
SELECT season, match_id, player_id,
       coalesce(player_first_name, 'NA') || ' ' || coalesce(player_last_name, 'NA') AS player_name,
       player_team,
       CASE WHEN match_winner IS NULL OR player_team IS NULL THEN NULL
            WHEN match_winner = player_team THEN 'Win' ELSE 'Loss' END AS game_outcome,
       CASE WHEN player_team = match_home_team THEN match_margin ELSE -match_margin END AS game_margin
FROM regular"""

PRIOR_SEASON_VOTE_RATE_SQL = f"""WITH {CURRENT_ROWS},{PRIOR_RATES}
SELECT season, player_id, lag_award_votes FROM prior_rates"""

MEDIA_CODES_ATTACHED_SQL = f"""WITH {CURRENT_ROWS},{SIDE_TABLES}
SELECT r.match_id, r.player_id, CASE WHEN m.aflvotes IN ({_LEVELS}) THEN m.aflvotes END AS aflvotes
FROM regular r LEFT JOIN media m ON m.match_id = r.match_id AND m.player_id = r.player_id"""

COACH_VOTES_ATTACHED_SQL = f"""WITH {CURRENT_ROWS},{SIDE_TABLES}
SELECT r.match_id, r.player_id, c.cc_votes
FROM regular r LEFT JOIN coach c ON c.match_id = r.match_id AND c.player_id = r.player_id"""

BACKFILLED_FANTASY_SCORES_SQL = f"""WITH {CURRENT_ROWS},{SIDE_TABLES}
SELECT r.match_id, r.player_id,
       coalesce({_lenient("r.afl_fantasy_score")}, f.af_new) AS afl_fantasy_score,
       coalesce({_lenient("r.supercoach_score")}, f.sc_new) AS supercoach_score
FROM current_rows r LEFT JOIN fantasy f ON f.match_id = r.match_id AND f.player_id = r.player_id"""

PATCHED_2020_LABELS_SQL = f"""WITH {CURRENT_ROWS},
corrections AS (
    SELECT season, match_round, match_home_team, match_away_team, player_id, any_value(votes) AS votes
    FROM vote_corrections WHERE season = 2020 GROUP BY 1, 2, 3, 4, 5
)
SELECT r.season, r.match_id, r.player_id,
       CASE WHEN r.season = 2020 THEN coalesce(v.votes, r.award_votes) ELSE r.award_votes END AS award_votes
FROM regular r
LEFT JOIN corrections v
  ON v.season = r.season AND v.match_round = r.match_round AND v.match_home_team = r.match_home_team
 AND v.match_away_team = r.match_away_team AND v.player_id = r.player_id"""

MATCH_SCALED_DISPOSALS_SQL = f"""WITH {CURRENT_ROWS},{SIDE_TABLES},
kept AS (
    SELECT r.match_id, r.player_id, r.disposals,
           coalesce({_lenient("r.supercoach_score")}, f.sc_new) AS supercoach_score
    FROM regular r LEFT JOIN fantasy f ON f.match_id = r.match_id AND f.player_id = r.player_id
)
SELECT match_id, player_id,
       CASE WHEN max(disposals) OVER w = min(disposals) OVER w THEN NULL
            ELSE (disposals - min(disposals) OVER w) / (max(disposals) OVER w - min(disposals) OVER w) END AS disposals,
       CASE WHEN max(supercoach_score) OVER w = min(supercoach_score) OVER w THEN NULL
            ELSE (supercoach_score - min(supercoach_score) OVER w)
                 / (max(supercoach_score) OVER w - min(supercoach_score) OVER w) END AS supercoach_score
FROM kept
WHERE disposals IS NOT NULL AND supercoach_score IS NOT NULL
WINDOW w AS (PARTITION BY match_id)"""

_COMPLETE_STATS = " AND ".join(f"r.{s} IS NOT NULL AND NOT isnan(r.{s})" for s in _STATS)

COMPLETE_ROW_COUNTS_SQL = f"""WITH {CURRENT_ROWS},{SIDE_TABLES},
wide AS (
    SELECT r.*, m.aflvotes, c.cc_votes,
           coalesce({_lenient("r.afl_fantasy_score")}, f.af_new) AS fantasy,
           coalesce({_lenient("r.supercoach_score")}, f.sc_new) AS supercoach
    FROM regular r
    LEFT JOIN media m ON m.match_id = r.match_id AND m.player_id = r.player_id
    LEFT JOIN coach c ON c.match_id = r.match_id AND c.player_id = r.player_id
    LEFT JOIN fantasy f ON f.match_id = r.match_id AND f.player_id = r.player_id
    WHERE r.season BETWEEN 2017 AND 2021
)
SELECT season, count(*) AS n_rows,
       count(*) FILTER (WHERE match_winner IS NOT NULL AND aflvotes IS NOT NULL AND cc_votes IS NOT NULL AND NOT isnan(cc_votes)
                          AND fantasy IS NOT NULL AND supercoach IS NOT NULL
                          AND {_COMPLETE_STATS.replace("r.", "")}) AS n_complete
FROM wide GROUP BY season"""

HISTORY_SCORING_COUNTS_SQL = f"""{FEATURES_WITH}
SELECT season, CASE WHEN season <> 2021 THEN 'history' ELSE 'score' END AS "set",
       count(*) AS n_rows,
       CASE WHEN season <> 2021 THEN count(*) FILTER (WHERE award_votes = 0) END AS n_0,
       CASE WHEN season <> 2021 THEN count(*) FILTER (WHERE award_votes = 1) END AS n_1,
       CASE WHEN season <> 2021 THEN count(*) FILTER (WHERE award_votes = 2) END AS n_2,
       CASE WHEN season <> 2021 THEN count(*) FILTER (WHERE award_votes = 3) END AS n_3
FROM features GROUP BY 1, 2"""

FINALS_LIST = _FINALS
