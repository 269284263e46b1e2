"""Reference SQL (DuckDB dialect) for the report jobs, used to test them."""

from votecast.functions.constants import DEFAULT_LOGO
from votecast.plans.features_sql import (
    COACH_VOTES_ATTACHED_SQL,
    CURRENT_ROWS,
    FEATURES_WITH,
    MATCH_SCALED_DISPOSALS_SQL,
    MEDIA_CODES_ATTACHED_SQL,
    PATCHED_2020_LABELS_SQL,
    _lenient,
)

SCORE_VOTES = f"""
scored_rows AS (
    SELECT r.match_id, r.player_id, r.match_date, r.player_team, r.disposals,
           coalesce({_lenient("r.supercoach_score")}, f.sc_new) AS supercoach_score
    FROM regular r LEFT JOIN (SELECT match_id, player_id, any_value(sc_new) AS sc_new FROM fantasy_scores GROUP BY 1, 2) f
      ON f.match_id = r.match_id AND f.player_id = r.player_id
    WHERE r.season = 2021
),
scaled AS (
    SELECT *,
        coalesce(CASE WHEN max(disposals) OVER w = min(disposals) OVER w THEN NULL
             ELSE (disposals - min(disposals) OVER w) / (max(disposals) OVER w - min(disposals) OVER w) END, 0.0)
      + coalesce(CASE WHEN max(supercoach_score) OVER w = min(supercoach_score) OVER w THEN NULL
             ELSE (supercoach_score - min(supercoach_score) OVER w)
                  / (max(supercoach_score) OVER w - min(supercoach_score) OVER w) END, 0.0) AS score
    FROM scored_rows WHERE disposals IS NOT NULL AND supercoach_score IS NOT NULL
    WINDOW w AS (PARTITION BY match_id)
),
awarded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY score DESC, player_id) AS place FROM scaled)
    WHERE place <= 3
)"""

VOTES_BY_SCORE_SQL = f"""WITH {CURRENT_ROWS},{SCORE_VOTES}
SELECT match_id, player_id, score, CAST(4 - place AS INTEGER) AS votes FROM awarded"""

SCORE_LEADERBOARD_SQL = f"""WITH {CURRENT_ROWS},{SCORE_VOTES},
totals AS (
    SELECT player_id, CAST(sum(4 - place) AS BIGINT) AS total,
           arg_max(player_team, (match_date, match_id)) AS player_team
    FROM awarded GROUP BY player_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, player_id) AS INTEGER) AS rank, player_id, player_team, total
FROM totals ORDER BY rank LIMIT 15"""

RESOLVED = f"""
identities AS (
    SELECT DISTINCT coalesce(player_first_name, 'NA') || ' ' || coalesce(player_last_name, 'NA') AS player_name,
           player_id, player_team, match_home_team, match_away_team
    FROM regular WHERE season = 2021
),
resolved AS (
    SELECT v.round AS match_round, v.match_home_team, v.match_away_team, i.player_team, i.player_id,
           v.player_name, v.pred_0, v.pred_1, v.pred_2, v.pred_3, v.expected_votes, v.predicted_votes
    FROM reviewed_votes v LEFT JOIN identities i
      ON i.player_name = v.player_name AND i.match_home_team = v.match_home_team
     AND i.match_away_team = v.match_away_team
)"""

RESOLVED_VOTES_SQL = f"""WITH {CURRENT_ROWS},{RESOLVED}
SELECT * FROM resolved"""

VOTE_TOTALS = """
totals AS (
    SELECT player_id, player_name, player_team, CAST(sum(predicted_votes) AS BIGINT) AS total
    FROM resolved GROUP BY ALL
)"""

VOTE_TOTALS_SQL = f"""WITH {CURRENT_ROWS},{RESOLVED},{VOTE_TOTALS}
SELECT * FROM totals"""

AVERAGES = """
averages AS (
    SELECT player_id, player_name, player_team,
           CASE WHEN count(disposals) = count(*) THEN avg(disposals) END AS average_disposals,
           CASE WHEN count(supercoach_score) = count(*) THEN avg(supercoach_score) END AS average_supercoach
    FROM features WHERE season = 2021 GROUP BY ALL
)"""

PLAYER_AVERAGES_SQL = f"""{FEATURES_WITH},{AVERAGES}
SELECT * FROM averages"""

TEAM_LOGOS_SQL = f"""
SELECT t.team, coalesce(l.logo, '{DEFAULT_LOGO}') AS logo
FROM (SELECT DISTINCT player_team AS team FROM player_match_stats WHERE year(match_date) = 2021) t
LEFT JOIN team_logos l ON l.team = t.team"""

LEADERBOARD_SQL = f"""{FEATURES_WITH},{RESOLVED},{VOTE_TOTALS},{AVERAGES},
top AS (
    SELECT *, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, player_id NULLS LAST,
                                      player_name NULLS LAST, player_team NULLS LAST) AS INTEGER) AS rank
    FROM totals
)
SELECT t.rank, t.player_name, coalesce(l.logo, '{DEFAULT_LOGO}') AS logo, t.player_team AS team,
       a.average_disposals, a.average_supercoach, t.total AS total_predicted_votes
FROM top t
LEFT JOIN averages a ON a.player_id IS NOT DISTINCT FROM t.player_id
     AND a.player_name IS NOT DISTINCT FROM t.player_name AND a.player_team IS NOT DISTINCT FROM t.player_team
LEFT JOIN team_logos l ON l.team = t.player_team
WHERE t.rank <= 15"""


VOTES_FOUND_WITHOUT_MODEL_SQL = f"""
WITH labels AS ({PATCHED_2020_LABELS_SQL}), coaches AS ({COACH_VOTES_ATTACHED_SQL}), media AS ({MEDIA_CODES_ATTACHED_SQL}),
     scaled AS ({MATCH_SCALED_DISPOSALS_SQL}),
     scored AS (
         SELECT l.*, 'coaches' AS method, c.cc_votes AS score FROM labels l LEFT JOIN coaches c USING (match_id, player_id)
         UNION ALL SELECT l.*, 'media', CAST(m.aflvotes[2] AS DOUBLE) FROM labels l LEFT JOIN media m USING (match_id, player_id)
         UNION ALL SELECT l.*, 'statistics', CASE WHEN s.match_id IS NOT NULL THEN coalesce(s.disposals, 0) + coalesce(s.supercoach_score, 0) END
                   FROM labels l LEFT JOIN scaled s USING (match_id, player_id)),
     given AS (
         SELECT *, CASE WHEN score IS NULL THEN 0 ELSE greatest(0, 4 - row_number() OVER (
                        PARTITION BY method, match_id ORDER BY score DESC NULLS LAST, player_id)) END AS votes
         FROM scored WHERE season BETWEEN 2017 AND 2020)
SELECT method, season, count(DISTINCT match_id) AS n_matches, count(DISTINCT match_id) FILTER (WHERE votes = 3 AND award_votes = 3) AS top_found,
       CAST(sum(least(votes, award_votes)) AS BIGINT) AS votes_found, CAST(sum(award_votes) AS BIGINT) AS votes_real
FROM given GROUP BY ALL"""
