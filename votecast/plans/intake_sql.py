"""Reference SQL (DuckDB dialect) for the intake of new deliveries."""

from votecast.functions.constants import FEED_STATISTICS, FINAL_ROUND_NAMES, PERCENTAGE_STATISTICS

_NEGATIVE = " OR ".join(f"coalesce({s} < 0, false)" for s in [*FEED_STATISTICS, "spoils"] if s not in PERCENTAGE_STATISTICS)
_PERCENTAGES = " OR ".join(f"coalesce({s} NOT BETWEEN 0 AND 100, false)" for s in PERCENTAGE_STATISTICS)
_FANTASY = " OR ".join(f"coalesce(trim({c}) NOT IN ('', 'NA') AND NOT regexp_full_match(trim({c}), '-?[0-9]+'), false)"
                       for c in ("afl_fantasy_score", "supercoach_score"))
_FINALS = ", ".join(f"'{name}'" for name in FINAL_ROUND_NAMES)

INGESTED_RECORDS_SQL = f"""
WITH deliveries AS (SELECT *, 0 AS is_new FROM player_match_stats UNION ALL BY NAME SELECT *, 1 AS is_new FROM feed_batch),
     latest AS (SELECT * FROM deliveries
                QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY ingested_at DESC, is_new DESC) = 1)
SELECT match_id, player_id, ingested_at, CAST(year(match_date) AS INTEGER) AS season,
       NOT ({_NEGATIVE} OR {_PERCENTAGES} OR {_FANTASY} OR coalesce(disposals <> kicks + handballs, false)
            OR NOT (regexp_full_match(coalesce(match_round, ''), '[0-9]+') OR coalesce(match_round, '') IN ({_FINALS}))) AS accepted
FROM latest"""
