"""Reference SQL (DuckDB dialect) for the stand-in model jobs, used to test them.

The AUC here counts every (i-row, j-row) pair directly, which is independent
of the bucketed running sums the Spark job uses.
"""

from votecast.plans.features_sql import CURRENT_ROWS
from votecast.plans.formula_models import FORMULA_MODELS


def _model_select(model: str) -> str:
    const, s1, s2, s3 = FORMULA_MODELS[model]
    total = f"({float(const)} + (1 + {s1}) + (1 + {s2}) + (1 + {s3}))"
    return (f"SELECT '{model}' AS model, season, match_id, player_id, award_votes, "
            f"{float(const)} / {total} AS pred_0, (1 + {s1}) / {total} AS pred_1, "
            f"(1 + {s2}) / {total} AS pred_2, (1 + {s3}) / {total} AS pred_3 FROM {{src}}")


def _long(src: str) -> str:
    return "\n    UNION ALL ".join(_model_select(m).format(src=src) for m in FORMULA_MODELS)


PROBS = f"""
evaluation AS (SELECT * FROM regular WHERE season BETWEEN 2017 AND 2019),
probs AS (
    {_long("evaluation")}
),
scored AS (
    SELECT *, CASE WHEN pred_0 >= pred_1 AND pred_0 >= pred_2 AND pred_0 >= pred_3 THEN 0
                   WHEN pred_1 >= pred_2 AND pred_1 >= pred_3 THEN 1
                   WHEN pred_2 >= pred_3 THEN 2 ELSE 3 END AS predicted
    FROM probs
)"""

STAND_IN_PROBABILITIES_SQL = f"""WITH {CURRENT_ROWS},{PROBS}
SELECT model, season, match_id, player_id, award_votes, pred_0, pred_1, pred_2, pred_3 FROM probs"""


def _class_metrics(groups: str) -> str:
    return f"""
class_counts AS (
    SELECT {groups}, k, count(*) FILTER (WHERE award_votes = k) AS nl,
           count(*) FILTER (WHERE predicted = k) AS np,
           count(*) FILTER (WHERE award_votes = k AND predicted = k) AS tp,
           count(*) AS n
    FROM scored CROSS JOIN range(4) t(k) GROUP BY {groups}, k
),
class_metrics AS (
    SELECT {groups},
           sum(tp)::DOUBLE / max(n) AS accuracy,
           avg(CASE WHEN nl > 0 THEN tp::DOUBLE / nl END) AS sensitivity,
           avg(CASE WHEN nl > 0 AND n - nl > 0 THEN (n - nl - (np - tp))::DOUBLE / (n - nl) END) AS specificity
    FROM class_counts GROUP BY {groups}
)"""


def _auc(groups: str) -> str:
    on = " AND ".join(f"p.{g} = q.{g}" for g in groups.split(", "))
    sel = ", ".join(f"p.{g}" for g in groups.split(", "))
    return f"""
views AS (
    SELECT {groups}, award_votes AS label, k AS cls,
           CASE k WHEN 0 THEN pred_0 WHEN 1 THEN pred_1 WHEN 2 THEN pred_2 ELSE pred_3 END AS score
    FROM probs CROSS JOIN range(4) t(k)
),
pair_auc AS (
    SELECT {sel}, p.cls AS i, q.label AS j,
           avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS a
    FROM views p JOIN views q ON {on} AND p.cls = q.cls
    WHERE p.label = p.cls AND q.label <> p.cls
    GROUP BY {sel}, p.cls, q.label
),
auc AS (SELECT {groups}, avg(a) AS roc_auc FROM pair_auc GROUP BY {groups})"""


ACCURACY_BY_MODEL_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_class_metrics("model")}
SELECT model, accuracy FROM class_metrics"""

SENSITIVITY_BY_MODEL_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_class_metrics("model")}
SELECT model, sensitivity FROM class_metrics"""

SPECIFICITY_BY_MODEL_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_class_metrics("model")}
SELECT model, specificity FROM class_metrics"""

HAND_TILL_AUC_BY_MODEL_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_auc("model")}
SELECT model, roc_auc FROM auc"""

ROC_CURVE_POINTS_SQL = f"""WITH {CURRENT_ROWS},{PROBS},
views AS (
    SELECT model, k AS cls, award_votes = k AS pos,
           CASE k WHEN 0 THEN pred_0 WHEN 1 THEN pred_1 WHEN 2 THEN pred_2 ELSE pred_3 END AS score
    FROM probs CROSS JOIN range(4) t(k)
),
totals AS (
    SELECT model, cls, count(*) FILTER (WHERE pos) AS npos, count(*) FILTER (WHERE NOT pos) AS nneg
    FROM views GROUP BY 1, 2 HAVING npos > 0 AND nneg > 0
),
thresholds AS (SELECT DISTINCT model, cls, score FROM views)
SELECT t.model, t.cls AS class, t.score AS threshold,
       (SELECT count(*) FROM views v WHERE v.model = t.model AND v.cls = t.cls AND v.pos AND v.score >= t.score)::DOUBLE
           / tt.npos AS sensitivity,
       (SELECT count(*) FROM views v WHERE v.model = t.model AND v.cls = t.cls AND NOT v.pos AND v.score < t.score)::DOUBLE
           / tt.nneg AS specificity
FROM thresholds t JOIN totals tt ON tt.model = t.model AND tt.cls = t.cls
UNION ALL
SELECT model, cls, NULL, 1.0, 0.0 FROM totals
UNION ALL
SELECT model, cls, NULL, 0.0, 1.0 FROM totals"""

RESAMPLE_METRIC_SUMMARY_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_class_metrics("model, season")},{_auc("model, season")},
per_set AS (
    SELECT c.model, c.season, c.accuracy, c.sensitivity, c.specificity, a.roc_auc
    FROM class_metrics c LEFT JOIN auc a ON a.model = c.model AND a.season = c.season
),
long AS (
    UNPIVOT per_set ON accuracy, sensitivity, specificity, roc_auc INTO NAME metric VALUE estimate
)
SELECT model, metric, avg(estimate) AS mean, count(estimate) AS n,
       stddev_samp(estimate) / sqrt(count(estimate)) AS std_err
FROM long GROUP BY model, metric"""

_WEIGHTS = f"""{_auc("model")},
weights AS (SELECT model, roc_auc, roc_auc / sum(roc_auc) OVER () AS weight FROM auc)"""

MODEL_WEIGHTS_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_WEIGHTS}
SELECT model, roc_auc, weight FROM weights"""

_BLENDED = f"""
scoring AS (
    SELECT *, coalesce(player_first_name, 'NA') || ' ' || coalesce(player_last_name, 'NA') AS player_name
    FROM regular WHERE season = 2021
),
scoring_probs AS (
    {_long("scoring").replace("award_votes", "player_name, player_team")}
),
blended AS (
    SELECT s.match_id, s.player_id, s.player_name, s.player_team,
           sum(w.weight * s.pred_0) AS pred_0, sum(w.weight * s.pred_1) AS pred_1,
           sum(w.weight * s.pred_2) AS pred_2, sum(w.weight * s.pred_3) AS pred_3
    FROM scoring_probs s JOIN weights w ON w.model = s.model
    GROUP BY 1, 2, 3, 4
),
allocated AS (
    SELECT *, pred_1 + 2 * pred_2 + 3 * pred_3 AS expected_votes,
           row_number() OVER (PARTITION BY match_id ORDER BY pred_1 + 2 * pred_2 + 3 * pred_3 DESC, player_id)
               AS place
    FROM blended
)"""

BLENDED_PROBABILITIES_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_WEIGHTS},{_BLENDED}
SELECT match_id, player_id, pred_0, pred_1, pred_2, pred_3 FROM blended"""

EXPECTED_VOTES_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_WEIGHTS},{_BLENDED}
SELECT match_id, player_id, pred_1 + 2 * pred_2 + 3 * pred_3 AS expected_votes FROM blended"""

BLENDED_MATCH_VOTES_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_WEIGHTS},{_BLENDED}
SELECT match_id, player_id, player_name, player_team, pred_0, pred_1, pred_2, pred_3, expected_votes,
       CAST(4 - place AS INTEGER) AS predicted_votes
FROM allocated WHERE place <= 3"""

BLENDED_LEADERBOARD_SQL = f"""WITH {CURRENT_ROWS},{PROBS},{_WEIGHTS},{_BLENDED},
totals AS (
    SELECT player_id, player_name, player_team, CAST(sum(4 - place) AS BIGINT) AS total
    FROM allocated WHERE place <= 3 GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, player_id, player_name, player_team) AS INTEGER) AS rank,
       player_id, player_name, player_team, total
FROM totals ORDER BY rank LIMIT 15"""
