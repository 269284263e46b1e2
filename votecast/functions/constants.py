"""Fixed domain values: column lists, code levels and defaults."""

# The 46 per-player statistics of the feed, in feed order.
FEED_STATISTICS = [
    "kicks", "marks", "handballs", "disposals", "effective_kicks", "goals",
    "behinds", "hitouts", "tackles", "rebounds", "inside_fifties", "clearances", "clangers",
    "free_kicks_for", "free_kicks_against", "contested_possessions", "uncontested_possessions",
    "contested_marks", "marks_inside_fifty", "one_percenters", "bounces", "goal_assists",
    "time_on_ground_percentage", "disposal_efficiency_percentage", "centre_clearances",
    "stoppage_clearances", "score_involvements", "metres_gained", "turnovers", "intercepts",
    "tackles_inside_fifty", "contest_def_losses", "contest_def_one_on_ones",
    "contest_off_one_on_ones", "contest_off_wins", "def_half_pressure_acts",
    "f50_ground_ball_gets", "ground_ball_gets", "hitouts_to_advantage", "intercept_marks",
    "marks_on_lead", "pressure_acts", "ruck_contests", "score_launches", "shots_at_goal",
]

# Text scores that follow the statistics, and the last numeric column of the range.
FANTASY_TEXT_COLUMNS = ["afl_fantasy_score", "supercoach_score"]
STATISTICS_RANGE = FEED_STATISTICS + FANTASY_TEXT_COLUMNS + ["spoils"]

# Statistics removed from the feature table by name.
DROPPED_STATISTICS = [
    "handballs", "goals", "behinds", "rebounds", "free_kicks_for", "free_kicks_against",
    "contested_marks", "marks_inside_fifty", "one_percenters", "bounces", "goal_assists",
    "time_on_ground_percentage", "disposal_efficiency_percentage", "centre_clearances",
    "intercepts", "tackles_inside_fifty", "contest_def_losses", "contest_def_one_on_ones",
    "contest_off_one_on_ones", "contest_off_wins", "def_half_pressure_acts",
    "f50_ground_ball_gets", "intercept_marks", "marks_on_lead", "score_launches", "spoils",
]

# Name fragments that remove a column whatever its case.
DROPPED_NAME_FRAGMENTS = ["ruck", "hitout"]

# Percentages: bounded 0..100, exempt from the non-negative count rule.
PERCENTAGE_STATISTICS = ["time_on_ground_percentage", "disposal_efficiency_percentage"]

# Names a final carries in match_round.
FINAL_ROUND_NAMES = [
    "Qualifying Final", "Elimination Final", "Semi Final", "Preliminary Final", "Grand Final",
]

# Valid media codes (result letter and 0-3 votes) and game results, first level first.
MEDIA_VOTE_LEVELS = ["L0", "L1", "L2", "L3", "W0", "W1", "W2", "W3"]
GAME_OUTCOME_LEVELS = ["Loss", "Win"]

# Award classes: a player gets 0, 1, 2 or 3 votes in a match.
VOTE_CLASSES = [0, 1, 2, 3]
VOTES_BY_PLACE = [3, 2, 1]

# Seasons: 2016 only feeds the prior-season rate; 2021 is scored.
FIRST_SEASON = 2016
FIRST_FEATURE_SEASON = 2017
SCORING_SEASON = 2021
PATCHED_SEASON = 2020

# Logo used for a team missing from the lookup table.
DEFAULT_LOGO = "https://logos.league.example/default.svg"

# Fixed seeds of the split, bootstrap, balancing and the three parameter searches.
SPLIT_SEED = 123
BOOTSTRAP_SEED = 234
DOWNSAMPLE_SEED = 345
TUNING_SEEDS = {"random_forest": 567, "boosted_trees": 678, "neural_net": 789}
