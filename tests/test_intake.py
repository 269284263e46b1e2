"""Merged deliveries, imported side tables, repaired names and award chances on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.test_worked_cases import _feed_row
from votecast.plans import intake_sql
from votecast.plans.formula_models import auc_by_season_span, hand_till_auc
from votecast.plans.intake import import_side_tables, ingest_player_stats, latest_deliveries
from votecast.plans.reports import count_by_round, repaired_names
from votecast.session import checkpoint_root
from votecast.sources.schemas import PLAYER_MATCH_STATS, REVIEWED_VOTES

DAY = dt.datetime(2021, 4, 1)
MATCH = {"match_date": dt.date(2021, 3, 30), "match_home_team": "Hawks", "match_away_team": "Crows"}


def feed(spark, *rows):
    return spark.createDataFrame([_feed_row(**(MATCH | row)) for row in rows], PLAYER_MATCH_STATS)


def test_latest_delivery_counts_even_when_it_is_bad(spark):
    later = DAY + dt.timedelta(days=2)
    old = feed(spark, {"player_id": 1}, {"player_id": 1}, {"player_id": 2}, {"player_id": 3, "tackles": -1.0}, {"player_id": 4, "marks": None},
               {"player_id": 5, "ingested_at": later})
    new = feed(spark, {"player_id": 2, "ingested_at": later, "disposals": 9.0, "match_round": "R5"}, {"player_id": 3, "ingested_at": later},
               {"player_id": 4, "match_round": "5.5"}, {"player_id": 5, "tackles": -2.0})
    merged = latest_deliveries(old, new)
    got = {r.player_id: (r.ingested_at, r.accepted, sorted(r.reasons)) for r in merged.collect()}
    assert got == {1: (DAY, True, []), 2: (later, False, ["bad_round", "disposal_sum"]), 3: (later, True, []),
                   4: (DAY, False, ["bad_round"]), 5: (later, True, [])}
    # Taking in the same batch again, on top of what was stored, changes nothing.
    assert sorted(latest_deliveries(merged, new).collect(), key=str) == sorted(merged.collect(), key=str)
    assert latest_deliveries(old.limit(0), new.limit(0)).count() == 0


def test_ingested_feed_equals_sql(spark, small_dir):
    assert_same_rows(ingest_player_stats(spark, small_dir), intake_sql.INGESTED_RECORDS_SQL, small_dir)


def write_csv(folder, name, text):
    (folder / f"{name}.csv").write_text(text, encoding="utf-8")


def test_side_tables_are_read_by_header(spark, tmp_path):
    write_csv(tmp_path, "media_votes", "aflvotes,season,note,player_id,match_id\n \tw3 ,2021,x,1,7\n w3,2021,x,1,7\nNA,2021,x,2,7\n")
    write_csv(tmp_path, "coach_votes", "total,cc_votes,season,player_id,match_id\n9, 4.5\t,2021,1,7\n1,,2021,3,7\n")
    write_csv(tmp_path, "fantasy_scores", "match_id,player_id,season,sc_new,af_new\n7,1,2021,NA,80\n")
    write_csv(tmp_path, "vote_corrections", "season,player_id,match_round,match_home_team,votes\n2020,1,3,Hawks,3\n")
    with pytest.raises(ValueError, match="match_away_team"):
        import_side_tables(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    write_csv(tmp_path, "vote_corrections", "season,player_id,match_round,match_home_team,votes,match_away_team\n2020,1,3,Hawks,3, Crows \n")
    got = sorted(map(tuple, import_side_tables(spark, str(tmp_path), str(tmp_path / "out")).collect()))
    assert got == [(7, 1, "w3", 4.5, None, 80.0), (7, 2, None, None, None, None), (7, 3, None, None, None, None)]
    assert spark.read.parquet(str(tmp_path / "out" / "vote_corrections.parquet")).first().match_away_team == "Crows"


def test_names_are_repaired_only_when_one_player_is_nearest(spark):
    players = [(1, "José", "O'Brien"), (2, "Sam", "Long"), (3, "Sam", "Lang"), (4, None, "Ray")]
    current = feed(spark, *[{"player_id": i, "player_first_name": first, "player_last_name": last, "player_team": f"T{i}"} for i, first, last in players])
    cases = {"José O'Brien": (1, 0), " JOSÉ   o'brien ": (1, 0), "Jose OBrien": (1, 2), "Jos Obrein": (None, None), "Sam Long": (2, 0),
             "Sam Lung": (None, None), "Sam Lonng": (2, 1), "NA Ray": (4, 0), "na rey": (4, 1)}
    rows = [(3, "Hawks", "Crows", name, 0.1, 0.2, 0.3, 0.4, 2.0, 3) for name in cases]
    reviewed = spark.createDataFrame([*rows, rows[0], (9, *rows[0][1:])], REVIEWED_VOTES)
    got = repaired_names(reviewed, current).collect()
    assert len(got) == len(cases) + 1
    assert {r.player_name: (r.player_id, r.edits) for r in got if r.match_round == 3} == cases
    assert all(r.player_team == (r.player_id and f"T{r.player_id}") for r in got)
    assert [r.player_id for r in got if r.match_round == 9] == [None]


def enumerated_chances(matches):
    """Chance of every way in which the matches can give their votes."""
    spread = {(): 1.0}
    for match in matches:
        ways = {}
        for order in itertools.permutations(match, min(len(match), 3)):
            chance, left = 1.0, set(match)
            for place, player in enumerate(order):
                chance *= match[player][place] / sum(match[p][place] for p in left)
                left.discard(player)
            ways[order] = chance
        spread = {(*done, order): a * b for done, a in spread.items() for order, b in ways.items()}
    expected, wins = {}, {}
    for orders, chance in spread.items():
        total = dict.fromkeys((p for m in matches for p in m), 0)
        for order in orders:
            for place, player in enumerate(order):
                total[player] += 3 - place
        for player, votes in total.items():
            expected[player] = expected.get(player, 0) + chance * votes
            wins[player] = wins.get(player, 0) + chance * (votes == max(total.values()))
    return expected, wins


def test_count_by_round(spark):
    votes = [(1, 1, 3), (1, 2, 2), (1, 2, 1), (3, 3, 3), (3, 1, 1), (4, 2, 3)]
    got = {(r.match_round, r.player_id): tuple(r)[2:] for r in count_by_round(
        spark.createDataFrame(votes, "match_round int, player_id long, predicted_votes int")).collect()}
    assert got == {(1, 1): (3, 3, 1, 0), (1, 2): (3, 3, 1, 0), (1, 3): (0, 0, 3, 3), (3, 1): (1, 4, 1, 0), (3, 2): (0, 3, 2, 1), (3, 3): (3, 3, 2, 1),
                   (4, 1): (0, 4, 2, 2), (4, 2): (3, 6, 1, 0), (4, 3): (0, 3, 3, 3)}


def test_auc_of_spans_comes_from_season_summaries(spark, small_dir):
    got = {(r.model, r.first_season, r.last_season): r for r in auc_by_season_span(spark, small_dir).collect()}
    assert len(got) == 3 * 6
    for r in hand_till_auc(spark, small_dir).collect():
        assert got[r.model, 2017, 2019].roc_auc == pytest.approx(r.roc_auc, abs=0.002)
    assert got["a", 2017, 2019].n_rows == sum(got["a", s, s].n_rows for s in (2017, 2018, 2019))


def test_checkpoint_folder_is_the_session_s_own(spark):
    root = checkpoint_root(spark)
    assert root and root == checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
