"""Operators on small invented tables, including odd rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import numpy as np
from pyspark.sql import functions as F

from leaguelens.functions.columns import hex_unescape, parse_utc_timestamp
from leaguelens.models.evaluation import auc_by_group, class_metrics
from leaguelens.operators import events, forecasts, players, prep, standings, telemetry
from leaguelens.operators.ranking import with_global_row_number
from leaguelens.sources import csv_files, pages, roster, standings_csv

UTC = dt.timezone.utc


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_event_time_forms(spark):
    df = spark.createDataFrame([(s,) for s in [
        "2025-09-13 15:04:31", "2025-09-13T15:04:31.123Z", "2025-09-13T15:04:31+00:00", "2025-09-13T15:04:31.5",
        "2025-02-30 10:00:00", "N/A", "", "13/09/2025 15:04:31", None]], "t string")
    got = [r[0] for r in df.select(parse_utc_timestamp("t")).collect()]
    assert got[:4] == [_ts("2025-09-13 15:04:31"), _ts("2025-09-13 15:04:31.123"), _ts("2025-09-13 15:04:31"),
                       _ts("2025-09-13 15:04:31.5")]
    assert got[4:] == [None] * 5


def test_hex_unescape_utf8_bytes(spark):
    df = spark.createDataFrame([(r"\x22Well\xC3\xA9\x22 50% a+b \x5C",)], "t string")
    assert df.select(hex_unescape("t")).first()[0] == '"Wellé" 50% a+b \\'


def test_standings_lines_blank_accept_reject(spark):
    cols = standings_csv.FIELDS
    base = dict(zip(cols, ["2020/2021", "Alpha FC", "38", "20", "10", "8", "60", "30", "70", "57", "30.5", "1", "1"],
                    strict=True))
    rows = [
        dict(base),                                   # accepted; '57' reads as 57.0
        {c: None for c in cols},                      # blank
        {c: "" for c in cols},                        # blank
        {**base, "games_played": " 38"},              # rejected: untrimmed
        {**base, "xg": "n/a"},                        # rejected
        {**base, "wins": "3O"},                       # rejected
        {**base, "points": "", "team_name": " beta"},  # accepted, NULL points, name kept
        {**base, "xg": "-1.5"},                       # rejected: decimals carry no sign
    ]
    data = [(i, "L", "f.csv", i, *[r[c] for c in cols]) for i, r in enumerate(rows)]
    schema = "row_id bigint, league string, file_name string, line_number int, " + ", ".join(f"{c} string" for c in cols)
    lines = spark.createDataFrame(data, schema)
    accepted = {r.row_id: r for r in standings_csv.accepted_lines(lines).collect()}
    rejected = {r.row_id: r.field for r in standings_csv.rejected_lines(lines).collect()}
    assert set(accepted) == {0, 6}
    assert accepted[0].xg == 57.0 and accepted[6].points is None and accepted[6].team_name == " beta"
    assert rejected == {3: "games_played", 4: "xg", 5: "wins", 7: "xg"}


def test_rank_ties_and_labels(spark):
    pts = [90, 80, 70, 60, 50, 40, 40, 30, 20, 20, 20, 10]
    df = spark.createDataFrame([("L", "S", f"T{i}", p) for i, p in enumerate(pts)],
                               "league string, season string, team_name string, points bigint")
    out = standings.with_top_n_label(standings.with_points_rank(df)).orderBy("team_name").collect()
    ranks = {r.team_name: (r.ranking, r.top_6_label) for r in out}
    assert ranks["T5"] == (6, 1) and ranks["T6"] == (6, 1) and ranks["T7"] == (8, 0)
    assert [ranks[f"T{i}"][0] for i in (8, 9, 10, 11)] == [9, 9, 9, 12]
    assert sum(v[1] for v in ranks.values()) == 7


def test_previous_rank_skips_missing_seasons(spark):
    df = spark.createDataFrame([("L", "2018/2019", "A", 3), ("L", "2021/2022", "A", 5), ("L", "2019/2020", "B", 1)],
                               "league string, season string, team_name string, ranking int")
    got = {(r.season, r.team_name): r.previous_season_rank for r in standings.with_previous_rank(df).collect()}
    assert got == {("2018/2019", "A"): 0, ("2021/2022", "A"): 3, ("2019/2020", "B"): 0}


def test_zero_divisors_return_numerator(spark):
    df = spark.createDataFrame([(0.0, 3.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                               "games double, goals double, shots double, assists double, xg double, xa double, "
                               "npxg double, key_passes double")
    r = players.with_rate_features(df).first()
    assert r.goals_per_game == 3.0 and r.shot_conversion == 3.0


def _page(teams: dict | None, players_list: list | None) -> str:
    def esc(obj):
        text = json.dumps(obj, ensure_ascii=False)
        return "".join(c if c.isalnum() or c in " :,[]{}.-_" else "".join(f"\\x{b:02X}" for b in c.encode())
                       for c in text)
    scripts = ["var cfg = {};", "var datesData = JSON.parse('[]');"]
    scripts.append(f"var teamsData = JSON.parse('{esc(teams)}');" if teams is not None else "var other = 1;")
    scripts.append(f"var playersData = JSON.parse('{esc(players_list)}');" if players_list is not None else "x();")
    return "<html>" + "".join(f"<script>{s}</script>" for s in scripts) + "</html>"


def test_page_choice_and_flattening(spark):
    # made-up pages: one consent page, two fetches of the same season
    teams = {"7": {"id": "7", "title": "Ørn FC", "history": [
        {"h_a": "h", "xG": 1.5, "xGA": 0.5, "scored": 2, "missed": 0, "pts": 3, "result": "w", "date": "2020-08-01 15:00:00"},
        {"h_a": "a", "xG": 0.25, "xGA": 1.0, "scored": 0, "missed": 1, "pts": 0, "result": "l", "date": "2020-08-08 15:00:00"}]}}
    plist = [{"id": "1", "player_name": "Zoë A", "games": "10", "time": "1000", "goals": "NaN", "xG": "1.5",
              "assists": "-", "xA": "", "shots": "4", "key_passes": "n/a", "position": "F", "team_title": "Ørn FC",
              "npg": "0", "npxG": "1"}]
    when = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (1, "L", 2020, "u", when, 200, _page(teams, plist)),
        (2, "L", 2020, "u", when + dt.timedelta(days=1), 200, _page(None, None)),
        (3, "L", 2020, "u", when, 200, _page(teams, plist)),
        (4, "L", 2021, "u", when, 200, _page(None, None)),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, league string, season int, url string, fetched_at timestamp, "
                                     "http_status int, html string")
    chosen = pages.chosen_pages(df)
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan[plan.index("Repartition"):]  # pages are dealt out before they are parsed
    assert sorted(r.page_id for r in chosen.collect()) == [1]
    matches = pages.team_matches_from_pages(chosen).orderBy("match_no").collect()
    assert [(m.team_name, m.match_no, m.result, m.scored, m.xg) for m in matches] == [
        ("Ørn FC", 1, "W", 2, 1.5), ("Ørn FC", 2, "L", 0, 0.25)]
    p = pages.players_from_pages(chosen).first()
    assert (p.player_name, p.season, p.list_pos, p.minutes, p.goals, p.assists, p.xa, p.key_passes) == (
        "Zoë A", "2020/2021", 1, 1000.0, None, None, None, None)
    failures = {r.page_id: r.covered for r in pages.payload_failures(df).collect()}
    assert failures == {2: True, 4: False}


def test_roster_lookup_rules(spark):
    elements = [
        (1, "Ana", "Silva", "S", 1, 3, None),
        (2, "ana", "silva", "S", 1, 4, 1),
        (3, "Bo", "Li", "B", 1, 5, 0),
    ]
    types = [(1, "Goalkeeper", "G"), (2, "Defender", "D"), (3, "Midfielder", "M"), (4, "Forward", "F")]
    snap = spark.createDataFrame([(1, "L", dt.datetime(2025, 1, 1), elements, types),
                                  (0, "L", dt.datetime(2024, 1, 1), [], types)],
                                 "snapshot_id bigint, league string, fetched_at timestamp, elements array<struct<id int, "
                                 "first_name string, second_name string, web_name string, team int, element_type int, "
                                 "penalties_order int>>, element_types array<struct<id int, singular_name string, "
                                 "plural_name string>>")
    r = roster.roster_positions(snap)
    got = {x.ordinal: (x.name_key, x.position) for x in r.collect()}
    assert got == {1: ("ana silva", "Midfielder"), 2: ("ana silva", "Forward"), 3: ("bo li", "Midfielder")}
    ps = spark.createDataFrame([("L", "S", 1, "Ana Silva"), ("L", "S", 2, "Nobody"), ("M", "S", 1, "Ana Silva")],
                               "league string, season string, list_pos int, player_name string")
    e = {(x.league, x.list_pos): (x.position, x.penalty_first, x.penalty_any)
         for x in players.enrich_positions(ps, r).collect()}
    assert e == {("L", 1): ("Forward", 0, 1), ("L", 2): ("Midfielder", 0, 0), ("M", 1): ("Midfielder", 0, 0)}


def test_minutes_cut_is_strict(spark):
    df = spark.createDataFrame([(m, "X", "T", "Forward") for m in [999.0, 1000.0, 1000.5, None]],
                               "minutes double, player_name string, team_title string, position string")
    assert [r.minutes for r in players.eligible(df).collect()] == [1000.5]


def test_window_stats_five_windows_and_counts(spark):
    rows = [(i, 0, dt.datetime(2025, 1, 1), "M", "A", "B", 0.1, 1.0, 50.0, 1, 0, t) for i, t in enumerate([
        "2025-09-13 15:05:00", "2025-09-13 15:05:59.999", "2025-09-13T15:07:10Z"])]
    rows.append((0, 0, dt.datetime(2025, 1, 1), "M", "A", "B", 0.1, 1.0, 50.0, 1, 0, "2025-09-13 15:05:00"))
    df = spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, arrival_ts timestamp, match_id string, "
                                     "team_name string, opponent string, xg double, goals double, possession double, "
                                     "shots int, shots_on_target int, timestamp string")
    out = events.match_window_stats(df).collect()
    assert sum(r.events_count for r in out) == 15
    first = [r for r in out if r.window_start == _ts("2025-09-13 15:01:00")]
    assert len(first) == 1 and first[0].events_count == 2 and first[0].window_end == _ts("2025-09-13 15:06:00")


def test_late_events_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 9, 1, 12, 0, 0)
    rows = []
    for i in range(400):
        arrival = base + dt.timedelta(seconds=i * 30)
        lag = rng.choice([0, 0, 0, 20, 700, 3600])
        event = arrival - dt.timedelta(seconds=lag)
        text = event.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.05 else "N/A"
        rows.append((i, 0, arrival, "M", "A", "B", 0.0, 0.0, 50.0, 0, 0, text))
    df = spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, arrival_ts timestamp, match_id string, "
                                     "team_name string, opponent string, xg double, goals double, possession double, "
                                     "shots int, shots_on_target int, timestamp string")
    got = {r.msg_offset: r.lateness_seconds for r in events.late_events(df.repartition(5)).collect()}
    expected, seen = {}, None
    for r in rows:
        t = None if r[-1] == "N/A" else dt.datetime.strptime(r[-1], "%Y-%m-%d %H:%M:%S")
        if t is not None and seen is not None and t < seen - dt.timedelta(minutes=10):
            expected[r[0]] = (seen - dt.timedelta(minutes=10) - t).total_seconds()
        if t is not None:
            seen = t if seen is None else max(seen, t)
    assert got == expected


def test_dedup_counts_copies_and_keeps_first(spark):
    c = ("M", None, "B", 0.1, None, 50.0, None, None, "2025-09-13 15:05:00")
    rows = [(5, 1, dt.datetime(2025, 1, 2), *c), (3, 0, dt.datetime(2025, 1, 1), *c), (3, 0, dt.datetime(2025, 1, 1), *c),
            (9, 0, dt.datetime(2025, 1, 3), "M", "A", "B", 0.1, None, 50.0, None, None, "2025-09-13 15:05:00")]
    df = spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, arrival_ts timestamp, match_id string, "
                                     "team_name string, opponent string, xg double, goals double, possession double, "
                                     "shots int, shots_on_target int, timestamp string")
    got = {r.msg_offset: r.copies for r in events.dedup_messages(df).collect()}
    assert got == {3: 3, 9: 1}


def test_global_row_number_matches_sort(spark):
    vals = [(random.Random(i).randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(vals, "v int, k int").repartition(7)
    for parts in (1, 5):
        numbered = with_global_row_number(df, ["v", "k"], num_partitions=parts)
        got = [(r.v, r.k) for r in numbered.orderBy("row_number").collect()]
        assert got == sorted(vals)


def test_exact_medians(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=101).tolist()
    b = rng.integers(0, 5, size=101).astype(float).tolist()
    b[3] = None
    df = spark.createDataFrame(list(zip(a, b, [None] * 101, strict=True)), "a double, b double, c double")
    want = {"a": float(np.median(a)), "b": float(np.median([x for x in b if x is not None])), "c": None}
    for parts in (1, 4):
        got = {r.feature: r.median for r in prep.exact_medians(df.repartition(parts), ["a", "b", "c"]).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-12


def test_auc_and_class_metrics_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0.1, 0.2, 0.5, 0.7, 0.9]), rng.randint(0, 1), rng.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "probability double, label int, prediction int").withColumn("g", F.lit(1))
    pos = [p for p, y, _ in rows if y == 1]
    neg = [p for p, y, _ in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert abs(auc_by_group(df, ["g"]).first().auc - pairs / (len(pos) * len(neg))) < 1e-12
    m = class_metrics(df).first()
    n = len(rows)
    acc = sum(1 for _, y, p in rows if y == p) / n
    wp = wr = 0.0
    for c in (0, 1):
        tp = sum(1 for _, y, p in rows if y == c and p == c)
        pc = sum(1 for _, _, p in rows if p == c)
        yc = sum(1 for _, y, _ in rows if y == c)
        wp += (tp / pc if pc else 0.0) * yc / n
        wr += (tp / yc if yc else 0.0) * yc / n
    assert abs(m.accuracy - acc) < 1e-12 and abs(m.weighted_precision - wp) < 1e-12 and abs(m.weighted_recall - wr) < 1e-12


def test_latency_quantile_interpolates(spark):
    lat = [0.005] * 10 + [0.07] * 80 + [0.3] * 10
    df = spark.createDataFrame([(x,) for x in lat] + [(None,)], "latency_seconds double")
    h = {r.le: r.cumulative_count for r in telemetry.latency_histogram(df).collect()}
    assert h["0.01"] == 10 and h["0.1"] == 90 and h["+Inf"] == 100
    q = telemetry.histogram_quantile(telemetry.latency_histogram(df)).first().value
    assert abs(q - (0.1 + 0.4 * (95 - 90) / 10)) < 1e-12
    slow = spark.createDataFrame([(9.0,)] * 10, "latency_seconds double")
    assert telemetry.histogram_quantile(telemetry.latency_histogram(slow)).first().value == 5.0


def test_messages_round_trip(spark):
    stats = spark.createDataFrame([(dt.datetime(2025, 9, 1, 12, 1), dt.datetime(2025, 9, 1, 12, 6), None, 0.5, 1.0,
                                    None, None, 3, 4)],
                                  ", ".join(f"{c} {t}" for c, t in zip(events.WINDOW_STATS_COLUMNS, [
                                      "timestamp", "timestamp", "string", "double", "double", "double", "bigint",
                                      "bigint", "bigint"], strict=True)))
    msg = events.encode_messages(stats).first()
    assert msg.key is None and '"team_name":null' in msg.value
    back = spark.createDataFrame([(msg.value,)], "v string").select(
        F.from_json("v", stats.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")).select("r.*")
    assert back.first() == stats.first()


def test_latest_run_and_top_n(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "r1", "v", t, "L", "S", "A", 1, 0.9), (2, "r1", "v", t, "L", "S", "B", 1, 0.8),
            (3, "r2", "v", t + dt.timedelta(hours=1), "L", "S", "A", 1, 0.4),
            (4, "r2", "v", t + dt.timedelta(hours=1), "L", "S", "B", 0, 0.7),
            (5, "r2", "v", t, "L", "S", "C", 1, None)]
    df = spark.createDataFrame(rows, "forecast_id bigint, run_id string, model_version string, scored_at timestamp, "
                                     "league string, season string, team_name string, prediction int, probability double")
    top = [(r.predicted_rank, r.team_name) for r in forecasts.predicted_top_n(df).orderBy("predicted_rank").collect()]
    assert top == [(1, "A")]
    cur = [(r.rank, r.team_name, r.confidence) for r in forecasts.current_top_n(df, "S", 6).orderBy("rank").collect()]
    assert cur == [(1, "B", "70.0%"), (2, "A", "40.0%")]


def test_prefix_sum_matches_brute_force(spark):
    from leaguelens.operators.ranking import with_prefix_sum
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]) if i % 3 else "hot", i, rng.randint(0, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(6)
    got = {r.o: r.before for r in with_prefix_sum(df, ["g"], ["o"], "v", "before").collect()}
    want, acc = {}, {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        want[o] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + v
    assert got == want


def test_standings_files_round_trip(spark, tmp_path):
    # made-up standings file with a blank line and a bad field
    text = ("season,team_name,games_played,wins,draws,losses,goals_for,goals_against,points,xg,xga,ranking,top_6_label\n"
            "2020/2021,Alpha FC,38,20,10,8,60,30,70,57,30.5,1,1\n"
            ",,,,,,,,,,,,\n"
            "2020/2021,Beta,38,n/a,10,8,60,30,70,57.1,30.5,2,1\n")
    (tmp_path / "standings.csv").write_text(text, encoding="utf-8")
    lines = standings_csv.read_standings_files(spark, str(tmp_path), league="L")
    status = sorted(r.line_status for r in standings_csv.classify_lines(lines).collect())
    assert status == ["accepted", "blank", "rejected"]
    out = tmp_path / "out"
    accepted = standings_csv.accepted_lines(lines)
    csv_files.write_csv(accepted, str(out))
    back = csv_files.read_csv(spark, str(out), accepted.schema).collect()
    assert len(back) == 1 and back[0].team_name == "Alpha FC" and back[0].xg == 57.0


def test_previous_rows_match_brute_force(spark):
    from leaguelens.operators.sequences import with_previous_rows
    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"]), i, rng.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(7)
    window = {r.o: [p.v for p in r.previous] for r in with_previous_rows(df, ["g"], ["o"], ["v"], 5).collect()}
    want, seen = {}, {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        want[o] = list(reversed(seen.get(g, [])[-5:]))
        seen.setdefault(g, []).append(v)
    assert window == want


def test_team_rollup_and_ranking(spark):
    scores = spark.createDataFrame([("L", "A", 0, 0.9), ("L", "A", 1, 0.6), ("L", "B", 1, 0.7), ("L", "C", 0, 0.95),
                                    ("L", "D", 1, 0.7), ("M", "E", 0, 0.1)],
                                   "league string, team_name string, prediction int, probability double")
    teams = {r.team_name: (r.prediction, r.probability) for r in forecasts.rollup_to_teams(scores).collect()}
    assert teams["A"] == (1, 0.9) and teams["C"] == (0, 0.95)
    ranked = forecasts.rank_positive_teams(forecasts.rollup_to_teams(scores), n=2).orderBy("predicted_rank").collect()
    assert [(r.team_name, r.predicted_rank) for r in ranked] == [("A", 1), ("B", 2)]


def test_window_preview_stream_in_memory(spark, tmp_path):
    from leaguelens.streaming import match_stats
    from leaguelens.streaming.sources import landed_stream
    rows = [(i, 0, dt.datetime(2025, 1, 1), "M", "A", "B", 0.0, 1.0, 50.0, 1, 0, t) for i, t in enumerate(
        ["2025-09-13 15:05:00", "2025-09-13 15:20:00", "2025-09-13 16:00:00"])]
    df = spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, arrival_ts timestamp, match_id string, "
                                     "team_name string, opponent string, xg double, goals double, possession double, "
                                     "shots int, shots_on_target int, timestamp string")
    df.write.parquet(str(tmp_path / "landing"))
    query = match_stats.start_preview(landed_stream(spark, str(tmp_path / "landing"), "match_events"),
                                      sink="memory", name="preview_check")
    query.awaitTermination()
    got = spark.sql("SELECT window_end FROM preview_check").collect()
    assert got and all(r.window_end <= _ts("2025-09-13 15:50:00") for r in got)


def test_results_stay_apart(spark, small_dir):
    from leaguelens.plans import training
    first, second = training.feature_median_fill(spark, small_dir), training.standardized_features(spark, small_dir)
    assert first.count() >= second.count() > 0


def test_numbers_end_with_the_text(spark):
    from leaguelens.functions.columns import plain_decimal, strict_int
    row = spark.createDataFrame([("70\n", "70")], "a string, b string").select(
        strict_int("a").alias("a"), strict_int("b").alias("b"), plain_decimal("a").alias("c")).first()
    assert tuple(row) == (None, 70, None)


def test_class_weights_leave_rows_where_they_are(spark):
    rows = spark.range(0, 60, 1, 6).select((F.col("id") % 3 == 0).cast("int").alias("label"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent whole
    try:
        weighted = prep.with_balanced_weights(rows)
        assert weighted.select(F.spark_partition_id()).distinct().count() == 6
        assert {tuple(r) for r in weighted.collect()} == {(1, 1.5), (0, 0.75)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pages_are_parsed_by_all_tasks(spark):
    columns = "page_id bigint, league string, season int, fetched_at timestamp, http_status int, html string"
    fetched = dt.datetime(2025, 9, 1)
    stored = spark.createDataFrame([(i, "A", 2020, fetched, 200, "") for i in range(64)], columns).coalesce(1)
    status = pages.payload_status(stored)
    assert status.select("has_payload", F.spark_partition_id()).distinct().count() == 8
