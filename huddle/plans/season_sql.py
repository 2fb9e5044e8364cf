"""Reference SQL (DuckDB dialect) for the imports, audits, records and standings of past dates.

Written row by row from what each job is to return, with no regard for scale, as in :mod:`huddle.plans.reference_sql`.
"""

from __future__ import annotations

from huddle.plans import reference_sql as Q
from huddle.plans.board_sql import SCORE_STAT_LINES

ARCHIVE_IMPORT = Q.WITH_ROSTERS + """
SELECT ros.league_id, ros.season, week, ros.team_id, ordinal, nullif(nullif(team_name, ''), 'NA') AS team_name,
       nullif(nullif(division, ''), 'NA') AS division, nullif(nullif(player_name, ''), 'NA') AS player_name, add_date, slot_id, bench, points
FROM ros LEFT JOIN tm USING (league_id, season, team_id)"""

PAYLOAD_RECAP = """
WITH docs AS (SELECT DISTINCT * FROM league_payloads WHERE json_valid(body) AND left(trim(body, E' \\n\\t\\r'), 1) = '{'),
g0 AS (
  SELECT league_id, season, fetched_at, payload_id, unnest(from_json(json_extract(body, '$.schedule'),
    '[{"id":"BIGINT","home":{"teamId":"BIGINT","totalPoints":"DOUBLE"},"away":{"teamId":"BIGINT","totalPoints":"DOUBLE"}}]')) AS g
  FROM docs WHERE view = 'schedule' AND json_type(body, '$.schedule') = 'ARRAY'
),
g AS (SELECT *, row_number() OVER (PARTITION BY league_id, season, g.id ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM g0),
s AS (
  SELECT league_id, season, CAST(g.home.totalPoints AS DECIMAL(12,2)) AS h, CAST(g.away.totalPoints AS DECIMAL(12,2)) AS a,
         g.home.teamId AS home, g.away.teamId AS away
  FROM g WHERE rn = 1
),
t AS (
  SELECT league_id, season, home AS team_id, h AS ps, a AS pa FROM s WHERE h > 0 AND a > 0
  UNION ALL SELECT league_id, season, away, a, h FROM s WHERE h > 0 AND a > 0
),
rec AS (
  SELECT league_id, season, team_id, count(*) FILTER (WHERE ps > pa) AS wins, count(*) FILTER (WHERE ps <= pa) AS losses, sum(ps) AS ps, sum(pa) AS pa
  FROM t GROUP BY ALL
),
r0 AS (
  SELECT league_id, season, scoring_period AS week, fetched_at, payload_id, unnest(from_json(json_extract(body, '$.teams'),
    '[{"id":"BIGINT","location":"VARCHAR","nickname":"VARCHAR","roster":{"entries":[{"lineupSlotId":"INTEGER","acquisitionDate":"BIGINT","playerPoolEntry":{"appliedStatTotal":"DOUBLE"}}]}}]')) AS t
  FROM docs WHERE view = 'roster' AND json_type(body, '$.teams') = 'ARRAY'
),
r AS (SELECT *, row_number() OVER (PARTITION BY league_id, season, t.id ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM r0)
SELECT r.league_id, r.season, r.week, r.t.id AS team_id, r.t.location || ' ' || r.t.nickname AS team_name,
       CAST(coalesce(wins, 0) AS INTEGER) AS wins, CAST(coalesce(losses, 0) AS INTEGER) AS losses,
       CAST(coalesce(ps, 0) AS DOUBLE) AS points_scored, CAST(coalesce(pa, 0) AS DOUBLE) AS points_allowed,
       coalesce(len(r.t.roster.entries), 0) AS players,
       coalesce((SELECT CAST(sum(CAST(e.playerPoolEntry.appliedStatTotal AS DECIMAL(12,2))) AS DOUBLE) FROM (SELECT unnest(r.t.roster.entries) AS e) WHERE e.lineupSlotId >= 20), 0) AS bench_points,
       (SELECT count(*) FROM (SELECT unnest(r.t.roster.entries) AS e)
        WHERE epoch_ms(e.acquisitionDate)::DATE > (r.fetched_at AT TIME ZONE 'UTC')::DATE - 7) AS recent_adds
FROM r LEFT JOIN rec ON rec.league_id = r.league_id AND rec.season = r.season AND rec.team_id = r.t.id
WHERE rn = 1"""

ROSTER_AUDIT = "WITH " + Q.ROSTERS + "," + Q.DRAFT + ", items AS (" + Q.INGEST_MOVES + """),
weeks AS (SELECT DISTINCT league_id, season, week, team_id FROM ros),
arrivals AS (
  SELECT DISTINCT league_id, season, team_id, player_id, -1 AS since, 1 AS change FROM dr
  UNION ALL SELECT league_id, season, to_team_id, player_id, week, 1 FROM items
  UNION ALL SELECT league_id, season, from_team_id, player_id, week, -1 FROM items
),
due AS (
  SELECT w.league_id, w.season, w.week, w.team_id, a.player_id FROM weeks w JOIN arrivals a
    ON a.league_id = w.league_id AND a.season = w.season AND a.team_id = w.team_id AND a.since <= w.week
  WHERE a.player_id IS NOT NULL GROUP BY ALL HAVING sum(change) > 0
),
both_ AS (
  SELECT league_id, season, week, team_id, player_id, r.slot_id IS NOT NULL AS r, d.due IS NOT NULL AS e
  FROM ros r FULL JOIN (SELECT *, true AS due FROM due) d USING (league_id, season, week, team_id, player_id)
)
SELECT league_id, season, week, team_id, count(*) FILTER (WHERE r) AS rostered, count(*) FILTER (WHERE e) AS expected,
       count(*) FILTER (WHERE r AND e) AS matched, count(*) FILTER (WHERE e AND NOT r) AS missing, count(*) FILTER (WHERE r AND NOT e) AS unexplained
FROM both_ GROUP BY ALL"""

STANDINGS_AS_PUBLISHED = Q.WITH_GAMES + "," + Q.CALENDAR + """,
v AS (
  SELECT c.week AS as_of, m.*, row_number() OVER (PARTITION BY c.week, m.matchup_id ORDER BY m.fetched_at DESC, m.snapshot_week DESC) AS rn
  FROM matchups m JOIN cal c ON c.season = m.season AND (m.fetched_at AT TIME ZONE 'UTC')::DATE <= c.week_date
),
p AS (
  SELECT v.*, CAST(home_total AS DECIMAL(12,2)) AS h, CAST(away_total AS DECIMAL(12,2)) AS a FROM v
  WHERE rn = 1 AND home_total > 0 AND away_total > 0
    AND EXISTS (SELECT 1 FROM tm WHERE tm.league_id = v.league_id AND tm.season = v.season AND tm.team_id = v.home_team_id)
    AND EXISTS (SELECT 1 FROM tm WHERE tm.league_id = v.league_id AND tm.season = v.season AND tm.team_id = v.away_team_id)
),
s AS (
  SELECT league_id, season, as_of, matchup_id, home_team_id AS team_id, h AS ps, a AS pa FROM p
  UNION ALL SELECT league_id, season, as_of, matchup_id, away_team_id, a, h FROM p
),
a AS (
  SELECT s.league_id, s.season, as_of, s.team_id, count(*) FILTER (WHERE ps > pa) AS wins, count(*) FILTER (WHERE ps <= pa) AS losses,
         sum(ps) AS ps, sum(pa) AS pa, coalesce(sum(CAST(tg.points_scored AS DECIMAL(12,2))), 0) AS now
  FROM s LEFT JOIN tg ON tg.matchup_id = s.matchup_id AND tg.team_id = s.team_id GROUP BY ALL
)
SELECT league_id, season, as_of AS week, team_id, CAST(wins AS INTEGER) AS wins, CAST(losses AS INTEGER) AS losses,
       CAST(ps AS DOUBLE) AS points_scored, CAST(pa AS DOUBLE) AS points_allowed,
       CAST(row_number() OVER (PARTITION BY league_id, season, as_of ORDER BY wins DESC, ps DESC, team_id) AS INTEGER) AS playoff_rank,
       CAST(now AS DOUBLE) AS points_now
FROM a"""

PLAYOFF_CLINCH = Q.WITH_GAMES + f""",
w AS (SELECT *, {Q.MEDIAN} AS med FROM tg WHERE week <= 13),
tp AS (
  SELECT league_id, season, team_id,
         CAST(count(*) FILTER (WHERE result = 'W') + count(*) FILTER (WHERE CAST(points_scored AS DECIMAL(12,2)) > med - 0.1) AS INTEGER) AS team_points
  FROM w GROUP BY 1, 2, 3
),
m AS (
  SELECT tp.*, CAST((SELECT count(*) FROM cur c WHERE c.league_id = tp.league_id AND c.season = tp.season AND tp.team_id IN (c.home_team_id, c.away_team_id)
    AND c.matchup_period_id BETWEEN 1 AND 15 AND NOT EXISTS (SELECT 1 FROM tg WHERE tg.matchup_id = c.matchup_id AND tg.week BETWEEN 1 AND 13)) AS INTEGER) AS games_left
  FROM tp
),
x AS (SELECT *, team_points + 2 * games_left AS max_points FROM m)
SELECT x.league_id, x.season, x.team_id, tm.team_name, team_points, games_left, max_points,
       (SELECT count(*) FROM x o WHERE o.league_id = x.league_id AND o.season = x.season AND o.team_id <> x.team_id AND o.max_points >= x.team_points) < 4 AS clinched,
       (SELECT count(*) FROM x o WHERE o.league_id = x.league_id AND o.season = x.season AND o.team_id <> x.team_id AND o.team_points > x.max_points) >= 4 AS eliminated
FROM x LEFT JOIN tm USING (league_id, season, team_id)"""

TEAM_RECORD_BOOK = "WITH " + Q.ROSTERS + """,
l AS (
  SELECT 'week' AS level, league_id, season, week, team_id, player_id, points, slot_id FROM ros
  UNION ALL SELECT 'season', league_id, season, NULL, team_id, player_id, points, slot_id FROM ros
  UNION ALL SELECT 'all_time', league_id, NULL, NULL, team_id, player_id, points, slot_id FROM ros
),
t AS (
  SELECT level, league_id, season, week, team_id, player_id, coalesce(sum(CAST(points AS DECIMAL(12,2))), 0) AS p, count(*) AS weeks_held,
         count(*) FILTER (WHERE slot_id NOT IN (20, 21)) AS weeks_started
  FROM l GROUP BY ALL
)
SELECT level, league_id, season, week, team_id, player_id, CAST(p AS DOUBLE) AS points, weeks_held, weeks_started,
       CAST(rank() OVER (PARTITION BY level, league_id, season, week, team_id ORDER BY p DESC) AS INTEGER) AS place
FROM t"""

SCORE_AUDIT = Q.WITH_GAMES + "," + Q.ROSTERS + """,
l AS (
  SELECT tg.*, count(r.player_id) AS starters, count(r.player_id) FILTER (WHERE r.points IS NULL) AS unknown,
         coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) AS lp
  FROM tg LEFT JOIN ros r ON r.league_id = tg.league_id AND r.season = tg.season AND r.week = tg.week AND r.team_id = tg.team_id AND r.slot_id NOT IN (20, 21)
  GROUP BY ALL
)
SELECT league_id, season, week, matchup_id, is_home, team_id, points_scored AS official_points, starters, unknown, CAST(lp AS DOUBLE) AS lineup_points,
       CAST(CAST(points_scored AS DECIMAL(12,2)) - lp AS DOUBLE) AS difference,
       CASE WHEN starters = 0 THEN 'no_roster' WHEN unknown > 0 THEN 'incomplete' WHEN CAST(points_scored AS DECIMAL(12,2)) = lp THEN 'match' ELSE 'differs' END AS status
FROM l"""

STRENGTH_OF_SCHEDULE = Q.WITH_GAMES + """,
g AS (SELECT * FROM tg WHERE week BETWEEN 1 AND 10),
e AS (
  SELECT league_id, season, team_id, CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
         sum((SELECT avg(CASE WHEN o.points_scored < g.points_scored THEN 1.0 ELSE 0.0 END) FROM g o
              WHERE o.league_id = g.league_id AND o.season = g.season AND o.week = g.week AND o.team_id <> g.team_id)) AS expected_wins
  FROM g GROUP BY 1, 2, 3
),
av AS (SELECT league_id, season, team_id AS opp, avg(points_scored) AS average FROM g GROUP BY 1, 2, 3),
m AS (
  SELECT league_id, season, home_team_id AS team_id, away_team_id AS opp, true AS past FROM res WHERE week BETWEEN 1 AND 10
  UNION ALL SELECT league_id, season, away_team_id, home_team_id, true FROM res WHERE week BETWEEN 1 AND 10
  UNION ALL SELECT league_id, season, home_team_id, away_team_id, false FROM cur WHERE matchup_period_id BETWEEN 11 AND 15
  UNION ALL SELECT league_id, season, away_team_id, home_team_id, false FROM cur WHERE matchup_period_id BETWEEN 11 AND 15
),
s AS (
  SELECT league_id, season, team_id, avg(average) FILTER (WHERE past) AS past_strength, avg(average) FILTER (WHERE NOT past) AS future_strength
  FROM m JOIN av USING (league_id, season, opp) GROUP BY 1, 2, 3
)
SELECT * FROM e LEFT JOIN s USING (league_id, season, team_id)"""

PLAYER_OWNERSHIP = "WITH " + Q.ROSTERS + ", items AS (" + Q.INGEST_MOVES + """),
n AS (SELECT season, week, count(DISTINCT league_id) AS leagues FROM ros GROUP BY 1, 2),
h AS (
  SELECT season, week, player_id, leagues, 100.0 * count(DISTINCT league_id) / leagues AS rostered_pct,
         100.0 * count(DISTINCT CASE WHEN slot_id NOT IN (20, 21) THEN league_id END) / leagues AS started_pct
  FROM ros JOIN n USING (season, week) GROUP BY 1, 2, 3, 4
)
SELECT h.season, h.week, h.player_id, h.leagues, h.rostered_pct, h.started_pct,
       CASE WHEN EXISTS (SELECT 1 FROM n WHERE n.season = h.season AND n.week = h.week - 1) THEN coalesce(b.rostered_pct, 0) END AS last_rostered_pct,
       (SELECT count(*) FROM items i WHERE i.season = h.season AND i.week = h.week AND i.player_id = h.player_id AND item_type = 'ADD') AS adds,
       (SELECT count(*) FROM items i WHERE i.season = h.season AND i.week = h.week AND i.player_id = h.player_id AND item_type = 'DROP') AS drops
FROM h LEFT JOIN h b ON b.season = h.season AND b.week = h.week - 1 AND b.player_id = h.player_id"""

SOURCE_ACCURACY = "WITH " + Q.ROSTERS + ", sc AS (" + SCORE_STAT_LINES + """),
c AS (SELECT season, week, player_id, points AS p, count(*) AS n FROM ros WHERE points IS NOT NULL AND week BETWEEN 1 AND 17 AND season < 2025 GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY season, week, player_id ORDER BY n DESC, p DESC) AS rn FROM c),
t AS (SELECT season, player_id, CAST(sum(CAST(p AS DECIMAL(12,2))) AS DOUBLE) AS actual FROM w WHERE rn = 1 GROUP BY 1, 2 HAVING count(*) = 17),
x AS (SELECT season, source, position, CAST(points AS DECIMAL(18,6)) AS p, CAST(actual AS DECIMAL(18,6)) AS a FROM sc JOIN t USING (season, player_id))
SELECT season, source, position, count(*) AS players, CAST(sum(p) AS DOUBLE) / count(*) AS mean_projected, CAST(sum(a) AS DOUBLE) / count(*) AS mean_actual,
       CAST(sum(abs(p - a)) AS DOUBLE) / count(*) AS mean_abs_error
FROM x GROUP BY 1, 2, 3"""


def _answers(name: str, sql: str, points: str = "points", player: str = "player_id", week: str = "NULL") -> str:
    return f"SELECT '{name}' AS query, league_id, season, CAST({week} AS INTEGER) AS week, team_id, CAST({player} AS BIGINT) AS player_id, {points} AS points FROM ({sql})"


ROSTER_TABLE_READS = " UNION ALL ".join([
    _answers("roster_history", Q.ROSTER_HISTORY, week="week"), _answers("week_lineups", Q.WEEK_LINEUPS), _answers("recent_adds", Q.RECENT_ADDS),
    _answers("waiver_week_adds", Q.WAIVER_WEEK_ADDS), _answers("bench_points", Q.BENCH_POINTS, "bench_points", "NULL"),
    _answers("season_bench_points", Q.SEASON_BENCH_POINTS, "bench_points", "NULL"), _answers("player_totals", Q.PLAYER_TOTALS_QUERY, "total_points"),
    _answers("top_players", Q.TOP_PLAYERS), _answers("worst_starters", Q.WORST_STARTERS), _answers("best_starter_per_team", Q.BEST_STARTER_PER_TEAM),
])

#: Jobs of :mod:`huddle.plans.league`, by name.
BY_QUERY = {
    "roster_audit": ROSTER_AUDIT, "standings_as_published": STANDINGS_AS_PUBLISHED, "playoff_clinch": PLAYOFF_CLINCH,
    "team_record_book": TEAM_RECORD_BOOK, "roster_table_reads": ROSTER_TABLE_READS, "score_audit": SCORE_AUDIT,
    "strength_of_schedule": STRENGTH_OF_SCHEDULE, "player_ownership": PLAYER_OWNERSHIP, "source_accuracy": SOURCE_ACCURACY,
}
