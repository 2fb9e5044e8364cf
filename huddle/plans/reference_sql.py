"""Reference SQL (DuckDB dialect) stating what the league queries return.

Each constant is a complete query over the saved tables registered as views
under their own names (``teams``, ``matchups``, ``roster_entries``, ...). The
tests run them in DuckDB and compare with the Spark jobs. They are written
straight from the query definitions, row by row, with no regard for scale.
Decimal casts keep sums and comparisons exact, as the Spark jobs do.
"""

from __future__ import annotations

# Shared building blocks ----------------------------------------------------

CURRENT_GAMES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY matchup_id ORDER BY fetched_at DESC, snapshot_week DESC) AS rn
    FROM matchups m) WHERE rn = 1
)"""

CLEAN_TEAMS = """
tm AS (
  SELECT DISTINCT league_id, season, team_id, ordinal, abbrev, location || ' ' || nickname AS team_name, division
  FROM teams
)"""

PLAYED_GAMES = CURRENT_GAMES + "," + CLEAN_TEAMS + """,
res AS (
  SELECT c.league_id, c.season, c.matchup_period_id AS week, c.matchup_id, c.home_team_id, c.away_team_id,
         c.home_total AS home_points, c.away_total AS away_points,
         CASE WHEN CAST(c.home_total AS DECIMAL(12,2)) > CAST(c.away_total AS DECIMAL(12,2)) THEN 'W' ELSE 'L' END AS home_result,
         CASE WHEN CAST(c.away_total AS DECIMAL(12,2)) > CAST(c.home_total AS DECIMAL(12,2)) THEN 'W' ELSE 'L' END AS away_result
  FROM cur c
  WHERE c.home_total > 0 AND c.away_total > 0
    AND EXISTS (SELECT 1 FROM tm WHERE tm.league_id = c.league_id AND tm.season = c.season AND tm.team_id = c.home_team_id)
    AND EXISTS (SELECT 1 FROM tm WHERE tm.league_id = c.league_id AND tm.season = c.season AND tm.team_id = c.away_team_id)
),
tg AS (
  SELECT league_id, season, week, matchup_id, home_team_id AS team_id, true AS is_home,
         home_points AS points_scored, away_points AS points_allowed, home_result AS result FROM res
  UNION ALL
  SELECT league_id, season, week, matchup_id, away_team_id, false, away_points, home_points, away_result FROM res
)"""

WITH_GAMES = "WITH " + PLAYED_GAMES

SCHEDULE = CURRENT_GAMES + """,
sched AS (
  SELECT league_id, season, matchup_period_id AS week,
         CAST(row_number() OVER (PARTITION BY league_id, season, matchup_period_id ORDER BY matchup_id) AS INTEGER) AS game,
         matchup_id, home_team_id, away_team_id
  FROM cur
)"""

ROSTERS = """
ros AS (
  SELECT league_id, season, scoring_period AS week, team_id, player_id, trim(player_name) AS player_name, position,
         lineup_slot_id AS slot_id,
         CASE lineup_slot_id WHEN 0 THEN 'QB' WHEN 2 THEN 'RB' WHEN 4 THEN 'WR' WHEN 6 THEN 'TE' WHEN 16 THEN 'DST'
              WHEN 17 THEN 'K' WHEN 20 THEN 'BE' WHEN 21 THEN 'IR' WHEN 23 THEN 'FLEX' END AS slot,
         CASE WHEN lineup_slot_id >= 20 THEN 1 ELSE 0 END AS bench,
         pro_team, applied_total AS points,
         CAST(DATE '1970-01-01' + CAST(floor(acquisition_date / 86400000) AS INTEGER) AS DATE) AS add_date
  FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY league_id, season, scoring_period, team_id, player_id
      ORDER BY fetched_at DESC, applied_total DESC NULLS LAST) AS rn
    FROM roster_entries r) WHERE rn = 1
)"""

WITH_ROSTERS = "WITH " + ROSTERS + "," + CLEAN_TEAMS

CALENDAR = """
cal AS (
  SELECT DISTINCT season, week,
    CASE WHEN regexp_matches(trim(date_text), '^\\d{1,2}/\\d{1,2}/\\d{4}$') THEN try_strptime(trim(date_text), '%m/%d/%Y')::DATE
         WHEN regexp_matches(trim(date_text), '^\\d{4}-\\d{1,2}-\\d{1,2}$') THEN try_strptime(trim(date_text), '%Y-%m-%d')::DATE
    END AS week_date
  FROM week_dates
)"""

DRAFT = """
pk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY draft_id, pick ORDER BY picked_at) AS rn FROM draft_picks d) WHERE rn = 1
),
pk2 AS (
  SELECT league_id, season, draft_id, round, pick, team_id, player_id,
         regexp_replace(trim(player_name, E' \\t\\n\\r'), '\\s+', ' ', 'g') AS player_name
  FROM pk
),
uniq AS (
  SELECT season, lower(full_name) AS lname, min(player_id) AS pid FROM players GROUP BY 1, 2 HAVING count(*) = 1
),
dr AS (
  SELECT p.league_id, p.season, p.draft_id, p.round, p.pick, p.team_id,
         coalesce(p.player_id, u.pid) AS player_id, p.player_name
  FROM pk2 p LEFT JOIN uniq u ON p.player_id IS NULL AND u.season = p.season AND u.lname = lower(p.player_name)
)"""

PLAYER_TOTALS = """
pt AS (
  SELECT league_id, season, team_id, player_id, arg_max(player_name, week) AS player_name,
         CAST(coalesce(sum(CAST(points AS DECIMAL(12,2))), 0) AS DOUBLE) AS total_points, count(*) AS weeks_held
  FROM ros GROUP BY 1, 2, 3, 4
)"""

MEDIAN = "CAST(median(points_scored) OVER (PARTITION BY league_id, season, week) AS DECIMAL(15,3))"

# Ingest ---------------------------------------------------------------------

INGEST_TEAMS = "WITH " + CLEAN_TEAMS + " SELECT * FROM tm"

INGEST_SCHEDULE = "WITH " + SCHEDULE + " SELECT * FROM sched"

INGEST_RESULTS = WITH_GAMES + """
SELECT league_id, season, week, matchup_id, home_team_id, away_team_id, home_points, away_points, home_result, away_result
FROM res"""

INGEST_ROSTERS = "WITH " + ROSTERS + " SELECT * FROM ros"

INGEST_DRAFT = "WITH " + DRAFT + " SELECT * FROM dr"

INGEST_MOVES = """
WITH mv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY txn_id ORDER BY processed_at) AS rn
    FROM roster_moves m WHERE status = 'EXECUTED') WHERE rn = 1
)
SELECT txn_id, CAST(i.idx AS INTEGER) AS item_index, league_id, season, scoring_period AS week, processed_at,
       type AS txn_type, items[i.idx].type AS item_type, items[i.idx].player_id AS player_id,
       items[i.idx].from_team_id AS from_team_id, items[i.idx].to_team_id AS to_team_id
FROM mv, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS idx) i"""

CALENDAR_DATES = "WITH " + CALENDAR + " SELECT * FROM cal"

TEAM_GAMES = WITH_GAMES + " SELECT * FROM tg"

# Standings ------------------------------------------------------------------

RECORD_STANDINGS_BODY = """
rs0 AS (
  SELECT league_id, season, team_id,
         CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE result = 'L') AS INTEGER) AS losses,
         sum(CAST(points_scored AS DECIMAL(12,2))) AS ps, sum(CAST(points_allowed AS DECIMAL(12,2))) AS pa
  FROM tg GROUP BY 1, 2, 3
),
rs AS (
  SELECT r.league_id, r.season, r.team_id, t.team_name, t.division, r.wins, r.losses,
         CAST(r.ps AS DOUBLE) AS points_scored, CAST(r.pa AS DOUBLE) AS points_allowed,
         CAST(row_number() OVER (PARTITION BY r.league_id, r.season ORDER BY r.ps DESC, r.team_id) AS INTEGER) AS points_rank,
         CAST(row_number() OVER (PARTITION BY r.league_id, r.season ORDER BY r.wins DESC, r.ps DESC, r.team_id) AS INTEGER) AS playoff_rank
  FROM rs0 r LEFT JOIN tm t USING (league_id, season, team_id)
)"""

RECORD_STANDINGS = WITH_GAMES + "," + RECORD_STANDINGS_BODY + " SELECT * FROM rs"

TEAM_POINTS = WITH_GAMES + f""",
w AS (SELECT *, {MEDIAN} AS med FROM tg WHERE week <= 10)
SELECT league_id, season, team_id,
       CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE CAST(points_scored AS DECIMAL(12,2)) > med - 0.1) AS INTEGER) AS median_bonus,
       CAST(count(*) FILTER (WHERE result = 'W') + count(*) FILTER (WHERE CAST(points_scored AS DECIMAL(12,2)) > med - 0.1) AS INTEGER) AS team_points
FROM w GROUP BY 1, 2, 3"""

ALT_STANDINGS = WITH_GAMES + f""",
w AS (SELECT *, {MEDIAN} AS med FROM tg WHERE week <= 15),
a AS (
  SELECT league_id, season, team_id,
         CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE CAST(points_scored AS DECIMAL(12,2)) > med) AS INTEGER) AS above_median,
         CAST(sum(CAST(points_scored AS DECIMAL(12,2))) AS DOUBLE) AS points_scored
  FROM w GROUP BY 1, 2, 3
)
SELECT a.league_id, a.season, a.team_id, t.team_name, a.wins + a.above_median AS total, a.wins, a.above_median, a.points_scored
FROM a LEFT JOIN tm t USING (league_id, season, team_id)"""

LEAGUE_STANDINGS = WITH_GAMES + f""",
w AS (SELECT *, {MEDIAN} AS med, CAST(points_scored AS DECIMAL(12,2)) AS p FROM tg WHERE week <= 10),
a AS (
  SELECT league_id, season, team_id, sum(p) AS ps,
         CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE result = 'L') AS INTEGER) AS losses,
         sum(p) FILTER (WHERE week >= 8) AS rs, count(*) FILTER (WHERE week >= 8) AS rn,
         CAST(count(*) FILTER (WHERE result = 'W') + count(*) FILTER (WHERE p > med - 0.1) AS INTEGER) AS team_points
  FROM w GROUP BY 1, 2, 3
)
SELECT a.league_id, a.season, a.team_id, t.team_name, CAST(a.ps AS DOUBLE) AS points_scored,
       round_even(CAST(a.ps * 100 AS BIGINT) / (a.wins + a.losses), 0) / 100.0 AS average,
       CASE WHEN a.rn > 0 THEN round_even(CAST(a.rs * 100 AS BIGINT) / a.rn, 0) / 100.0 END AS last3_average,
       a.wins, a.losses, a.team_points,
       CAST(row_number() OVER (PARTITION BY a.league_id, a.season ORDER BY a.team_points DESC, a.ps DESC, a.team_id) AS INTEGER) AS standing
FROM a LEFT JOIN tm t USING (league_id, season, team_id)"""

VICTORY_MARGINS = WITH_GAMES + """
SELECT league_id, season, week, matchup_id, CAST(m AS DOUBLE) AS margin,
       CAST(avg(m) OVER (PARTITION BY league_id, season, week) AS DOUBLE) AS week_mean_margin
FROM (SELECT *, abs(CAST(home_points AS DECIMAL(12,2)) - CAST(away_points AS DECIMAL(12,2))) AS m FROM res)"""

STANDINGS_AWARDS = WITH_GAMES + "," + RECORD_STANDINGS_BODY + """,
longf AS (
  SELECT league_id, season, team_id, 'most_points' AS award, points_scored AS value, points_scored AS k FROM rs
  UNION ALL SELECT league_id, season, team_id, 'fewest_allowed', points_allowed, -points_allowed FROM rs
  UNION ALL SELECT league_id, season, team_id, 'unluckiest', CAST(points_rank - playoff_rank AS DOUBLE), -(points_rank - playoff_rank) FROM rs
  UNION ALL SELECT league_id, season, team_id, 'luckiest', CAST(points_rank - playoff_rank AS DOUBLE), points_rank - playoff_rank FROM rs
)
SELECT league_id, season, award, team_id, value FROM longf
QUALIFY rank() OVER (PARTITION BY league_id, season, award ORDER BY k DESC) = 1"""

PLAYOFF_FIELD = WITH_GAMES + "," + RECORD_STANDINGS_BODY + """,
s AS (
  SELECT league_id, season, team_id, playoff_rank AS seed,
         CASE WHEN playoff_rank <= 4 THEN 5 - playoff_rank
              WHEN (playoff_rank - 4) % 2 = 1 THEN playoff_rank + 1 ELSE playoff_rank - 1 END AS opp,
         max(playoff_rank) OVER (PARTITION BY league_id, season) AS last
  FROM rs
)
SELECT s.league_id, s.season, s.team_id, s.seed, s.seed <= 4 AS in_field, o.team_id AS opponent_team_id,
       s.seed = s.last AS last_place
FROM s LEFT JOIN s o ON o.league_id = s.league_id AND o.season = s.season AND o.seed = s.opp"""

TOP_SCORES = WITH_GAMES + """
SELECT * FROM (
  SELECT g.league_id, g.season, g.team_id, g.week, t.team_name, g.points_scored, g.result,
         CAST(rank() OVER (PARTITION BY g.league_id, g.season ORDER BY CAST(g.points_scored AS DECIMAL(12,2)) DESC) AS INTEGER) AS rank
  FROM tg g LEFT JOIN tm t USING (league_id, season, team_id)) WHERE rank <= 5"""

BOTTOM_SCORES = WITH_GAMES + """
SELECT * FROM (
  SELECT g.league_id, g.season, g.team_id, g.week, t.team_name, g.points_scored, g.result,
         CAST(rank() OVER (PARTITION BY g.league_id, g.season ORDER BY CAST(g.points_scored AS DECIMAL(12,2))) AS INTEGER) AS rank
  FROM tg g LEFT JOIN tm t USING (league_id, season, team_id)) WHERE rank <= 5"""

SCORING_VOLATILITY = WITH_GAMES + """
SELECT league_id, season, team_id, CAST(count(*) AS INTEGER) AS games,
       round_even(CAST(avg(CAST(points_scored AS DECIMAL(12,2))) AS DOUBLE), 1) AS mean_points,
       round_even(stddev_samp(points_scored), 1) AS sd_points
FROM tg GROUP BY 1, 2, 3"""

# Matchups -------------------------------------------------------------------

SCOREBOARD = WITH_GAMES + """
SELECT r.league_id, r.season, r.week, r.matchup_id, a.team_name AS away_team_name, r.away_points,
       h.team_name AS home_team_name, r.home_points
FROM res r
LEFT JOIN tm a ON a.league_id = r.league_id AND a.season = r.season AND a.team_id = r.away_team_id
LEFT JOIN tm h ON h.league_id = r.league_id AND h.season = r.season AND h.team_id = r.home_team_id
WHERE r.week = (SELECT max(week) FROM res x WHERE x.league_id = r.league_id AND x.season = r.season)"""

WINNERS_AND_LOSERS = WITH_GAMES + """
SELECT l.league_id, l.season, l.week, l.matchup_id, w.team_id AS winner_team_id, w.points_scored AS winner_points,
       l.team_id AS loser_team_id, l.points_scored AS loser_points
FROM tg l LEFT JOIN tg w ON w.matchup_id = l.matchup_id AND w.is_home <> l.is_home AND w.result = 'W'
WHERE l.week = 10 AND l.result = 'L'"""

TRAILING_BODY = """
tp AS (
  SELECT league_id, season, team_id, CAST(sum(CAST(points_scored AS DECIMAL(12,2))) AS DOUBLE) AS last3_points,
         CAST(count(*) AS INTEGER) AS games_counted
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY week DESC) AS rn FROM tg WHERE week <= 10)
  WHERE rn <= 3 GROUP BY 1, 2, 3
)"""

TRAILING_POINTS = WITH_GAMES + "," + TRAILING_BODY + " SELECT * FROM tp"

TRAILING_AVERAGE = WITH_GAMES + """
SELECT a.league_id, a.season, a.team_id, a.week,
       round_even(CAST(sum(CAST(b.points_scored AS DECIMAL(12,2))) * 100 AS BIGINT) / count(*), 0) / 100.0 AS trailing_average
FROM tg a JOIN tg b ON b.league_id = a.league_id AND b.season = a.season AND b.team_id = a.team_id
                  AND b.week BETWEEN a.week - 2 AND a.week
GROUP BY a.league_id, a.season, a.team_id, a.week, a.matchup_id"""

PREVIEW_BODY = """
pv AS (
  SELECT s.league_id, s.season, s.week, s.game, s.matchup_id,
         s.away_team_id, ta.team_name AS away_team_name, fa.last3_points AS away_points,
         s.home_team_id, th.team_name AS home_team_name, fh.last3_points AS home_points,
         CAST(abs(CAST(fa.last3_points AS DECIMAL(12,2)) - CAST(fh.last3_points AS DECIMAL(12,2))) AS DOUBLE) AS range
  FROM sched s
  LEFT JOIN tp fa ON fa.league_id = s.league_id AND fa.season = s.season AND fa.team_id = s.away_team_id
  LEFT JOIN tp fh ON fh.league_id = s.league_id AND fh.season = s.season AND fh.team_id = s.home_team_id
  LEFT JOIN tm ta ON ta.league_id = s.league_id AND ta.season = s.season AND ta.team_id = s.away_team_id
  LEFT JOIN tm th ON th.league_id = s.league_id AND th.season = s.season AND th.team_id = s.home_team_id
  WHERE s.week = 11
)"""

WITH_PREVIEW = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + "," + TRAILING_BODY + "," + PREVIEW_BODY

MATCHUP_PREVIEW = WITH_PREVIEW + " SELECT * FROM pv"

SPREAD_BODY = """
ps AS (
  SELECT *, round_even(CAST(away_points * 100 AS BIGINT) / 3, 0) / 100.0 AS away_avg,
            round_even(CAST(home_points * 100 AS BIGINT) / 3, 0) / 100.0 AS home_avg
  FROM pv WHERE away_points IS NOT NULL AND home_points IS NOT NULL
),
sp AS (
  SELECT league_id, season, week, matchup_id, away_avg, home_avg,
         CAST(abs(CAST(away_avg AS DECIMAL(12,2)) - CAST(home_avg AS DECIMAL(12,2))) AS DOUBLE) AS spread,
         CASE WHEN away_avg > home_avg THEN away_team_id ELSE home_team_id END AS favourite_team_id,
         CASE WHEN away_avg > home_avg THEN away_team_name ELSE home_team_name END AS fav_name
  FROM ps
)"""

POINT_SPREAD = WITH_PREVIEW + "," + SPREAD_BODY + """
SELECT league_id, season, week, matchup_id, away_avg, home_avg, spread, favourite_team_id,
       fav_name || ' (+' || regexp_replace(regexp_replace(printf('%.2f', spread), '0+$', ''), '\\.$', '') || ')' AS label
FROM sp"""

MATCHUP_CARDS = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + f""",
w AS (SELECT *, CAST(points_scored AS DECIMAL(12,2)) AS p FROM tg WHERE week <= 10),
a AS (
  SELECT league_id, season, team_id, sum(p) FILTER (WHERE week >= 8) AS rs, count(*) FILTER (WHERE week >= 8) AS rn
  FROM w GROUP BY 1, 2, 3
),
l3 AS (SELECT league_id, season, team_id,
         CASE WHEN rn > 0 THEN round_even(CAST(rs * 100 AS BIGINT) / rn, 0) / 100.0 END AS avg3 FROM a),
card AS (
  SELECT t.league_id, t.season, t.team_id,
         t.team_name || ' (Avg. last 3: ' ||
         coalesce(regexp_replace(regexp_replace(printf('%.2f', l.avg3), '0+$', ''), '\\.$', ''), 'NA') || ')' AS txt
  FROM tm t LEFT JOIN l3 l USING (league_id, season, team_id)
)
SELECT s.league_id, s.season, s.game, s.matchup_id, h.txt AS team_1, a.txt AS team_2
FROM sched s
LEFT JOIN card h ON h.league_id = s.league_id AND h.season = s.season AND h.team_id = s.home_team_id
LEFT JOIN card a ON a.league_id = s.league_id AND a.season = s.season AND a.team_id = s.away_team_id
WHERE s.week = 11"""

RESOLVE_WEEK = "WITH " + ROSTERS + "," + CALENDAR + """,
d AS (SELECT DISTINCT season, add_date FROM ros WHERE add_date IS NOT NULL)
SELECT d.season, d.add_date,
       (SELECT max(week) FROM cal c WHERE c.season = d.season AND c.week_date < d.add_date) AS week_before,
       (SELECT min(week) FROM cal c WHERE c.season = d.season AND c.week_date > d.add_date) AS week_after
FROM d"""

# Rosters --------------------------------------------------------------------

ROSTER_HISTORY = WITH_ROSTERS + """
SELECT r.league_id, r.season, r.week, r.team_id, t.team_name, r.player_id, r.player_name, r.position, r.slot_id, r.slot,
       r.bench, r.pro_team, r.points, r.add_date
FROM ros r LEFT JOIN tm t USING (league_id, season, team_id) WHERE r.week <= 10"""

WEEK_LINEUPS = WITH_ROSTERS + """
SELECT r.league_id, r.season, r.team_id, t.team_name, r.player_id, r.player_name, r.slot, r.pro_team, r.points
FROM ros r LEFT JOIN tm t USING (league_id, season, team_id) WHERE r.week = 10"""

RECENT_ADDS = "WITH " + ROSTERS + "," + CALENDAR + """,
k AS (
  SELECT r.*, CAST(c.week_date - r.add_date AS INTEGER) AS stay
  FROM ros r JOIN cal c ON c.season = r.season AND c.week = 10
  WHERE r.week = 10 AND r.add_date IS NOT NULL AND c.week_date - r.add_date < 7
)
SELECT league_id, season, team_id, player_id, player_name, add_date, stay, points,
       count(*) OVER (PARTITION BY league_id, season) AS n_adds
FROM k"""

WAIVER_WEEK_ADDS = "WITH " + ROSTERS + "," + CALENDAR + """,
k AS (
  SELECT r.* FROM ros r
  JOIN cal hi ON hi.season = r.season AND hi.week = 10
  JOIN cal lo ON lo.season = r.season AND lo.week = 9
  WHERE r.week = 10 AND r.add_date > lo.week_date AND r.add_date < hi.week_date
)
SELECT league_id, season, team_id, player_id, player_name, add_date, points,
       CASE WHEN points IS NOT NULL THEN CAST(rank() OVER (PARTITION BY league_id, season ORDER BY points DESC NULLS LAST) AS INTEGER) END AS rank
FROM k"""

BENCH_POINTS = WITH_ROSTERS + """
SELECT r.league_id, r.season, r.team_id, t.team_name,
       CAST(coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) AS DOUBLE) AS bench_points
FROM ros r LEFT JOIN tm t USING (league_id, season, team_id)
WHERE r.week = 10 AND r.slot_id = 20 GROUP BY 1, 2, 3, 4"""

SEASON_BENCH_POINTS = WITH_ROSTERS + """
SELECT r.league_id, r.season, r.team_id, t.team_name,
       CAST(coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) AS DOUBLE) AS bench_points
FROM ros r LEFT JOIN tm t USING (league_id, season, team_id)
WHERE r.week <= 10 AND r.slot_id = 20 GROUP BY 1, 2, 3, 4"""

PLAYER_TOTALS_QUERY = "WITH " + ROSTERS + "," + PLAYER_TOTALS + " SELECT * FROM pt"

SEASON_BEST_PLAYER = "WITH " + ROSTERS + "," + PLAYER_TOTALS + """
SELECT * FROM pt QUALIFY rank() OVER (PARTITION BY league_id, season, team_id ORDER BY total_points DESC) = 1"""

SEASON_WORST_PLAYER = "WITH " + ROSTERS + "," + PLAYER_TOTALS + """
SELECT * FROM pt WHERE weeks_held >= 8
QUALIFY rank() OVER (PARTITION BY league_id, season, team_id ORDER BY total_points) = 1"""

TOP_PLAYERS = "WITH " + ROSTERS + """
SELECT * FROM (
  SELECT league_id, season, team_id, player_id, player_name, points, slot_id = 20 AS bench,
         CAST(rank() OVER (PARTITION BY league_id, season ORDER BY points DESC) AS INTEGER) AS rank
  FROM ros WHERE week = 10 AND points IS NOT NULL) WHERE rank <= 10"""

WORST_STARTERS = "WITH " + ROSTERS + """
SELECT * FROM (
  SELECT league_id, season, team_id, player_id, player_name, slot, points,
         CAST(rank() OVER (PARTITION BY league_id, season ORDER BY points) AS INTEGER) AS rank
  FROM ros WHERE week = 10 AND slot_id <> 20 AND points IS NOT NULL) WHERE rank <= 5"""

BEST_STARTER_PER_TEAM = WITH_ROSTERS + """
SELECT r.league_id, r.season, r.team_id, t.team_name, r.player_id, r.player_name, r.points
FROM ros r LEFT JOIN tm t USING (league_id, season, team_id)
WHERE r.week = 10 AND r.slot_id <> 20 AND r.points IS NOT NULL
QUALIFY rank() OVER (PARTITION BY r.league_id, r.season, r.team_id ORDER BY r.points DESC) = 1"""

TOP_PRO_TEAMS = "WITH " + ROSTERS + """
SELECT * FROM (
  SELECT league_id, season, pro_team, count(*) AS players,
         CAST(rank() OVER (PARTITION BY league_id, season ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ros WHERE week = 10 AND pro_team IS NOT NULL GROUP BY 1, 2, 3) WHERE rank <= 10"""

TOP_COLLEGES = "WITH " + ROSTERS + """
SELECT * FROM (
  SELECT r.league_id, r.season, p.college, count(*) AS count,
         CAST(rank() OVER (PARTITION BY r.league_id, r.season ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ros r JOIN players p ON p.season = r.season AND p.player_id = r.player_id
  WHERE p.college IS NOT NULL GROUP BY 1, 2, 3) WHERE rank <= 10"""

ROSTER_EXPERIENCE = WITH_ROSTERS + """,
e AS (
  SELECT r.league_id, r.season, r.team_id, sum(p.years_exp) AS s, count(p.years_exp) AS n
  FROM ros r JOIN players p ON p.season = r.season AND p.player_id = r.player_id
  GROUP BY 1, 2, 3 HAVING count(p.years_exp) > 0
)
SELECT e.league_id, e.season, e.team_id, t.team_name, round_even(e.s * 100 / e.n, 0) / 100.0 AS experience
FROM e LEFT JOIN tm t USING (league_id, season, team_id)"""

FREE_AGENT_ADDS = "WITH " + ROSTERS + """,
mv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY txn_id ORDER BY processed_at) AS rn
    FROM roster_moves m WHERE status = 'EXECUTED') WHERE rn = 1
),
it AS (
  SELECT txn_id, CAST(i.idx AS INTEGER) AS item_index, league_id, season, scoring_period AS week, type AS txn_type,
         items[i.idx].type AS item_type, items[i.idx].player_id AS player_id, items[i.idx].to_team_id AS to_team_id
  FROM mv, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS idx) i
),
m AS (
  SELECT it.league_id, it.season, it.txn_id, it.item_index, it.to_team_id AS team_id, it.player_id,
         r.team_id AS roster_team_id, r.slot, r.points
  FROM it JOIN ros r ON r.league_id = it.league_id AND r.season = it.season AND r.week = 10 AND r.player_id = it.player_id
  WHERE it.txn_type = 'FREEAGENT' AND it.item_type = 'ADD' AND it.week = 10
)
SELECT *, count(*) OVER (PARTITION BY league_id, season) AS n_adds FROM m"""

# Draft ----------------------------------------------------------------------

DRAFTED_POINTS = "WITH " + ROSTERS + "," + DRAFT + """
SELECT r.league_id, r.season, r.team_id, CAST(coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) AS DOUBLE) AS drafted_points
FROM ros r
WHERE r.slot_id <> 20 AND EXISTS (
  SELECT 1 FROM dr d WHERE d.league_id = r.league_id AND d.season = r.season AND d.team_id = r.team_id AND d.player_id = r.player_id)
GROUP BY 1, 2, 3"""

PICKUP_POINTS = "WITH " + ROSTERS + "," + DRAFT + """,
teams_seen AS (SELECT DISTINCT league_id, season, team_id FROM ros),
pu AS (
  SELECT r.league_id, r.season, r.team_id, sum(CAST(r.points AS DECIMAL(12,2))) AS s, count(*) AS n
  FROM ros r
  WHERE r.slot_id <> 20 AND NOT EXISTS (
    SELECT 1 FROM dr d WHERE d.league_id = r.league_id AND d.season = r.season AND d.team_id = r.team_id AND d.player_id = r.player_id)
  GROUP BY 1, 2, 3
)
SELECT t.league_id, t.season, t.team_id, CAST(coalesce(pu.s, 0) AS DOUBLE) AS pickup_points, coalesce(pu.n, 0) AS player_weeks
FROM teams_seen t LEFT JOIN pu USING (league_id, season, team_id)"""

DRAFT_VALUE_BODY = """
dv AS (
  SELECT d.draft_id, d.pick, d.league_id, d.season, d.round, d.team_id, d.player_id,
         p.team_id AS holding_team_id, p.total_points
  FROM dr d LEFT JOIN pt p ON p.league_id = d.league_id AND p.season = d.season AND p.player_id = d.player_id
)"""

DRAFT_VALUE = "WITH " + ROSTERS + "," + DRAFT + "," + PLAYER_TOTALS + "," + DRAFT_VALUE_BODY + " SELECT * FROM dv"

BEST_PICK_PER_ROUND = "WITH " + ROSTERS + "," + DRAFT + "," + PLAYER_TOTALS + "," + DRAFT_VALUE_BODY + """
SELECT draft_id, round, pick, league_id, season, team_id, player_id, holding_team_id, total_points FROM dv
WHERE total_points IS NOT NULL
QUALIFY rank() OVER (PARTITION BY draft_id, round ORDER BY total_points DESC) = 1"""

UNDRAFTED_POINTS = "WITH " + ROSTERS + "," + DRAFT + """,
dd AS (
  SELECT league_id, season, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(min(picked_at)) / 86400000000) AS INTEGER) AS DATE) AS draft_day
  FROM draft_picks GROUP BY 1, 2
)
SELECT r.league_id, r.season, r.team_id, r.player_id, CAST(coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) AS DOUBLE) AS total_points
FROM ros r JOIN dd USING (league_id, season)
WHERE r.add_date > dd.draft_day
  AND NOT EXISTS (SELECT 1 FROM dr d WHERE d.league_id = r.league_id AND d.season = r.season AND d.player_id = r.player_id)
GROUP BY 1, 2, 3, 4"""

# Lineups --------------------------------------------------------------------

OPTIMAL_BODY = """
el AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, week, team_id, position ORDER BY points DESC, player_id) AS n,
         CASE position WHEN 'QB' THEN 1 WHEN 'RB' THEN 2 WHEN 'WR' THEN 2 WHEN 'TE' THEN 1 WHEN 'K' THEN 1 WHEN 'DST' THEN 1 ELSE 0 END AS q
  FROM ros WHERE points IS NOT NULL
),
fx AS (
  SELECT * FROM el WHERE position IN ('RB', 'WR', 'TE') AND n > q
  QUALIFY row_number() OVER (PARTITION BY league_id, season, week, team_id ORDER BY points DESC, player_id) = 1
),
ol AS (
  SELECT league_id, season, week, team_id, player_id, position, position AS lineup_slot, points FROM el WHERE n <= q
  UNION ALL
  SELECT league_id, season, week, team_id, player_id, position, 'FLEX', points FROM fx
)"""

OPTIMAL_LINEUP = "WITH " + ROSTERS + "," + OPTIMAL_BODY + " SELECT * FROM ol"

EFFICIENCY_BODY = """
tw AS (
  SELECT league_id, season, week, team_id,
         coalesce(sum(CAST(points AS DECIMAL(12,2))) FILTER (WHERE slot_id <> 20), 0) AS act
  FROM ros GROUP BY 1, 2, 3, 4
),
bw AS (SELECT league_id, season, week, team_id, sum(CAST(points AS DECIMAL(12,2))) AS best FROM ol GROUP BY 1, 2, 3, 4),
le AS (
  SELECT tw.league_id, tw.season, tw.week, tw.team_id, CAST(tw.act AS DOUBLE) AS actual,
         CAST(coalesce(bw.best, 0) AS DOUBLE) AS best,
         CASE WHEN coalesce(bw.best, 0) <> 0 THEN CAST(round_even(CAST(tw.act * 100 AS DOUBLE) / CAST(bw.best AS DOUBLE), 0) AS INTEGER) END AS efficiency
  FROM tw LEFT JOIN bw USING (league_id, season, week, team_id)
)"""

LINEUP_EFFICIENCY = "WITH " + ROSTERS + "," + OPTIMAL_BODY + "," + EFFICIENCY_BODY + """
SELECT *, CAST(efficiency AS VARCHAR) || '%' AS label,
       CASE WHEN efficiency IS NOT NULL THEN CAST(rank() OVER (PARTITION BY league_id, season, week ORDER BY efficiency DESC NULLS LAST) AS INTEGER) END AS week_rank
FROM le"""

SEASON_EFFICIENCY = "WITH " + ROSTERS + "," + OPTIMAL_BODY + "," + EFFICIENCY_BODY + """,
s AS (SELECT league_id, season, team_id, sum(CAST(actual AS DECIMAL(12,2))) AS a, sum(CAST(best AS DECIMAL(12,2))) AS b FROM le GROUP BY 1, 2, 3)
SELECT league_id, season, team_id, CAST(a AS DOUBLE) AS actual, CAST(b AS DOUBLE) AS best,
       CASE WHEN b <> 0 THEN CAST(a AS DOUBLE) / CAST(b AS DOUBLE) END AS ratio,
       CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY a DESC, team_id) AS INTEGER) AS rank
FROM s"""

SLOT_SHARE = "WITH " + ROSTERS + """,
s AS (
  SELECT league_id, season, team_id, slot, coalesce(sum(CAST(points AS DECIMAL(12,2))), 0) AS sp
  FROM ros WHERE week <= 10 AND slot_id NOT IN (20, 21) GROUP BY 1, 2, 3, 4
)
SELECT league_id, season, team_id, slot, CAST(sp AS DOUBLE) AS slot_points,
       CASE WHEN sum(sp) OVER (PARTITION BY league_id, season, team_id) <> 0
            THEN CAST(sp AS DOUBLE) * 100 / CAST(sum(sp) OVER (PARTITION BY league_id, season, team_id) AS DOUBLE) END AS share
FROM s"""

# Trends ---------------------------------------------------------------------

TEAM_TREND = WITH_GAMES + """
SELECT g.league_id, g.season, g.week, g.team_id, t.team_name, g.points_scored,
       median(g.points_scored) OVER (PARTITION BY g.league_id, g.season, g.week) AS week_median
FROM tg g LEFT JOIN tm t USING (league_id, season, team_id)"""

CUMULATIVE_VS_MEAN = WITH_GAMES + """,
r AS (
  SELECT a.league_id, a.season, a.week, a.team_id, sum(CAST(b.points_scored AS DECIMAL(12,2))) AS running
  FROM tg a JOIN tg b ON b.league_id = a.league_id AND b.season = a.season AND b.team_id = a.team_id AND b.week <= a.week
  GROUP BY a.league_id, a.season, a.week, a.team_id, a.matchup_id
)
SELECT league_id, season, week, team_id, CAST(running AS DOUBLE) AS running,
       CAST(avg(running) OVER (PARTITION BY league_id, season, week) AS DOUBLE) AS week_mean,
       CAST(running AS DOUBLE) - CAST(avg(running) OVER (PARTITION BY league_id, season, week) AS DOUBLE) AS diff
FROM r"""

SEGMENT_TOTALS = WITH_GAMES + """,
s AS (
  SELECT league_id, season,
         CASE WHEN week BETWEEN 1 AND 4 THEN 1 WHEN week BETWEEN 5 AND 8 THEN 2
              WHEN week BETWEEN 9 AND 12 THEN 3 WHEN week BETWEEN 13 AND 17 THEN 4 END AS segment,
         team_id, sum(CAST(points_scored AS DECIMAL(12,2))) AS t
  FROM tg WHERE week BETWEEN 1 AND 17 GROUP BY 1, 2, 3, 4
)
SELECT league_id, season, segment, team_id, CAST(t AS DOUBLE) AS total,
       CAST(rank() OVER (PARTITION BY league_id, season, segment ORDER BY t DESC) AS INTEGER) AS rank
FROM s"""

SCORE_TREND = WITH_GAMES + """,
st AS (
  SELECT league_id, season, team_id, count(*) AS n, avg(week) AS mx, avg(points_scored) AS my,
         regr_sxx(points_scored, week) AS sxx, regr_sxy(points_scored, week) AS sxy, regr_syy(points_scored, week) AS syy
  FROM tg GROUP BY 1, 2, 3
),
f AS (
  SELECT g.league_id, g.season, g.team_id, g.week, st.n, st.mx, st.sxx,
         CASE WHEN st.sxx > 0 THEN st.sxy / st.sxx END AS slope,
         CASE WHEN st.sxx > 0 THEN st.my - st.sxy / st.sxx * st.mx END AS intercept,
         CASE WHEN st.sxx > 0 AND st.n > 2 THEN sqrt(greatest(st.syy - st.sxy * st.sxy / st.sxx, 0) / (st.n - 2)) END AS s
  FROM tg g JOIN st USING (league_id, season, team_id)
)
SELECT league_id, season, team_id, week, slope, intercept, intercept + slope * week AS fitted,
       intercept + slope * week - 1.96 * s * sqrt(1.0 / n + (week - mx) * (week - mx) / sxx) AS lower,
       intercept + slope * week + 1.96 * s * sqrt(1.0 / n + (week - mx) * (week - mx) / sxx) AS upper
FROM f"""

WEEKLY_DISTRIBUTION = WITH_GAMES + """,
q AS (
  SELECT league_id, season, week, count(*) AS n,
         quantile_cont(points_scored, 0.25) AS q1, quantile_cont(points_scored, 0.5) AS median,
         quantile_cont(points_scored, 0.75) AS q3
  FROM tg GROUP BY 1, 2, 3
)
SELECT q.league_id, q.season, q.week, q.n, q.q1, q.median, q.q3,
       min(g.points_scored) FILTER (WHERE g.points_scored >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(g.points_scored) FILTER (WHERE g.points_scored <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE g.points_scored < q.q1 - 1.5 * (q.q3 - q.q1) OR g.points_scored > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN tg g USING (league_id, season, week)
GROUP BY q.league_id, q.season, q.week, q.n, q.q1, q.median, q.q3"""


# Query name -> reference SQL.
SEASON_REVIEW = WITH_GAMES + "," + ROSTERS + "," + DRAFT + "," + PLAYER_TOTALS + """,
vol AS (
  SELECT league_id, season, team_id,
         round_even(CAST(avg(CAST(points_scored AS DECIMAL(12,2))) AS DOUBLE), 1) AS mean_points,
         round_even(stddev_samp(points_scored), 1) AS sd_points
  FROM tg GROUP BY 1, 2, 3
),
best AS (
  SELECT league_id, season, team_id, min(player_id) AS best_player_id, max(total_points) AS best_points FROM (
    SELECT pt.*, rank() OVER (PARTITION BY league_id, season, team_id ORDER BY total_points DESC) AS r
    FROM pt WHERE total_points IS NOT NULL) WHERE r = 1 GROUP BY 1, 2, 3
),
worst AS (
  SELECT league_id, season, team_id, min(player_id) AS worst_player_id, min(total_points) AS worst_points FROM (
    SELECT pt.*, rank() OVER (PARTITION BY league_id, season, team_id ORDER BY total_points ASC) AS r
    FROM pt WHERE total_points IS NOT NULL AND weeks_held >= 8) WHERE r = 1 GROUP BY 1, 2, 3
),
own AS (
  SELECT r.league_id, r.season, r.team_id, r.slot_id, r.points,
         EXISTS (SELECT 1 FROM dr d WHERE d.league_id = r.league_id AND d.season = r.season
                 AND d.team_id = r.team_id AND d.player_id = r.player_id) AS drafted
  FROM ros r
),
src AS (
  SELECT league_id, season, team_id,
         CAST(sum(CAST(points AS DECIMAL(12,2))) FILTER (WHERE slot_id <> 20 AND drafted) AS DOUBLE) AS drafted_points,
         CAST(coalesce(sum(CAST(points AS DECIMAL(12,2))) FILTER (WHERE slot_id <> 20 AND NOT drafted), 0) AS DOUBLE) AS pickup_points
  FROM own GROUP BY 1, 2, 3
)
SELECT tm.league_id, tm.season, tm.team_id, tm.team_name, b.best_player_id, b.best_points, w.worst_player_id,
       w.worst_points, v.mean_points, v.sd_points, coalesce(s.drafted_points, 0) AS drafted_points, s.pickup_points
FROM tm
LEFT JOIN best b USING (league_id, season, team_id)
LEFT JOIN worst w USING (league_id, season, team_id)
LEFT JOIN vol v USING (league_id, season, team_id)
LEFT JOIN src s USING (league_id, season, team_id)
WHERE tm.season < 2025"""

ROSTER_SNAPSHOT_WRITE = INGEST_ROSTERS

WEEKLY_REFRESH_MANIFEST = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + "," + ROSTERS + "," + CALENDAR + """,
wk AS (SELECT league_id, season, max(week) AS w FROM res GROUP BY 1, 2),
cnt AS (
  SELECT league_id, season, 'results' AS output, count(*) AS n FROM res GROUP BY 1, 2
  UNION ALL
  SELECT league_id, season, 'standings', count(DISTINCT team_id) FROM tg GROUP BY 1, 2
  UNION ALL
  SELECT league_id, season, 'top_scores', count(*) FROM (
    SELECT league_id, season,
           rank() OVER (PARTITION BY league_id, season ORDER BY CAST(points_scored AS DECIMAL(12,2)) DESC) AS rk
    FROM tg) WHERE rk <= 5 GROUP BY 1, 2
  UNION ALL
  SELECT r.league_id, r.season, 'rosters', count(*) FROM ros r JOIN wk USING (league_id, season)
  WHERE r.week = wk.w GROUP BY 1, 2
  UNION ALL
  SELECT r.league_id, r.season, 'bench_points', count(DISTINCT r.team_id) FROM ros r JOIN wk USING (league_id, season)
  WHERE r.week = wk.w AND r.slot_id = 20 GROUP BY 1, 2
  UNION ALL
  SELECT r.league_id, r.season, 'recent_adds', count(*) FROM ros r JOIN wk USING (league_id, season)
  JOIN cal c ON c.season = r.season AND c.week = wk.w
  WHERE r.week = wk.w AND r.add_date IS NOT NULL AND c.week_date - r.add_date < 7 GROUP BY 1, 2
  UNION ALL
  SELECT x.league_id, x.season, 'scoreboard', count(*) FROM res x JOIN wk USING (league_id, season)
  WHERE x.week = wk.w GROUP BY 1, 2
  UNION ALL
  SELECT s.league_id, s.season, 'preview', count(*) FROM sched s JOIN wk USING (league_id, season)
  WHERE s.week = wk.w + 1 GROUP BY 1, 2
),
outs AS (
  SELECT unnest(['results', 'standings', 'top_scores', 'rosters', 'bench_points', 'recent_adds',
                 'scoreboard', 'preview']) AS output
)
SELECT wk.league_id, wk.season, outs.output, wk.w AS snapshot_week, CAST(coalesce(cnt.n, 0) AS BIGINT) AS rows
FROM wk CROSS JOIN outs LEFT JOIN cnt USING (league_id, season, output)"""

SPREAD_REVIEW_BODY = """,
fm AS (
  SELECT s.matchup_id, g.team_id, g.points_scored,
         row_number() OVER (PARTITION BY s.matchup_id, g.team_id ORDER BY g.week DESC) AS rn
  FROM sched s JOIN tg g ON g.league_id = s.league_id AND g.season = s.season
       AND (g.team_id = s.away_team_id OR g.team_id = s.home_team_id) AND g.week <= s.week - 1
  WHERE s.week >= 2
),
f3 AS (SELECT matchup_id, team_id, sum(CAST(points_scored AS DECIMAL(12,2))) AS p FROM fm WHERE rn <= 3 GROUP BY 1, 2),
ln AS (
  SELECT s.league_id, s.season, s.week, s.matchup_id, s.away_team_id, s.home_team_id,
         round_even(CAST(fa.p * 100 AS BIGINT) / 3, 0) / 100.0 AS away_avg,
         round_even(CAST(fh.p * 100 AS BIGINT) / 3, 0) / 100.0 AS home_avg
  FROM sched s
  JOIN f3 fa ON fa.matchup_id = s.matchup_id AND fa.team_id = s.away_team_id
  JOIN f3 fh ON fh.matchup_id = s.matchup_id AND fh.team_id = s.home_team_id
  WHERE s.week >= 2
),
rv AS (
  SELECT l.league_id, l.season, l.week, l.matchup_id,
         CASE WHEN l.away_avg > l.home_avg THEN l.away_team_id ELSE l.home_team_id END AS favourite_team_id,
         CAST(abs(CAST(l.away_avg AS DECIMAL(12,2)) - CAST(l.home_avg AS DECIMAL(12,2))) AS DOUBLE) AS spread,
         CASE WHEN l.away_avg > l.home_avg THEN r.away_points ELSE r.home_points END AS favourite_points,
         CASE WHEN l.away_avg > l.home_avg THEN r.home_points ELSE r.away_points END AS underdog_points
  FROM ln l JOIN res r USING (matchup_id)
)"""

SPREAD_REVIEW = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + SPREAD_REVIEW_BODY + """
SELECT *, CAST(favourite_points AS DECIMAL(12,2)) > CAST(underdog_points AS DECIMAL(12,2)) AS correct FROM rv"""

SPREAD_ACCURACY = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + SPREAD_REVIEW_BODY + """
SELECT league_id, season, count(*) AS games,
       count(*) FILTER (WHERE CAST(favourite_points AS DECIMAL(12,2)) > CAST(underdog_points AS DECIMAL(12,2))) AS correct,
       count(*) FILTER (WHERE CAST(favourite_points AS DECIMAL(12,2)) > CAST(underdog_points AS DECIMAL(12,2))) / count(*) AS accuracy
FROM rv GROUP BY 1, 2"""

SEASON_PREVIEW = WITH_GAMES + "," + SCHEDULE.replace("cur AS (", "cur2 AS (", 1).replace("FROM cur\n", "FROM cur2\n") + """,
tot AS (
  SELECT league_id, season, team_id, sum(CAST(points_scored AS DECIMAL(12,2))) AS p FROM tg WHERE week <= 10 GROUP BY 1, 2, 3
)
SELECT s.league_id, s.season, s.week, s.game, s.matchup_id,
       s.away_team_id, ta.team_name AS away_team_name, CAST(a.p AS DOUBLE) AS away_points,
       s.home_team_id, th.team_name AS home_team_name, CAST(h.p AS DOUBLE) AS home_points, CAST(abs(a.p - h.p) AS DOUBLE) AS "range"
FROM sched s
LEFT JOIN tot a ON a.league_id = s.league_id AND a.season = s.season AND a.team_id = s.away_team_id
LEFT JOIN tot h ON h.league_id = s.league_id AND h.season = s.season AND h.team_id = s.home_team_id
LEFT JOIN tm ta ON ta.league_id = s.league_id AND ta.season = s.season AND ta.team_id = s.away_team_id
LEFT JOIN tm th ON th.league_id = s.league_id AND th.season = s.season AND th.team_id = s.home_team_id
WHERE s.week > 10"""

BEST_NEW_ADDITIONS = WITH_ROSTERS + "," + CALENDAR + """,
new AS (
  SELECT r.*, count(*) OVER w AS n_adds, rank() OVER (w ORDER BY r.points DESC NULLS LAST) AS rk
  FROM ros r JOIN cal c USING (season, week)
  WHERE r.add_date BETWEEN c.week_date - 6 AND c.week_date
  WINDOW w AS (PARTITION BY r.league_id, r.season, r.week)
)
SELECT n.league_id, n.season, n.week, n.team_id, t.team_name, n.player_id, n.player_name, n.add_date, n.points, n.n_adds
FROM new n LEFT JOIN tm t USING (league_id, season, team_id) WHERE n.rk = 1 AND n.points IS NOT NULL"""

LINEUP_ALERTS = """
WITH r AS (
  SELECT *, coalesce(injury_status IN ('OUT', 'INJURY_RESERVE'), false) AS ruled_out,
         CASE lineup_slot_id WHEN 0 THEN 'QB' WHEN 2 THEN 'RB' WHEN 4 THEN 'WR' WHEN 6 THEN 'TE' WHEN 16 THEN 'DST'
              WHEN 17 THEN 'K' WHEN 20 THEN 'BE' WHEN 21 THEN 'IR' WHEN 23 THEN 'FLEX' END AS slot
  FROM roster_entries
  QUALIFY row_number() OVER (PARTITION BY league_id, season, scoring_period, team_id, player_id
                             ORDER BY fetched_at DESC, applied_total DESC NULLS LAST) = 1
)
SELECT s.league_id, s.season, s.scoring_period AS week, s.team_id, s.player_id, trim(s.player_name) AS player_name, s.slot,
       s.injury_status, b.player_id AS replacement_id, b.projected_total AS replacement_projected
FROM r s LEFT JOIN r b
  ON b.league_id = s.league_id AND b.season = s.season AND b.scoring_period = s.scoring_period AND b.team_id = s.team_id
 AND b.slot = 'BE' AND NOT b.ruled_out AND b.projected_total IS NOT NULL
 AND (b.position = s.slot OR s.slot = 'FLEX' AND b.position IN ('RB', 'WR', 'TE'))
WHERE s.slot NOT IN ('BE', 'IR') AND s.ruled_out
QUALIFY row_number() OVER (PARTITION BY s.league_id, s.season, s.scoring_period, s.team_id, s.player_id
                           ORDER BY b.projected_total DESC NULLS LAST, b.player_id) = 1"""

TRADE_REVIEW = "WITH " + ROSTERS + ", items AS (" + INGEST_MOVES + """
), worth AS (
  SELECT i.*, (SELECT coalesce(sum(CAST(r.points AS DECIMAL(12,2))), 0) FROM ros r
               WHERE r.league_id = i.league_id AND r.season = i.season AND r.team_id = i.to_team_id
                 AND r.player_id = i.player_id AND r.week >= i.week AND r.slot <> 'BE') AS p
  FROM items i WHERE txn_type = 'TRADE' AND player_id IS NOT NULL AND from_team_id IS NOT NULL AND to_team_id IS NOT NULL
), sides AS (
  SELECT txn_id, league_id, season, week, to_team_id AS team_id, 1 AS r, 0 AS g, p AS pr, 0 AS pg FROM worth
  UNION ALL
  SELECT txn_id, league_id, season, week, from_team_id, 0, 1, 0, p FROM worth
)
SELECT txn_id, league_id, season, week, team_id, CAST(sum(r) AS BIGINT) AS players_received, CAST(sum(g) AS BIGINT) AS players_given,
       CAST(sum(pr) AS DOUBLE) AS points_received, CAST(sum(pg) AS DOUBLE) AS points_given, CAST(sum(pr) - sum(pg) AS DOUBLE) AS gain
FROM sides GROUP BY 1, 2, 3, 4, 5"""

FRANCHISE_HISTORY = WITH_GAMES + """,
nr AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY week, matchup_id)
          - row_number() OVER (PARTITION BY league_id, season, team_id, result ORDER BY week, matchup_id) AS island FROM tg
), st AS (
  SELECT league_id, team_id, max(n) AS longest FROM (
    SELECT league_id, season, team_id, island, count(*) AS n FROM nr WHERE result = 'W' GROUP BY 1, 2, 3, 4) GROUP BY 1, 2
), champ AS (
  SELECT league_id, if(home_result = 'W', home_team_id, away_team_id) AS team_id, count(*) AS titles FROM (
    SELECT * FROM res WHERE week = 17 QUALIFY count(*) OVER (PARTITION BY league_id, season) = 1)
  WHERE home_result = 'W' OR away_result = 'W' GROUP BY 1, 2
), se AS (
  SELECT league_id, team_id, season, sum(CAST(points_scored AS DECIMAL(12,2))) AS p,
         count(*) FILTER (WHERE result = 'W') AS w, count(*) FILTER (WHERE result = 'L') AS l FROM tg GROUP BY 1, 2, 3
), best AS (
  SELECT league_id, team_id, season FROM se QUALIFY row_number() OVER (PARTITION BY league_id, team_id ORDER BY p DESC, season DESC) = 1
), total AS (
  SELECT league_id, team_id, max(season) AS latest, count(*) AS seasons, sum(w) AS w, sum(l) AS l, sum(p) AS p FROM se GROUP BY 1, 2
)
SELECT a.league_id, a.team_id, t.team_name, CAST(a.seasons AS INTEGER) AS seasons, CAST(a.w AS INTEGER) AS wins,
       CAST(a.l AS INTEGER) AS losses, CAST(a.p AS DOUBLE) AS points_scored, b.season AS best_season,
       CAST(coalesce(s.longest, 0) AS INTEGER) AS longest_streak, CAST(coalesce(c.titles, 0) AS INTEGER) AS titles
FROM total a JOIN best b USING (league_id, team_id) LEFT JOIN st s USING (league_id, team_id) LEFT JOIN champ c USING (league_id, team_id)
LEFT JOIN tm t ON t.league_id = a.league_id AND t.team_id = a.team_id AND t.season = a.latest"""

BY_QUERY: dict[str, str] = {
    "season_preview": SEASON_PREVIEW,
    "best_new_additions": BEST_NEW_ADDITIONS,
    "lineup_alerts": LINEUP_ALERTS,
    "trade_review": TRADE_REVIEW,
    "franchise_history": FRANCHISE_HISTORY,
    "ingest_teams": INGEST_TEAMS,
    "ingest_schedule": INGEST_SCHEDULE,
    "ingest_results": INGEST_RESULTS,
    "ingest_rosters": INGEST_ROSTERS,
    "ingest_draft": INGEST_DRAFT,
    "ingest_moves": INGEST_MOVES,
    "calendar_dates": CALENDAR_DATES,
    "team_games": TEAM_GAMES,
    "record_standings": RECORD_STANDINGS,
    "team_points": TEAM_POINTS,
    "alt_standings": ALT_STANDINGS,
    "league_standings": LEAGUE_STANDINGS,
    "victory_margins": VICTORY_MARGINS,
    "standings_awards": STANDINGS_AWARDS,
    "playoff_field": PLAYOFF_FIELD,
    "top_scores": TOP_SCORES,
    "bottom_scores": BOTTOM_SCORES,
    "scoring_volatility": SCORING_VOLATILITY,
    "scoreboard": SCOREBOARD,
    "winners_and_losers": WINNERS_AND_LOSERS,
    "trailing_points": TRAILING_POINTS,
    "trailing_average": TRAILING_AVERAGE,
    "matchup_preview": MATCHUP_PREVIEW,
    "point_spread": POINT_SPREAD,
    "matchup_cards": MATCHUP_CARDS,
    "resolve_week": RESOLVE_WEEK,
    "roster_history": ROSTER_HISTORY,
    "week_lineups": WEEK_LINEUPS,
    "recent_adds": RECENT_ADDS,
    "waiver_week_adds": WAIVER_WEEK_ADDS,
    "bench_points": BENCH_POINTS,
    "season_bench_points": SEASON_BENCH_POINTS,
    "player_totals": PLAYER_TOTALS_QUERY,
    "season_best_player": SEASON_BEST_PLAYER,
    "season_worst_player": SEASON_WORST_PLAYER,
    "top_players": TOP_PLAYERS,
    "worst_starters": WORST_STARTERS,
    "best_starter_per_team": BEST_STARTER_PER_TEAM,
    "top_pro_teams": TOP_PRO_TEAMS,
    "top_colleges": TOP_COLLEGES,
    "roster_experience": ROSTER_EXPERIENCE,
    "free_agent_adds": FREE_AGENT_ADDS,
    "drafted_points": DRAFTED_POINTS,
    "pickup_points": PICKUP_POINTS,
    "draft_value": DRAFT_VALUE,
    "best_pick_per_round": BEST_PICK_PER_ROUND,
    "undrafted_points": UNDRAFTED_POINTS,
    "optimal_lineup": OPTIMAL_LINEUP,
    "lineup_efficiency": LINEUP_EFFICIENCY,
    "season_efficiency": SEASON_EFFICIENCY,
    "slot_share": SLOT_SHARE,
    "team_trend": TEAM_TREND,
    "cumulative_vs_mean": CUMULATIVE_VS_MEAN,
    "segment_totals": SEGMENT_TOTALS,
    "score_trend": SCORE_TREND,
    "weekly_distribution": WEEKLY_DISTRIBUTION,
    "season_review": SEASON_REVIEW,
    "spread_review": SPREAD_REVIEW,
    "spread_accuracy": SPREAD_ACCURACY,
    "roster_snapshot_write": ROSTER_SNAPSHOT_WRITE,
}
