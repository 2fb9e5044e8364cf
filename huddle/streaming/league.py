"""League snapshots and transactions processed as they arrive.

Each stream reads a folder of Parquet files with the table's declared schema
(new files are new arrivals) and keeps its result in a stored table that is
updated from ``foreachBatch``:

* :func:`start_live_scores` folds each micro-batch into the stored game
  states (:mod:`huddle.operators.games`); the stored table is the running
  scoreboard.
* :func:`start_standings` does the same, then recomputes the win-loss
  standings of the seasons the micro-batch touched, so a restated game moves
  points between teams rather than adding a game.
* :func:`start_adds` drops repeated transactions with Spark's streaming
  deduplication state, counts ADD items per league-week, and stores the
  latest count of every key it updated.
* :func:`start_pickups` joins two streams, transactions and rosters, so that
  an added player meets the roster row of that week whichever arrives first.
  Both are kept as files by season and week, which hold many more rows than streaming state does in the same time.

Each micro-batch is persisted inside ``foreachBatch`` while it is used, so
its plan (and any streaming state it reads) runs once per batch.

Restarts: the checkpoint keeps the source offsets (and, for the adds, the
deduplication and count state). A micro-batch that is run again after a
failure writes the same result: folding game states is idempotent, and a
count row is stored with its batch id, the newest one winning. So a restart
neither loses nor double-counts rows. Every query here runs with the
``availableNow`` trigger by default (process what has arrived, then stop),
which suits a scheduled job; pass another trigger for a long-running one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from huddle.functions.columns import LEAGUE_KEY
from huddle.operators import games as G
from huddle.operators import ingest as I
from huddle.operators import standings as S
from huddle.schemas import MATCHUPS, ROSTER_ENTRIES, ROSTER_MOVES
from huddle.sources.store import GenerationStore

STANDINGS_COLUMNS = [
    "league_id", "season", "team_id", "team_name", "division", "wins", "losses",
    "points_scored", "points_allowed", "points_rank", "playoff_rank",
]
ADDS = StructType([
    StructField("league_id", LongType()), StructField("season", ROSTER_MOVES["season"].dataType),
    StructField("week", ROSTER_MOVES["scoring_period"].dataType),
    StructField("adds", LongType()), StructField("free_agent_adds", LongType()),
    StructField("waiver_adds", LongType()), StructField("batch_id", LongType()),
])


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(df: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Live scores ---------------------------------------------------------------

def game_store(spark: SparkSession, path: str) -> GenerationStore:
    return GenerationStore(spark, path, G.GAME_STATE, part="season")


def start_live_scores(
    spark: SparkSession, source: str, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Stream matchup snapshot files from ``source`` into the stored game states at ``store``."""
    games = game_store(spark, store)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        states = G.game_states(batch).persist()
        try:
            games.merge(states, G.fold_game_states)
        finally:
            states.unpersist()

    return _start(_source(spark, source, MATCHUPS, max_files_per_trigger), fold_batch, checkpoint,
                  "live_scores", trigger)


def live_scores(spark: SparkSession, store: str) -> DataFrame:
    """The running scoreboard: every scheduled game with its current score and fetch time."""
    return G.current_results(game_store(spark, store).read())


# Standings -----------------------------------------------------------------

def _standings_store(spark: SparkSession, path: str, schema: StructType) -> GenerationStore:
    return GenerationStore(spark, path, schema, part="season")


def standings_of(states: DataFrame, teams: DataFrame) -> DataFrame:
    """Win-loss standings from game states, by the same rules as the batch standings."""
    current = states.select(
        "league_id", "season", F.col("matchup_period_id").alias("week"), "matchup_id",
        "home_team_id", "away_team_id", "home_total", "away_total", "fetched_at", "snapshot_week",
    )
    clean = I.teams(teams)
    return S.record_standings(I.team_games(I.results(current, clean)), clean).select(*STANDINGS_COLUMNS)


def start_standings(
    spark: SparkSession, source: str, teams: DataFrame, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Stream matchup snapshot files into game states and keep the touched seasons' standings current.

    Game states live under ``<store>/games`` and standings under
    ``<store>/standings``, both split by season.
    """
    games = game_store(spark, f"{store}/games")
    schema = standings_of(spark.createDataFrame([], G.GAME_STATE), teams).schema
    table = _standings_store(spark, f"{store}/standings", schema)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        states = G.game_states(batch).persist()
        try:
            seasons = [r[0] for r in states.select("season").distinct().collect()]
            games.merge(states, G.fold_game_states, parts=seasons)
        finally:
            states.unpersist()
        current = games.read().filter(F.col("season").isin(seasons))
        table.replace(standings_of(current, teams), parts=seasons)

    return _start(_source(spark, source, MATCHUPS, max_files_per_trigger), fold_batch, checkpoint,
                  "standings", trigger)


def stream_standings(spark: SparkSession, store: str, teams: DataFrame) -> DataFrame:
    """The current standings kept by :func:`start_standings`."""
    schema = standings_of(spark.createDataFrame([], G.GAME_STATE), teams).schema
    return _standings_store(spark, f"{store}/standings", schema).read()


# Adds ----------------------------------------------------------------------

def adds_counts(moves: DataFrame) -> DataFrame:
    """ADD items per league, season and week of executed, de-duplicated transactions."""
    items = (
        moves.filter(F.col("status") == "EXECUTED")
        .dropDuplicates(["txn_id"])
        .select(*LEAGUE_KEY, F.col("scoring_period").alias("week"), "type", F.explode("items").alias("item"))
        .filter(F.col("item.type") == "ADD")
    )
    return items.groupBy(*LEAGUE_KEY, "week").agg(
        F.count(F.lit(1)).alias("adds"),
        F.count_if(F.col("type") == "FREEAGENT").alias("free_agent_adds"),
        F.count_if(F.col("type") == "WAIVER").alias("waiver_adds"),
    )


def _latest_count(rows: DataFrame) -> DataFrame:
    newest = Window.partitionBy(*LEAGUE_KEY, "week").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1).drop("_n")


def start_adds(
    spark: SparkSession, source: str, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream transaction files into per league-week ADD counts stored at ``store``.

    ``state_partitions`` is the number of partitions of the deduplication and
    count state. It is fixed when the checkpoint is first written, so it is
    chosen for the stream rather than taken from whatever shuffle setting the
    session has (the default); the query then runs in a child session that
    shares the cluster but has its own SQL settings.
    """
    session = spark
    if state_partitions is not None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        table = GenerationStore(batch.sparkSession, store, ADDS, part="season")
        # Persisted: the batch is read twice (its seasons, then the merge), and recomputing it
        # would run the deduplication and count state again.
        counts = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            table.merge(counts, _latest_count)
        finally:
            counts.unpersist()

    counts = adds_counts(_source(session, source, ROSTER_MOVES, max_files_per_trigger))
    writer = (
        counts.writeStream.queryName("adds").outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(store_batch)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_adds(spark: SparkSession, store: str) -> DataFrame:
    """The current ADD counts kept by :func:`start_adds`."""
    return GenerationStore(spark, store, ADDS, part="season").read().drop("batch_id")


# Pickups -------------------------------------------------------------------

PICKUPS = StructType([
    StructField("txn_id", LongType()), StructField("item_index", IntegerType()), *[ROSTER_ENTRIES[c] for c in ("league_id", "season")],
    StructField("week", IntegerType()), *[ROSTER_ENTRIES[c] for c in ("team_id", "player_id", "lineup_slot_id", "applied_total", "fetched_at")],
])


MATCHED = "matched"
PICKUP_KEY = [*LEAGUE_KEY, "week", "team_id", "player_id"]
# What has arrived of both sides: an add has its transaction, a roster row its slot, points and time.
ARRIVED = StructType([*PICKUPS, StructField("side", StringType()), StructField("batch", LongType())])


def _added_players(moves: DataFrame) -> DataFrame:
    """Every ADD item of the executed transactions."""
    return moves.filter(F.col("status") == "EXECUTED").select(
        "txn_id", "processed_at", *LEAGUE_KEY, F.col("scoring_period").alias("week"), F.posexplode("items").alias("place", "item")
    ).filter("item.type = 'ADD'").select(
        "txn_id", (F.col("place") + 1).alias("item_index"), "processed_at", *LEAGUE_KEY, "week", F.col("item.to_team_id").alias("team_id"), F.col("item.player_id").alias("player_id"),
    )


def _roster_rows(entries: DataFrame) -> DataFrame:
    return entries.select(*LEAGUE_KEY, F.col("scoring_period").alias("week"), "team_id", "player_id", "lineup_slot_id", "applied_total", "fetched_at")


def pickup_rows(moves: DataFrame, entries: DataFrame, within: str) -> DataFrame:
    """Every ADD item of an executed transaction with each roster row of the player on that team in that week, fetched ``within`` a time of it."""
    a = _added_players(moves).withWatermark("processed_at", within).alias("a")
    r = _roster_rows(entries).withWatermark("fetched_at", within).alias("r")
    same = [F.col(f"a.{c}") == F.col(f"r.{c}") for c in PICKUP_KEY]
    near = F.expr(f"r.fetched_at between a.processed_at - interval {within} and a.processed_at + interval {within}")
    return a.join(r, [*same, near]).select("txn_id", "item_index", *[F.col(f"r.{c}") for c in PICKUPS.fieldNames()[2:]])


def _in_weeks_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` of the seasons and weeks that ``others`` hold, which chooses the folders to read."""
    weeks = others.select("season", "week").distinct().collect()
    return rows.filter(F.col("season").isin({w.season for w in weeks}) & F.col("week").isin({w.week for w in weeks}))


def match_pickups(arrived: DataFrame, batch: int) -> DataFrame:
    """The matches that a batch brings: its adds with all roster rows so far, and earlier adds with its roster rows.

    Adds are far fewer than roster rows, so each task keeps its adds in a hash table and the roster rows aren't sorted.
    """
    adds = arrived.filter("side = 'add'").select("txn_id", "item_index", *PICKUP_KEY, F.col("batch").alias("_batch"))
    rows = arrived.filter("side = 'roster'").select(*PICKUP_KEY, "lineup_slot_id", "applied_total", "fetched_at", "batch")
    new_adds, new_rows = adds.filter(F.col("_batch") == batch), rows.filter(F.col("batch") == batch)
    new = new_adds.hint("shuffle_hash").join(_in_weeks_of(rows.filter(F.col("batch") <= batch), new_adds), PICKUP_KEY)
    late = _in_weeks_of(adds.filter(F.col("_batch") < batch), new_rows).hint("shuffle_hash").join(new_rows, PICKUP_KEY)
    return new.unionByName(late).select(*PICKUPS.fieldNames())


def start_pickups(
    spark: SparkSession, moves: str, entries: str, table: str, checkpoint: str, within: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Join the streams of transaction files and roster files, in any order of arrival, into the table at ``table``.

    Matches are only appended; :func:`stream_pickups` picks the latest. Both sides are kept, as either can come first
    and rosters are corrected later: as files by season and week under ``<table>/arrived``, of which a batch reads the
    weeks of its own rows. A batch that runs again after a failure can store rows twice, which changes no result.

    ``within`` (such as ``21 days``) limits what is kept: an add then only meets rosters fetched at most so long before
    or after it. Both sides are then streaming state, of which the older part is dropped, in ``state_partitions``
    partitions as in :func:`start_adds`.
    """
    if within is None:
        adds, rows = (_source(spark, folder, schema, max_files_per_trigger) for folder, schema in ((moves, ROSTER_MOVES), (entries, ROSTER_ENTRIES)))
        sides = _added_players(adds).drop("processed_at").withColumn("side", F.lit("add")).unionByName(
            _roster_rows(rows).withColumn("side", F.lit("roster")), allowMissingColumns=True)

        def match_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("append").partitionBy("side", "season", "week").parquet(f"{table}/arrived/batch={batch_id}")
            arrived = spark.read.schema(ARRIVED).parquet(f"{table}/arrived")
            match_pickups(arrived, batch_id).write.mode("append").parquet(f"{table}/{MATCHED}")

        return _start(sides, match_batch, checkpoint, "pickups", trigger)
    session = spark
    if state_partitions is not None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    sources = [_source(session, folder, schema, max_files_per_trigger) for folder, schema in ((moves, ROSTER_MOVES), (entries, ROSTER_ENTRIES))]
    writer = pickup_rows(*sources, within).writeStream.queryName("pickups").outputMode("append").format("parquet")
    return writer.option("checkpointLocation", checkpoint).option("path", f"{table}/{MATCHED}").trigger(**(trigger or {"availableNow": True})).start()


def stream_pickups(spark: SparkSession, table: str) -> DataFrame:
    """What every added player did for the new team that week, by the latest roster row that has arrived."""
    latest = F.max_by(F.struct("lineup_slot_id", "applied_total"), F.struct("fetched_at", "applied_total")).alias("v")
    return spark.read.schema(PICKUPS).parquet(f"{table}/{MATCHED}").groupBy("txn_id", "item_index", *LEAGUE_KEY, "week", "team_id", "player_id").agg(latest).select(
        "txn_id", "item_index", *LEAGUE_KEY, "week", "team_id", "player_id", F.col("v.lineup_slot_id").alias("slot_id"), F.col("v.applied_total").alias("points"),
    )
