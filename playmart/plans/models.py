"""Models trained on listening behaviour: upgrade propensity and song recommendations.

Both come with a test on later plays.  Features and scores are DataFrame
aggregations and the estimator of Spark ML runs distributed, so neither the
training data nor the listeners pass through the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.timeparts import epoch_ms_to_timestamp
from playmart.operators.identity import assign_identity
from playmart.operators.sequence import running_count, smallest_reaching, with_previous
from playmart.plans import star
from playmart.schemas import PLAY_PAGE
from playmart.tables import RawTables

DAY = 86_400_000  # milliseconds
BINS = (DAY, 60_000, 1)

# ---------------------------------------------------------------- upgrade propensity

# Pages counted as activity features, as the log names them.
ACTIVITY_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Home", "Help", "Settings", "Error", "Upgrade", "Downgrade", "Submit Downgrade", "Logout",
]
FEATURES = ["n_" + page.lower().replace(" ", "_") for page in ACTIVITY_PAGES]
FEATURES += ["sessions", "active_days", "paid_plays", "days_known", "days_silent"]


def listener_events(log_lines: DataFrame) -> DataFrame:
    """Events of logged-in listeners, lines of one text once, with where they stand in load order."""
    known = F.col("ts").isNotNull() & (F.col("userId") != "")
    return star.distinct_events(log_lines, ["user_id", "page", "level", "sessionId", "ts"], known, ordered=True)


def free_listeners(events: DataFrame, until: int) -> DataFrame:
    """Listeners whose last play up to ``until`` was a free one, with their number of plays."""
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("level").isNotNull() & (F.col("ts") <= until))
    last = plays.groupBy("user_id").agg(F.max_by("level", F.struct("ts", *star.LOAD_ORDER)).alias("level"), F.count(F.lit(1)).alias("plays"))
    return last.where("level = 'free'").select("user_id", "plays")


def upgrade_features(events: DataFrame, until: int, days: int) -> DataFrame:
    """FEATURES of every listener from the events of the ``days`` up to ``until``."""
    seen = events.where(F.col("ts") <= until)
    recent = F.col("ts") > until - days * DAY
    counts = [F.log1p(F.count_if(recent & (F.col("page") == p)).cast("double")).alias(f) for p, f in zip(ACTIVITY_PAGES, FEATURES)]
    return seen.groupBy("user_id").agg(
        *counts,
        F.log1p(F.countDistinct(F.when(recent, F.col("sessionId"))).cast("double")).alias("sessions"),
        F.countDistinct(F.when(recent, F.floor(F.col("ts") / DAY))).cast("double").alias("active_days"),
        F.log1p(F.count_if((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid")).cast("double")).alias("paid_plays"),
        F.least((F.lit(until) - F.min("ts")) / DAY, F.lit(float(days))).alias("days_known"),
        ((F.lit(until) - F.max("ts")) / DAY).alias("days_silent"),
    )


def upgrade_examples(events: DataFrame, at: int, days: int) -> DataFrame:
    """Free listeners at the instant ``at``, their features, and whether they play as paid within ``days`` after it.

    Everyone is watched for the same time before and after, whether they upgrade or not.
    """
    paid = events.where((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid") & (F.col("ts") > at) & (F.col("ts") <= at + days * DAY))
    upgraded = paid.select("user_id").distinct().withColumn("label", F.lit(1.0))
    rows = free_listeners(events, at).join(upgrade_features(events, at, days), "user_id").join(upgraded, "user_id", "left")
    return rows.fillna(0.0, ["label"])


def upgrade_scores(events: DataFrame, until: int) -> DataFrame:
    """Free listeners at ``until`` with plays, FEATURES and propensity, learned from events up to then.

    The model learns from four earlier instants, a sixth of the log apart, who
    upgraded in the third of the log after each of them.  Without any upgrades to
    learn from, all listeners score 0.
    """
    events = events.where(F.col("ts") <= until)
    first = events.agg(F.min("ts")).collect()[0][0] or until
    days = max(1, (until - first) // DAY // 3)
    examples = None
    for k in range(4):
        part = upgrade_examples(events, until - days * DAY - k * days * DAY // 4, days)
        examples = part if examples is None else examples.unionByName(part)
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    now = free_listeners(events, until).join(upgrade_features(events, until, days), "user_id")
    if not examples.where("label = 1").limit(1).count():
        return now.withColumn("propensity", F.lit(0.0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50),
    ]
    scored = Pipeline(stages=stages).fit(examples).transform(now)
    examples.unpersist()
    return scored.select("user_id", "plays", *FEATURES, vector_to_array("probability")[1].alias("propensity"))


def upgrade_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who are free at the end of the log, with their modelled probability of upgrading to paid."""
    events = listener_events(RawTables(spark, root).log_lines()).persist(StorageLevel.MEMORY_AND_DISK)
    return upgrade_scores(events, events.agg(F.max("ts")).collect()[0][0] or 0)


def ranking_auc(scored: DataFrame, score: str, label: str) -> F.Column | float | None:
    """Share of (positive, negative) pairs in which the positive scores higher, equal scores counting half.

    Taken from the ranks of the positives, so no pairs are formed.  None without pairs.
    """
    tied = scored.groupBy(F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positive"))
    ranked = running_count(tied.withColumn("all", F.lit(0)), ["all"], ["score"], "n", "upto")
    middle = F.col("upto") - (F.col("n") - 1) / 2
    sums = ranked.agg(F.sum(F.col("positive") * middle).alias("ranks"), F.sum("positive").alias("positive"), F.sum("n").alias("n")).collect()[0]
    positive, n = sums["positive"] or 0, sums["n"] or 0
    pairs = positive * (n - positive)
    return (sums["ranks"] - positive * (positive + 1) / 2) / pairs if pairs else None


BACKTEST = "cutoff timestamp_ntz, listeners long, upgraders long, auc double, activity_auc double"


def backtest_upgrades(events: DataFrame) -> DataFrame:
    """How well scores from the first half of the plays rank the free listeners by who plays as paid in the second.

    One row: cutoff, the listeners ranked, those who upgraded, and the AUC of the
    model and of the mere number of plays.
    """
    spark = events.sparkSession
    events = events.persist(StorageLevel.MEMORY_AND_DISK)
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("level").isNotNull())
    cutoff = smallest_reaching(plays, "ts", 50, BINS)
    if cutoff is None:
        return spark.createDataFrame([(None, 0, 0, None, None)], BACKTEST)
    paid = plays.where((F.col("level") == "paid") & (F.col("ts") > cutoff)).select("user_id").distinct().withColumn("upgraded", F.lit(True))
    scored = upgrade_scores(events, cutoff).select("user_id", "plays", "propensity").join(paid, "user_id", "left")
    scored = scored.fillna(False, ["upgraded"]).persist(StorageLevel.MEMORY_AND_DISK)
    counts = scored.agg(F.count(F.lit(1)).alias("listeners"), F.count_if("upgraded").alias("upgraders")).collect()[0]
    auc, activity = (ranking_auc(scored, by, "upgraded") for by in ("propensity", "plays"))
    row = spark.createDataFrame([(cutoff, counts["listeners"], counts["upgraders"], auc, activity)], BACKTEST.replace("timestamp_ntz", "long"))
    scored.unpersist()
    events.unpersist()
    return row.withColumn("cutoff", epoch_ms_to_timestamp("cutoff"))


def upgrade_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The upgrade scores tested on later plays, beside a ranking by number of plays."""
    return backtest_upgrades(listener_events(RawTables(spark, root).log_lines()))


# ---------------------------------------------------------------- recommendations

BESIDE = 50  # songs remembered as heard beside a song


def popular_songs(plays: DataFrame) -> DataFrame:
    """song_id, its share of all plays, and its place by plays (ties by song_id), from 1."""
    counts = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).withColumn("fewer", -F.col("n"))
    placed = assign_identity(counts, ["fewer", "song_id"], name="place")
    total = counts.agg(F.sum("n")).collect()[0][0] or 1
    return placed.select("song_id", (F.col("n") / total).alias("share"), "place")


def heard_songs(plays: DataFrame) -> DataFrame:
    return plays.select("user_id", "song_id").distinct()


def songs_beside(plays: DataFrame, most: int = BESIDE) -> DataFrame:
    """For each song the ``most`` songs that listeners most often play right before or after it, with their share."""
    points = plays.select("user_id", "at", "song_id").distinct()
    steps = with_previous(points, ["user_id"], ["at", "song_id"], ["song_id"]).where("prev_song_id != song_id")
    pair = lambda one, other: F.struct(F.col(one).alias("song_id"), F.col(other).alias("beside"))
    pairs = steps.select(F.inline(F.array(pair("song_id", "prev_song_id"), pair("prev_song_id", "song_id"))))
    counts = pairs.groupBy("song_id", "beside").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("song_id").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("n"), "beside"))
    return counts.withColumn("place", place).where(F.col("place") <= most).join(totals, "song_id").select("song_id", "beside", (F.col("n") / F.col("total")).alias("share"))


def affinities(plays: DataFrame, heard: DataFrame, popular: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """How likely each listener's own songs lead to a new one beside them: user_id, place, share, affinity.

    Songs go by their place in ``popular``.  For each own song, the list of all
    songs beside it travels to the listener in one row, with what their scores
    need, and is taken apart and summed there.  So the many pairs of a listener
    and a song are never shuffled.  With ``asked`` (user_id, place, share), only
    those pairs are returned, also where no song leads there.
    """
    songs = heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    # Each list also holds the song itself, without a step, to tell the songs heard already.
    itself = popular.select("song_id", F.col("song_id").alias("beside"), F.lit(None).cast("double").alias("step"))
    steps = songs_beside(plays).withColumnRenamed("share", "step").unionByName(itself)
    steps = steps.join(popular.withColumnRenamed("song_id", "beside"), "beside")
    lists = steps.groupBy("song_id").agg(F.collect_list(F.struct("place", "step", "share")).alias("led"))
    lists = lists.select("song_id", "led.place", "led.step", "led.share")
    rows = heard.join(songs, "user_id").join(lists, "song_id").select("user_id", "songs", "place", "step", "share", F.lit(False).alias("asked"))
    if asked is not None:
        single = [F.array(c).alias(n) for c, n in ((F.col("place"), "place"), (F.lit(0.0), "step"), (F.col("share"), "share"))]
        rows = rows.unionByName(asked.select("user_id", F.lit(1).cast("long").alias("songs"), *single, F.lit(True).alias("asked")))
    pairs = rows.repartition("user_id").select("user_id", "songs", "asked", F.inline(F.arrays_zip("place", "step", "share")))
    found = pairs.groupBy("user_id", "place").agg(
        F.max("share").alias("share"),
        (F.sum("step") / F.max("songs")).alias("affinity"),
        F.max(F.col("step").isNull()).alias("heard"),
        F.max("asked").alias("asked"),
    )
    return found.where("NOT heard" if asked is None else "asked").select("user_id", "place", "share", "affinity")


def affinity_weight(plays: DataFrame, rounds: int = 12) -> float:
    """The share of new songs that listeners come to through their own songs rather than by popularity.

    Estimated from the last fifth of the plays, by expectation maximisation on a
    mixture of both learned from the plays before.
    """
    cutoff = smallest_reaching(plays, "at", 80, BINS)
    if cutoff is None:
        return 0.0
    before, after = plays.where(F.col("at") <= cutoff), plays.where(F.col("at") > cutoff)
    heard = heard_songs(before).persist(StorageLevel.MEMORY_AND_DISK)
    new = heard_songs(after).join(heard, ["user_id", "song_id"], "left_anti")
    new = new.join(heard.select("user_id").distinct(), "user_id", "left_semi")
    popular = popular_songs(before).persist(StorageLevel.MEMORY_AND_DISK)
    new = new.join(popular, "song_id").select("user_id", "place", "share")
    likely = affinities(before, heard, popular, new).select("share", "affinity").persist(StorageLevel.MEMORY_AND_DISK)
    weight = 0.5
    for _ in range(rounds):
        own = weight * F.col("affinity")
        weight = likely.agg(F.avg(own / (own + (1 - weight) * F.col("share")))).collect()[0][0] or 0.0
    for df in (likely, popular, heard):
        df.unpersist()
    return weight


def unheard(heard: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """The ``k`` most played songs that each listener has not heard: user_id, song_id, share, place."""
    heard = heard.join(popular, "song_id").select("user_id", "place")
    # Of k more songs than the listener has heard, at least k are new.
    reach = heard.groupBy("user_id").agg((F.count(F.lit(1)) + k).alias("reach"))
    offered = reach.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place"))
    new = offered.join(heard, ["user_id", "place"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).join(popular, "place").select("user_id", "song_id", "share", "place")


def recommend_songs(plays: DataFrame, k: int = 10, popular: DataFrame | None = None, heard: DataFrame | None = None) -> DataFrame:
    """The ``k`` songs each listener will most likely come to next, of those not heard yet: user_id, rank, song_id, score.

    ``plays`` has user_id, song_id and at (milliseconds since 1970), without
    nulls.  A song's score is a mixture of its share of all plays and of how often
    it is heard beside the listener's own songs.  Only such songs and the most
    popular ones are scored, not every song for every listener.
    """
    popular = popular_songs(plays).persist(StorageLevel.MEMORY_AND_DISK) if popular is None else popular
    heard = heard_songs(plays).persist(StorageLevel.MEMORY_AND_DISK) if heard is None else heard
    weight = affinity_weight(plays)
    score = weight * F.col("affinity") + (1 - weight) * F.col("share")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "place"))
    best = lambda offered: offered.withColumn("score", score).withColumn("rank", rank).where(F.col("rank") <= k)
    columns = ["user_id", "place", "share"]
    # A popular song that is not among the k best of those beside the own songs is not among the k best of all by its affinity.
    close = best(affinities(plays, heard, popular)).select(*columns, "affinity")
    offered = close.unionByName(unheard(heard, popular, k).select(*columns, F.lit(0.0).alias("affinity")))
    offered = offered.groupBy(*columns).agg(F.max("affinity").alias("affinity"))
    return best(offered).join(popular.select("place", "song_id"), "place").select("user_id", "rank", "song_id", "score")


def song_plays(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a listener, a matched song and an instant."""
    raw = RawTables(spark, root)
    fact = star.StarSchema(raw.song_lines(), raw.log_lines()).songplays_without_id.dropna(subset=["start_time", "user_id", "song_id"])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return fact.select("user_id", "song_id", F.timestamp_diff("MILLISECOND", epoch, F.col("start_time")).alias("at"))


def song_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten catalogue songs for each listener, of those they have not played."""
    return recommend_songs(song_plays(spark, root).persist(StorageLevel.MEMORY_AND_DISK), k)


HIT_RATE = "cutoff long, listeners long, hits long, hit_rate double, popular_hits long, popular_hit_rate double"


def hit_rate(plays: DataFrame, k: int = 10) -> DataFrame:
    """How many listeners later play a song recommended from the first four fifths of the plays.

    Tested are listeners with plays in both parts and a later song that is new to
    them.  One row: cutoff, listeners, hits, hit_rate, and the hits and hit rate of
    the most played songs that each listener had not heard.
    """
    spark = plays.sparkSession
    plays = plays.persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = smallest_reaching(plays, "at", 80, BINS)
    before, after = plays.where(F.col("at") <= (cutoff or 0)), plays.where(F.col("at") > (cutoff or 0))
    heard = heard_songs(before).persist(StorageLevel.MEMORY_AND_DISK)
    new = heard_songs(after).join(heard, ["user_id", "song_id"], "left_anti")
    new = new.join(heard.select("user_id").distinct(), "user_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    listeners = new.select("user_id").distinct().count()
    popular = popular_songs(before).persist(StorageLevel.MEMORY_AND_DISK)
    found = [
        offered.join(new, ["user_id", "song_id"], "left_semi").select("user_id").distinct().count() if listeners else 0
        for offered in (recommend_songs(before, k, popular, heard), unheard(heard, popular, k))
    ]
    rates = [n / listeners if listeners else None for n in found]
    for df in (plays, heard, new, popular):
        df.unpersist()
    row = spark.createDataFrame([(cutoff, listeners, found[0], rates[0], found[1], rates[1])], HIT_RATE)
    return row.withColumn("cutoff", epoch_ms_to_timestamp("cutoff"))


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """The song recommendations tested on later plays, beside the most played songs."""
    return hit_rate(song_plays(spark, root))
