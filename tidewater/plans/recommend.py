"""Song recommendations learned from everyone's listening."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ids import with_surrogate_key, with_surrogate_key_counted
from tidewater.session import fresh_dir


def recommend_songs(
    plays: DataFrame, until: str = "2021-03-25 00:00:00", k: int = 10, pool: int = 50, rank: int = 16, seed: int = 7
) -> DataFrame:
    """``k`` songs for each listener that they have not played, best first.

    Only songplays before ``until`` are learned from; listeners without any get no rows. A
    listener chooses among the ``pool`` most widely heard songs that are new to them (fewer if
    there are no more). These are ordered by their number of listeners, weighted by how well
    each song suits the listener's taste by a factor model (alternating least squares).

    Songs are numbered by popularity, so someone who has played n songs finds at least
    ``pool`` new ones among the first n + ``pool``; nobody is matched with the whole catalog.
    How often each listener heard each song is stored once, since every later step needs it.
    """
    spark = plays.sparkSession
    earlier = plays.where(F.col("start_time") < F.lit(until).cast("timestamp_ntz"))
    path = fresh_dir(spark, "heard_songs")
    earlier.groupBy("user_id", "song_id").agg(F.count("*").cast("float").alias("times")).write.parquet(path)
    heard = spark.read.parquet(path)
    popular = heard.groupBy("song_id").agg((-F.count("*")).alias("minus_listeners"))
    songs, total = with_surrogate_key_counted(popular, "song_no", order=["minus_listeners", "song_id"])
    users = with_surrogate_key(heard.groupBy("user_id").agg(F.count("*").alias("known")), "user_no")
    rated = heard.join(songs, "song_id").join(users, "user_id").select(
        F.col("user_no").cast("int"), F.col("song_no").cast("int"), "times"
    )
    if not total:
        return songs.select(F.lit(0).cast("long").alias("user_id"), F.lit(0).alias("rank"), "song_id")
    taste = ALS(
        userCol="user_no", itemCol="song_no", ratingCol="times", implicitPrefs=True, rank=rank, seed=seed
    ).fit(rated)
    last = (F.least(F.col("known") + pool, F.lit(total)) - 1).cast("int")
    new = users.select(
        "user_id", F.col("user_no").cast("int"), F.explode(F.sequence(F.lit(0), last)).alias("song_no")
    ).join(rated, ["user_no", "song_no"], "left_anti")
    fit = F.greatest(F.col("prediction"), F.lit(0.0))
    scored = taste.transform(new).join(songs, "song_no").withColumn("score", -F.col("minus_listeners") * (1 + fit))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "song_id")
