"""The implicit-feedback interaction matrix and reports over viewing events.

Views are rows of the routed view table (``user_id, movie_id, watch_time``
text plus ``event_time``). The matrix has one row per clean (user, movie)
pair with ``watch_count``, its number of views, copies included. Every
aggregation here is a shuffle on its grouping key with a map-side partial
aggregate first, so a hot movie or a heavy user costs one pre-aggregated
row per map task, not all its rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recflow.functions.ids import clean_id


def watch_counts(views: DataFrame, *, user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Views per raw (user text, movie text) pair; null texts form their own group."""
    return (views.groupBy(F.col(user_col).alias("user_id"), F.col(item_col).alias("movie_id"))
            .agg(F.count(F.lit(1)).alias("watch_count")))


def clean_interactions(views: DataFrame, *, user_col: str = "user_id",
                       item_col: str = "movie_id") -> DataFrame:
    """user_id int, movie_id int, watch_count float: views per clean id pair.

    Ids are cleaned before grouping so '7' and '007' fall together; views
    with a user or movie that is no clean id are dropped.
    """
    return (views
            .select(clean_id(user_col).alias("user_id"), clean_id(item_col).alias("movie_id"))
            .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).cast("float").alias("watch_count")))


def interaction_summary(views: DataFrame, *, small_data_pairs: int = 10) -> DataFrame:
    """One row: pairs, users, movies, clean_pairs, small_data.

    One grouping of views by raw pair carries each pair's clean ids; a single
    aggregate over those pairs then counts raw pairs, distinct user and movie
    texts (null counted as one value) and distinct clean pairs.
    """
    pairs = (views.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
             .select("user_id", "movie_id",
                     F.struct(clean_id("user_id").alias("u"), clean_id("movie_id").alias("m")).alias("clean")))
    clean_pair = F.when(F.col("clean.u").isNotNull() & F.col("clean.m").isNotNull(), F.col("clean"))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(F.struct("user_id")).alias("users"),
        F.count_distinct(F.struct("movie_id")).alias("movies"),
        F.count_distinct(clean_pair).alias("clean_pairs"),
    ).withColumn("small_data", F.col("pairs") < F.lit(small_data_pairs))


def user_activity(matrix: DataFrame) -> DataFrame:
    """user_id, total_watches: the sum of a user's watch counts, as double."""
    return matrix.groupBy("user_id").agg(F.sum(F.col("watch_count").cast("double")).alias("total_watches"))


def ranked_top(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of a global order with ranks 1..n.

    The limit runs as a per-partition top-n and one small merge; the rank
    window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_key(df: DataFrame, key, order: list, n: int | Column, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key's order with ranks 1..n.

    A constant ``n`` lets Spark cut each key's rows to ``n`` inside every map
    task before the shuffle, so even a key holding a third of the rows sends
    at most ``n`` rows per task.
    """
    keys = [key] if isinstance(key, (str, Column)) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = F.lit(n) if isinstance(n, int) else n
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= limit))


def active_users(matrix: DataFrame, n: int = 5) -> DataFrame:
    """rank, user_id, total_watches: the ``n`` users with most views, ties by smaller id."""
    ranked = ranked_top(user_activity(matrix), [F.desc("total_watches"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "total_watches")


def list_users(matrix: DataFrame) -> DataFrame:
    return matrix.select("user_id").distinct().orderBy("user_id")


def user_history(views: DataFrame, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Each clean user's ``n`` earliest views: user_id, rank, movie_id, watch_time, event_time.

    Ordered by event time (nulls last), then watch_time text, movie_id text
    and broker time. ``users`` (a ``user_id`` column) limits the job to those
    users with a semi-join.
    """
    v = views.select(clean_id("user_id").alias("user_id"), "movie_id", "watch_time",
                     "event_time", "kafka_timestamp").where(F.col("user_id").isNotNull())
    if users is not None:
        v = v.join(users.select(F.col("user_id").cast("int").alias("user_id")), "user_id", "left_semi")
    order = [F.col("event_time").asc_nulls_last(), F.col("watch_time").asc_nulls_last(),
             F.col("movie_id").asc_nulls_last(), F.col("kafka_timestamp").asc_nulls_last()]
    return top_per_key(v, "user_id", order, n).select("user_id", "rank", "movie_id", "watch_time", "event_time")


def user_preferences(matrix: DataFrame, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Each user's ``n`` most-watched movies, ties by smaller movie id.

    ``users`` (a ``user_id`` column) limits the job to those users with a
    semi-join.
    """
    if users is not None:
        matrix = matrix.join(users.select(F.col("user_id").cast("int").alias("user_id")), "user_id", "left_semi")
    ranked = top_per_key(matrix, "user_id", [F.desc("watch_count"), F.asc("movie_id")], n)
    return ranked.select("user_id", "rank", "movie_id", "watch_count")


def movie_views(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("movie_id").agg(F.sum("watch_count").cast("long").alias("views"))


def trending_items(views: DataFrame, *, period: str = "1 day", n: int = 10,
                   since=None, until=None) -> DataFrame:
    """Most viewed movies per tumbling period of event time.

    Periods align to the epoch in UTC (for '1 day', midnight UTC). Views
    without a clean movie id or an event time are left out. Views are first
    counted per (period, movie) with a partial aggregate, so each period's
    ranking sees one row per movie. ``since`` and ``until`` (timestamps,
    until exclusive) bound the event time; on a table partitioned by
    ``event_date`` the bound also prunes whole days from the scan.
    """
    if since is not None or until is not None:
        views = _between(views, since, until)
    counted = (views
               .select(F.window("event_time", period).start.alias("period_start"),
                       clean_id("movie_id").alias("movie_id"))
               .where(F.col("movie_id").isNotNull() & F.col("period_start").isNotNull())
               .groupBy("period_start", "movie_id")
               .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_per_key(counted, "period_start", [F.desc("views"), F.asc("movie_id")], n)
    return ranked.select("period_start", "rank", "movie_id", "views")


def _utc_day(instant: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def _between(views: DataFrame, since, until) -> DataFrame:
    """Views with since <= event_time < until; on a date-partitioned table, only those days are read."""
    cond = F.lit(True)
    if since is not None:
        since = F.lit(since).cast("timestamp")
        cond = cond & (F.col("event_time") >= since)
        if "event_date" in views.columns:
            cond = cond & (F.col("event_date") >= _utc_day(since))
    if until is not None:
        until = F.lit(until).cast("timestamp")
        cond = cond & (F.col("event_time") < until)
        if "event_date" in views.columns:
            cond = cond & (F.col("event_date") <= _utc_day(until - F.expr("interval 1 microsecond")))
    return views.where(cond)


def engagement_by_movie(watches: DataFrame, likes: DataFrame, reviews: DataFrame) -> DataFrame:
    """movie_id, views, likes, reviews per clean movie id, 0 when absent.

    The three tables are tagged and unioned, then counted in one aggregation.
    """
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(clean_id("movie_id").alias("movie_id"), F.lit(kind).alias("kind"))

    events = tagged(watches, "view").unionByName(tagged(likes, "like")).unionByName(tagged(reviews, "review"))
    return (events.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count_if(F.col("kind") == "view").alias("views"),
                 F.count_if(F.col("kind") == "like").alias("likes"),
                 F.count_if(F.col("kind") == "review").alias("reviews")))


def engagement_from_messages(messages: DataFrame) -> DataFrame:
    """The same counts as ``engagement_by_movie``, straight from raw messages.

    Routing is a per-message map, so the three tables' movie ids can be read
    in one scan of the routed topics with one parse of each value, instead
    of three scans.
    """
    from recflow.functions.payloads import one_object
    from recflow.operators.routing import LIKES, REVIEWS, WATCHES
    from recflow.sources.messages import value_text

    topics = [WATCHES.topic, LIKES.topic, REVIEWS.topic]
    ids = (messages.where(F.col("topic").isin(topics))
           .select("topic", F.explode(F.array(one_object(value_text("value"), ["movie_id"]))).alias("found")))
    return (ids.where(F.size("found") == 1).select(clean_id(F.col("found")[0]["movie_id"]).alias("movie_id"), "topic")
            .where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count_if(F.col("topic") == WATCHES.topic).alias("views"),
                 F.count_if(F.col("topic") == LIKES.topic).alias("likes"),
                 F.count_if(F.col("topic") == REVIEWS.topic).alias("reviews")))
