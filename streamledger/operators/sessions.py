"""Per-session views over valid records: batch reduction, activity, hot keys and email variants.

Every aggregation here groups by session first with Spark's partial (map-side)
aggregation, so a hot session that holds a large share of all records is combined
inside each map task before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.event_time import HOUR_MICROS, instant, truncate_broker_time, utc_date

ARRIVAL = ("partition", "offset", "timestamp")


def arrival_order(*prefix: str):
    """Arrival order of a record as data: ``struct(prefix..., partition, offset, timestamp)``."""
    return F.struct(*[F.col(c) for c in (*prefix, *ARRIVAL)])


def reduce_batch(valid_rows: DataFrame, order_prefix: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(topic, session_id)``: first email, first time, maximum time, record count.

    "First" is by arrival order ``(order_prefix..., partition, offset, timestamp)``;
    the email is null on topics whose records carry none.
    """
    order = arrival_order(*order_prefix)
    email = F.col("email") if "email" in valid_rows.columns else F.lit(None).cast("string")
    return valid_rows.groupBy("topic", "session_id").agg(
        F.min_by(email, order).alias("first_email"),
        F.min_by("time", order).alias("first_time"),
        F.max("time").alias("max_time"),
        F.count(F.lit(1)).alias("records"),
    )


def session_state(valid_rows: DataFrame, order_prefix: tuple[str, ...] = ()) -> DataFrame:
    """State per ``(topic, session_id)`` as sequential batch merges would leave it.

    ``time`` is the maximum stored time, ``email`` (logins) the first record's email,
    ``updated`` (logouts) whether the time ever advanced past the first record's time.
    """
    reduced = reduce_batch(valid_rows, order_prefix)
    return reduced.select(
        "topic",
        "session_id",
        F.when(F.col("topic") == "LogIn", F.col("first_email")).alias("email"),
        F.col("max_time").alias("time"),
        F.when(F.col("topic") == "LogOut", F.col("max_time") > F.col("first_time")).alias("updated"),
        "records",
    )


def activity_daily(valid_rows: DataFrame) -> DataFrame:
    """Per UTC day of stored time: sessions that logged in, out, or both, and record counts."""
    per_session = valid_rows.groupBy(utc_date("time").alias("day"), "session_id").agg(
        F.count_if(F.col("topic") == "LogIn").alias("n_in"),
        F.count_if(F.col("topic") == "LogOut").alias("n_out"),
    )
    return per_session.groupBy("day").agg(
        F.count_if(F.col("n_in") > 0).alias("login_sessions"),
        F.count_if(F.col("n_out") > 0).alias("logout_sessions"),
        F.count_if((F.col("n_in") > 0) & (F.col("n_out") > 0)).alias("both"),
        F.sum("n_in").alias("login_records"),
        F.sum("n_out").alias("logout_records"),
    )


def email_domains(login_rows: DataFrame) -> DataFrame:
    """Sessions, distinct normalised emails and records per email domain."""
    email = F.col("email")
    domain = F.when(email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1)))).otherwise(F.lit(""))
    rows = login_rows.select(domain.alias("domain"), "session_id", F.lower(F.trim(email)).alias("norm_email"))
    per_pair = rows.groupBy("domain", "session_id", "norm_email").agg(F.count(F.lit(1)).alias("n"))
    sessions = per_pair.groupBy("domain", "session_id").agg(F.sum("n").alias("n"))
    by_sessions = sessions.groupBy("domain").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("records")
    )
    by_emails = per_pair.select("domain", "norm_email").distinct().groupBy("domain").agg(
        F.count(F.lit(1)).alias("emails")
    )
    return by_sessions.join(by_emails, "domain").select("domain", "sessions", "emails", "records")


def email_variants(login_rows: DataFrame) -> DataFrame:
    """Sessions whose valid logins carry two or more exact emails, with the kept and latest email."""
    per_email = login_rows.groupBy("session_id", "email").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(arrival_order()).alias("first_arrival"),
        F.max(F.struct("time", *ARRIVAL)).alias("latest"),
    )
    per_session = per_email.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("emails"),
        F.min_by("email", "first_arrival").alias("kept_email"),
        F.max_by("email", "latest").alias("latest_email"),
        F.sum("n").alias("records"),
    )
    return per_session.where(F.col("emails") >= 2)


def session_counts(valid_rows: DataFrame) -> DataFrame:
    """Records and distinct exact emails per ``(topic, session_id)``, with the topic's valid total."""
    email = F.col("email") if "email" in valid_rows.columns else F.lit(None).cast("string")
    per_email = valid_rows.groupBy("topic", "session_id", email.alias("email")).agg(F.count(F.lit(1)).alias("n"))
    per_session = per_email.groupBy("topic", "session_id").agg(
        F.sum("n").alias("records"), F.count("email").alias("distinct_emails")
    )
    totals = per_session.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return per_session.join(totals, "topic")


def top_sessions(valid_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sessions with most valid records per topic (ties by session id), with share.

    The rank filter lets Spark keep only the top ``k`` per topic inside each task
    before the shuffle (a window group limit), so a topic's sessions are never
    gathered whole.
    """
    counts = session_counts(valid_rows)
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("session_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "session_id",
        "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
        F.when(F.col("topic") == "LogIn", F.col("distinct_emails")).otherwise(F.lit(0)).cast("long").alias(
            "distinct_emails"
        ),
    )


def heavy_hitters(valid_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sessions holding at least ``min_share`` of their topic's valid records, with their share.

    Counts are exact (a partial aggregation per session, then a join with the topic
    totals), which is within any error bound an approximate sketch would promise.
    """
    per_session = valid_rows.groupBy("topic", "session_id").agg(F.count(F.lit(1)).alias("records"))
    totals = per_session.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    share = F.col("records") / F.col("topic_records")
    return per_session.join(totals, "topic").where(share >= min_share).select(
        "topic", "session_id", share.alias("est_share")
    )


def approx_sessions_hourly(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct sessions per topic and UTC arrival hour, plus exact records."""
    return valid_rows.groupBy("topic", truncate_broker_time("timestamp", HOUR_MICROS).alias("hour")).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions"),
        F.count(F.lit(1)).alias("records"),
    )


def state_as_of(valid_rows: DataFrame, as_of=None) -> DataFrame:
    """Session state from the records that had arrived by ``as_of`` (all records when None)."""
    rows = valid_rows if as_of is None else valid_rows.where(F.col("timestamp") <= instant(as_of))
    state = session_state(rows)
    return state.select("topic", "session_id", "email", "time", "records")
