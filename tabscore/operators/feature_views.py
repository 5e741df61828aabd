"""Feature views over the activity stream: user statistics, trailing activity, point-in-time joins.

Point-in-time joins sort entity and feature rows together within short slots of time per entity, each
of which starts from the last feature of the slots before, so an entity row finds its match in one ordered pass
without forming pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabscore.functions.columns import customer_number, normalized_token, timestamp_literal
from tabscore.operators.dedup import first_per_key

USER_STATS_FEATURES = ["total_purchases", "avg_purchase_value", "days_since_last_purchase"]
ONE_DAY = dt.timedelta(days=1)
SLOT_MINUTES = 10


def clean_events(events: DataFrame) -> DataFrame:
    """Activity events once per event id, with a trimmed lower-case type, for known users only."""
    return (first_per_key(events.where(F.col("user_id").isNotNull()), "event_id")
            .withColumn("event_type", normalized_token("event_type")))


def user_stats_features(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user with a purchase at or before ``as_of``: purchase count, mean amount, days since the last one."""
    purchases = (events.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") <= timestamp_literal(as_of))
                              & (normalized_token("event_type") == "purchase"))
                 .select("event_id", "user_id", "amount", "event_timestamp"))
    purchases = first_per_key(purchases, "event_id")
    return (purchases.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_purchases"),
                 F.avg("amount").cast("float").alias("avg_purchase_value"),
                 F.max("event_timestamp").alias("last_ts"))
            .select("user_id",
                    timestamp_literal(as_of).alias("event_timestamp"),
                    "total_purchases", "avg_purchase_value",
                    F.datediff(F.lit(as_of.date()), F.to_date("last_ts")).cast("long")
                    .alias("days_since_last_purchase")))


def feature_row_order(prefix: str = "") -> Column:
    """Preference among feature rows: latest time, latest write (null oldest), then larger values.

    Struct comparison puts null first and NaN last, so null counts as smallest and NaN as largest.
    """
    return F.struct(*[F.col(prefix + c) for c in
                      ["event_timestamp", "created_timestamp", *USER_STATS_FEATURES]])


def _slot(time: str) -> Column:
    """The number of a time's slot of ``SLOT_MINUTES``, counted from 1970."""
    minutes = F.datediff(time, F.lit(dt.date(1970, 1, 1))).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return F.floor(minutes / SLOT_MINUTES)


def point_in_time_join(entities: DataFrame, features: DataFrame, entity_key: str, entity_time: str,
                       ttl: dt.timedelta = ONE_DAY, feature_cols: list[str] = USER_STATS_FEATURES) -> DataFrame:
    """Left as-of join: for each entity row, the preferred feature row of the same key with
    ``entity_time - ttl <= event_timestamp <= entity_time``; null features when there is none.

    Times are without time zone.  Rows are sorted within (key, slot of ``SLOT_MINUTES``), features before entity
    rows at equal times and in preference order among themselves, so the last feature seen before an entity
    row is its match.  What a slot needs from those before is one row: their last feature, found among
    one row per key and slot.  A task therefore sorts ten minutes of a key, however active the key.
    """
    ttl_seconds = int(ttl.total_seconds())
    entity_cols = entities.columns
    order_cols = ["event_timestamp", "created_timestamp", *feature_cols]
    f = features.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("__key"), _slot("event_timestamp").alias("__slot"), F.lit(0).alias("__is_entity"),
        F.struct(*order_cols).alias("__feature"))
    e = entities.select(F.col(entity_key).alias("__key"), _slot(entity_time).alias("__slot"), F.lit(1).alias("__is_entity"),
                        F.col(entity_time).alias("__time"), F.struct(*entity_cols).alias("__entity"))
    slots = (f.groupBy("__key", "__slot").agg(F.max("__feature").alias("__feature"))
             .unionByName(e.select("__key", "__slot").distinct(), allowMissingColumns=True)
             .groupBy("__key", "__slot").agg(F.max("__feature").alias("__feature"), F.count_if(F.col("__feature").isNull()).alias("__asked")))
    before = Window.partitionBy("__key").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slots.withColumn("__feature", F.last("__feature", ignorenulls=True).over(before))
               .where((F.col("__asked") > 0) & F.col("__feature").isNotNull())
               .select("__key", "__slot", F.lit(0).alias("__is_entity"), "__feature"))
    rows = (f.unionByName(carried).withColumn("__time", F.col("__feature.event_timestamp")).unionByName(e, allowMissingColumns=True))
    seen = (Window.partitionBy("__key", "__slot").orderBy("__time", "__is_entity", F.col("__feature").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = rows.withColumn("__match", F.last("__feature", ignorenulls=True).over(seen)).where(F.col("__is_entity") == 1)
    in_ttl = F.col("__match.event_timestamp") >= F.col("__time") - F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    return matched.select(*[F.col("__entity")[c].alias(c) for c in entity_cols],
                          *[F.when(in_ttl, F.col("__match")[c]).alias(c) for c in feature_cols])


def latest_feature_rows(features: DataFrame, as_of: dt.datetime, ttl: dt.timedelta = ONE_DAY) -> DataFrame:
    """Per user, the preferred feature row with ``as_of - ttl <= event_timestamp <= as_of``."""
    window = features.where((F.col("event_timestamp") <= timestamp_literal(as_of)) &
                            (F.col("event_timestamp") >= timestamp_literal(as_of - ttl)))
    return merge_newest(window)


def merge_newest(rows: DataFrame) -> DataFrame:
    """One row per user: the preferred of all its rows (used to upsert into the online table)."""
    cols = ["user_id", "event_timestamp", "created_timestamp", *USER_STATS_FEATURES]
    return (rows.groupBy("user_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), feature_row_order()).alias("b"))
            .select("user_id", *[F.col(f"b.{c}").alias(c) for c in cols[1:]]))


def lookup_online(entities: DataFrame, online: DataFrame, features: list[str]) -> DataFrame:
    """Chosen online features for the distinct entity keys; null where the entity has no online row."""
    keys = entities.select("user_id").distinct()
    return keys.join(online.select("user_id", *features), "user_id", "left")


def daily_activity(events: DataFrame) -> DataFrame:
    """Per (user, day) with any event: purchase count, amount sum and count, and whether a login happened.

    Event types are reduced to purchase and login flags before redeliveries are dropped, so the
    de-duplication aggregates fixed-width values only.
    """
    kind = normalized_token("event_type")
    slim = events.where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", F.to_date("event_timestamp").alias("activity_date"),
        (kind == "purchase").alias("is_purchase"), (kind == "login").alias("is_login"), "amount")
    once = first_per_key(slim, "event_id")
    amount = F.when(F.col("is_purchase"), F.col("amount"))
    return (once.groupBy("user_id", "activity_date")
            .agg(F.count_if("is_purchase").alias("purchases"),
                 F.sum(amount).alias("amount_sum"),
                 F.count(amount).alias("amount_n"),
                 F.max("is_login").alias("logged_in")))


def activity_features_from_daily(daily: DataFrame) -> DataFrame:
    """Trailing seven-day purchase count and mean amount, and days since the last login, per user-day.

    The window runs over per-day rows, at most one per user and day, so even the busiest
    account contributes one row per day.
    """
    day_num = F.datediff("activity_date", F.lit(dt.date(1970, 1, 1)))
    by_user = Window.partitionBy("user_id").orderBy(day_num)
    week = by_user.rangeBetween(-6, 0)
    history = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    login_day = F.max(F.when(F.col("logged_in"), F.col("activity_date"))).over(history)
    n = F.sum("amount_n").over(week)
    return daily.select(
        "user_id", "activity_date",
        F.sum("purchases").over(week).cast("long").alias("transaction_count_7d"),
        F.when(n > 0, F.sum("amount_sum").over(week) / n).alias("avg_transaction_amount"),
        F.datediff("activity_date", login_day).cast("long").alias("last_login_days_ago"),
    )


def activity_features(events: DataFrame) -> DataFrame:
    """Daily activity features of every user-day with an event."""
    return activity_features_from_daily(daily_activity(events))


def customer_activity_enrichment(customers_day: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """Point-in-time activity features for one day's customers at their capture time t.

    Purchases count in (t - 7 days, t]; the last login is the latest at or before t.  No event
    after t is used.  Purchases are read only for the span of capture times of the day (plus a
    week); logins before t's date are first reduced to one row per user and day.
    """
    end_of_day = dt.datetime.combine(day, dt.time(23, 59, 59, 999999))
    c = customers_day.select(
        "customer_id", customer_number("customer_id").alias("user_id"),
        F.coalesce(F.col("timestamp"), timestamp_literal(end_of_day)).alias("as_of"),
        "churn_probability")
    span = c.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
    if span["lo"] is None:
        span = {"lo": end_of_day, "hi": end_of_day}
    clean = clean_events(events.where(F.col("event_timestamp") <= timestamp_literal(span["hi"])))
    purchases = (clean.where((F.col("event_type") == "purchase")
                             & (F.col("event_timestamp") > timestamp_literal(span["lo"] - dt.timedelta(days=7))))
                 .select(F.col("user_id").alias("p_user"), F.col("event_timestamp").alias("p_ts"),
                         F.col("amount").alias("p_amount")))
    in_week = ((c["user_id"] == purchases["p_user"]) & (purchases["p_ts"] <= c["as_of"])
               & (purchases["p_ts"] > c["as_of"] - F.expr("INTERVAL 7 DAYS")))
    # Inner joins let adaptive execution split a very active user's events across tasks; customers
    # without matches come back through the left joins below.
    bought = (c.join(purchases, in_week, "inner")
              .groupBy("customer_id")
              .agg(F.count("p_ts").alias("transaction_count_7d"), F.avg("p_amount").alias("avg_transaction_amount")))
    logins = clean.where(F.col("event_type") == "login").select(
        F.col("user_id").alias("l_user"), F.col("event_timestamp").alias("l_ts"),
        F.to_date("event_timestamp").alias("l_day"))
    daily_last = logins.groupBy("l_user", "l_day").agg(F.max("l_ts").alias("l_ts"))
    earlier = ((c["user_id"] == daily_last["l_user"]) & (daily_last["l_day"] < F.to_date(c["as_of"])))
    prior = c.join(daily_last, earlier, "inner").groupBy("customer_id").agg(F.max("l_ts").alias("prior_login"))
    same_day = ((c["user_id"] == logins["l_user"]) & (logins["l_day"] == F.to_date(c["as_of"]))
                & (logins["l_ts"] <= c["as_of"]))
    today = c.join(logins, same_day, "inner").groupBy("customer_id").agg(F.max("l_ts").alias("today_login"))
    last_login = F.greatest("prior_login", "today_login")
    return (c.join(bought, "customer_id", "left").join(prior, "customer_id", "left").join(today, "customer_id", "left")
            .select("customer_id", "user_id", "as_of",
                    F.coalesce("transaction_count_7d", F.lit(0)).cast("long").alias("transaction_count_7d"),
                    "avg_transaction_amount",
                    F.datediff(F.to_date("as_of"), F.to_date(last_login)).cast("long").alias("last_login_days_ago"),
                    "churn_probability"))
