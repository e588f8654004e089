"""Registration periods of .eth names, priced in ETH and USD.

Registrations, renewals and migrations become one timeline; each event gets
the ETH/USD price known at its time through a backward as-of join, then a
duration, a yearly USD price tier and a premium.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nametrail.operators.asof import asof_join
from nametrail.operators.names import with_label_text
from nametrail.session import checkpoint_root

# largest epoch second that Spark's timestamp range can hold (9999-12-31 23:59:59)
MAX_EPOCH_SECOND = 253_402_300_799
GRACE_DAYS = 90

# yearly USD price by label length in characters; other lengths pay the base tier
PRICE_TIERS = {3: 640.0, 4: 160.0}
BASE_TIER_USD = 5.0


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _seconds_to_timestamp(seconds: Column) -> Column:
    return F.when((seconds >= 0) & (seconds <= MAX_EPOCH_SECOND), F.timestamp_seconds(seconds))


def registration_events_timeline(
    registered: DataFrame, renewed: DataFrame, migrated: DataFrame, label_dict: DataFrame
) -> DataFrame:
    """Registrations, renewals and migrations of .eth names as one timeline.

    Each row takes the latest non-null label of its label hash (by event
    time, then log index): a migration's label is its dictionary text, the
    others use the decoded name.  The decoded events are written to the
    checkpoint folder, as they are read twice: to find the latest label of each
    label hash (combined map-side, so a much-renewed name stays cheap) and to
    take it.  The dictionary is joined once per label hash.
    """
    common = ["label_hash", "block_timestamp", "transaction_hash", "log_index", "expires"]
    reg = registered.select(
        *common,
        F.col("name").alias("own_label"),
        F.lit("registered").alias("event"),
        "cost",
        "base_cost",
        "premium",
    )
    ren = renewed.select(
        *common,
        F.col("name").alias("own_label"),
        F.lit("renewed").alias("event"),
        "cost",
        F.col("cost").alias("base_cost"),
        F.lit(0.0).alias("premium"),
    )
    mig = migrated.select(
        *common,
        F.lit(None).cast("string").alias("own_label"),
        F.lit("migrated").alias("event"),
        F.lit(0.0).alias("cost"),
        F.lit(None).cast("double").alias("base_cost"),
        F.lit(None).cast("double").alias("premium"),
    )
    events = reg.unionByName(ren).unionByName(mig)
    checkpoint_root(events.sparkSession)
    events = events.checkpoint(eager=True)
    when = F.struct("block_timestamp", "log_index")
    named = F.when(F.col("own_label").isNotNull(), when)
    of_hash = events.groupBy("label_hash").agg(
        F.max_by("own_label", named).alias("own_label"),
        F.max(named).alias("named_at"),
        F.max(F.when(F.col("event") == "migrated", when)).alias("migrated_at"),
    )
    later = F.col("named_at").isNull() | (F.col("migrated_at") > F.col("named_at"))
    from_dictionary = F.when(F.col("migrated_at").isNotNull() & later, F.col("label"))
    latest_label = with_label_text(of_hash, label_dict).select(
        F.col("label_hash").alias("of_labelhash"), F.coalesce(from_dictionary, "own_label").alias("label")
    )
    events = events.withColumnRenamed("label_hash", "labelhash")
    return events.join(latest_label, F.col("labelhash").eqNullSafe(F.col("of_labelhash")), "left").select(
        "labelhash",
        "label",
        "event",
        F.col("block_timestamp").alias("event_timestamp"),
        F.col("block_timestamp").alias("start_time"),
        _seconds_to_timestamp(F.col("expires")).alias("end_time"),
        "cost",
        "base_cost",
        "premium",
        "transaction_hash",
        "log_index",
    )


def with_price(timeline: DataFrame, ticks: DataFrame) -> DataFrame:
    """Timeline rows with ``eth_usd_rate`` and ``tick_timestamp``: the last
    ETH/USD tick at or before each event (nulls before the first tick)."""
    priced = asof_join(
        timeline,
        ticks.where(F.col("eth_usd").isNotNull()).select(
            "block_number", "log_index", F.col("block_timestamp").alias("tick_timestamp"),
            F.col("eth_usd").alias("eth_usd_rate"),
        ),
        event_time="event_timestamp",
        event_keys=["transaction_hash", "log_index"],
        tick_time="tick_timestamp",
        tick_order=["block_number", "log_index"],
        tick_values=["eth_usd_rate", "tick_timestamp"],
    )
    return priced


def price_at_events(priced: DataFrame) -> DataFrame:
    """The price columns of a priced timeline, keyed by event."""
    return priced.select("transaction_hash", "log_index", "event_timestamp", "eth_usd_rate", "tick_timestamp")


def _per_year_usd(label: Column) -> Column:
    length = F.length(label)
    tier = F.lit(BASE_TIER_USD)
    for chars, usd in sorted(PRICE_TIERS.items(), reverse=True):
        tier = F.when(length == chars, F.lit(usd)).otherwise(tier)
    return tier


def registration_periods(priced: DataFrame) -> DataFrame:
    """Priced timeline rows (see :func:`with_price`) with years, USD tier cost
    and premium in ETH and USD.

    Without a known price a premium that has to be derived stays null.
    """
    rate = F.col("eth_usd_rate")
    rows = priced
    days = F.timestamp_diff("DAY", F.col("start_time"), F.col("end_time"))
    years = days / F.lit(365.25)
    per_year = _per_year_usd(F.col("label"))
    base_usd = per_year * years
    base_eth = F.coalesce(F.col("base_cost"), F.try_divide(base_usd, rate))
    derived = F.when(
        F.col("cost").isNotNull() & base_eth.isNotNull(), F.greatest(F.lit(0.0), F.col("cost") - base_eth)
    )
    premium = (
        F.when(F.col("premium").isNotNull(), F.col("premium"))
        .when(F.col("base_cost") < F.col("cost"), F.col("cost") - F.col("base_cost"))
        .otherwise(derived)
    )
    return rows.select(
        "labelhash",
        "label",
        "event",
        "event_timestamp",
        "start_time",
        "end_time",
        "cost",
        "transaction_hash",
        years.alias("duration_years"),
        per_year.alias("base_cost_usd_per_year"),
        base_usd.alias("base_cost_usd"),
        "eth_usd_rate",
        premium.alias("premium"),
        (premium * rate).alias("premium_usd"),
        "log_index",
    )


def active_names(periods: DataFrame, as_of: dt.datetime, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Label hashes registered or in grace at ``as_of``, with their .eth names.

    Active means the latest end time plus the grace period is strictly after
    ``as_of``.
    """
    name = F.when(F.col("label") != "", F.concat(F.col("label"), F.lit(".eth")))
    latest = periods.groupBy("labelhash").agg(
        F.max("end_time").alias("max_end_time"), F.collect_set(name).alias("names")
    )
    active = latest.where(
        F.col("max_end_time") + F.expr(f"INTERVAL {int(grace_days)} DAYS") > F.lit(as_of)
    )
    return active.select("labelhash", F.explode_outer("names").alias("name"), "max_end_time")


def with_daily_price(timeline: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Each event with the daily ETH/USD price of its UTC calendar date."""
    days = daily_prices.select(F.col("date").alias("event_date"), F.col("price").alias("daily_price"))
    return (
        timeline.select("transaction_hash", "log_index", utc_date(F.col("event_timestamp")).alias("event_date"))
        .join(days, "event_date", "left")
        .select("transaction_hash", "log_index", "event_date", "daily_price")
    )


def with_transactions(periods: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sender, target, value and gas price of each period's transaction."""
    txs = transactions.select(
        "transaction_hash",
        "from_address",
        "to_address",
        (F.col("value").cast("double") / F.lit(1e18)).alias("value_eth"),
        "gas_price",
    )
    return periods.join(txs, "transaction_hash", "left").select(
        "transaction_hash", "log_index", "labelhash", "event", "from_address", "to_address", "value_eth", "gas_price"
    )


def revenue_by_month(periods: DataFrame) -> DataFrame:
    """Registration revenue per calendar month (UTC) and event kind.

    Costs are summed in ETH, and in USD at each event's own price; events
    without a price count in ETH only.  Few keys, so the grouping combines
    map-side into a handful of rows per task.
    """
    month = F.trunc(utc_date(F.col("event_timestamp")), "month")
    rate = F.col("eth_usd_rate")
    return (
        periods.groupBy(month.alias("month"), "event")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("labelhash").alias("names"),
            F.sum("cost").alias("cost_eth"),
            F.sum(F.col("cost") * rate).alias("cost_usd"),
            F.sum("premium").alias("premium_eth"),
            F.sum("premium_usd").alias("premium_usd"),
            F.count(rate).alias("priced_events"),
        )
    )


def name_lifecycle(periods: DataFrame, as_of: dt.datetime, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per .eth label hash: its registration history and status at ``as_of``.

    ``status`` is 'active' before the latest expiry, 'grace' in the grace
    period after it, 'expired' afterwards (and null without any expiry).
    A single grouped aggregation, combined map-side, so a much-renewed
    name costs one partial row per task.
    """
    grace = F.expr(f"INTERVAL {int(grace_days)} DAYS")
    summary = periods.groupBy("labelhash").agg(
        F.max_by("label", F.struct("event_timestamp", "log_index")).alias("label"),
        F.min(F.when(F.col("event") == "registered", F.col("event_timestamp"))).alias("first_registered"),
        F.count_if(F.col("event") == "registered").alias("registrations"),
        F.count_if(F.col("event") == "renewed").alias("renewals"),
        F.count_if(F.col("event") == "migrated").alias("migrations"),
        F.max("event_timestamp").alias("last_event"),
        F.max("end_time").alias("expiry"),
    )
    now = F.lit(as_of)
    status = (
        F.when(F.col("expiry").isNull(), F.lit(None).cast("string"))
        .when(F.col("expiry") > now, "active")
        .when(F.col("expiry") + grace > now, "grace")
        .otherwise("expired")
    )
    return summary.withColumn("grace_ends", F.col("expiry") + grace).withColumn("status", status)


def name_lapses(periods: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Registrations that began after the name had lapsed.

    A registration lapsed-in when it starts after the latest expiry of every
    earlier event of its label hash plus the grace period.  The "latest
    earlier expiry" is a running maximum per label hash, computed in two
    levels so that a much-traded name never sorts in one task: the maximum
    of each (label hash, UTC day) is carried forward over the small table of
    days, and only one day's events are ordered together.
    """
    grace = F.expr(f"INTERVAL {int(grace_days)} DAYS")
    rows = periods.withColumn("_day", F.floor(F.unix_seconds("event_timestamp") / F.lit(86400)))
    daily = rows.groupBy("labelhash", "_day").agg(F.max("end_time").alias("_day_max"))
    before = Window.partitionBy("labelhash").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select("labelhash", "_day", F.max("_day_max").over(before).alias("_carried"))
    within = Window.partitionBy("labelhash", "_day").orderBy("event_timestamp", "log_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = rows.join(carried, ["labelhash", "_day"]).withColumn(
        "previous_expiry", F.greatest(F.col("_carried"), F.max("end_time").over(within))
    )
    lapsed = (F.col("event") == "registered") & (F.col("event_timestamp") > F.col("previous_expiry") + grace)
    return earlier.where(lapsed).select(
        "labelhash",
        "label",
        "transaction_hash",
        "log_index",
        "event_timestamp",
        "previous_expiry",
        F.floor(
            (F.unix_seconds("event_timestamp") - F.unix_seconds("previous_expiry")) / F.lit(86400)
        ).alias("days_since_expiry"),
    )


def renewal_cohorts(timeline: DataFrame, as_of: dt.datetime, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Of the names first registered in a month, how many were held one, two or more years later.

    A name is checked at its first start plus whole years plus the grace
    period, so late renewals count.  It is held if any event covers that time,
    also one after a lapse; an event without an end covers nothing.  Only
    checks up to ``as_of`` are made.
    """
    periods = timeline.where(F.col("labelhash").isNotNull() & (F.col("start_time") <= F.lit(as_of)))
    # The timeline is read twice: for the first start of each name, and for the periods themselves.
    checkpoint_root(timeline.sparkSession)
    periods = periods.select("labelhash", "start_time", "end_time").checkpoint(eager=True)
    years = F.sequence(F.lit(1), F.greatest(F.year(F.lit(as_of)) - F.year("first_start"), F.lit(1)))
    check = F.col("first_start") + F.make_ym_interval("years", F.lit(0)) + F.make_dt_interval(F.lit(grace_days))
    checks = (
        periods.groupBy("labelhash")
        .agg(F.min("start_time").alias("first_start"))
        .select("labelhash", "first_start", F.explode(years).alias("years"))
        .select("labelhash", F.trunc("first_start", "month").alias("cohort_month"), "years", check.alias("check"))
        .where(F.col("check") <= F.lit(as_of))
    )
    names = checks.groupBy("cohort_month", "years").agg(F.count("*").alias("names"))
    covers = (F.col("start_time") <= F.col("check")) & (F.col("check") < F.col("end_time"))
    held = checks.join(periods, "labelhash").where(covers).select("labelhash", "cohort_month", "years").distinct()
    registered = held.groupBy("cohort_month", "years").agg(F.count("*").alias("registered"))
    return names.join(registered, ["cohort_month", "years"], "left").select(
        "cohort_month",
        "years",
        "names",
        F.coalesce("registered", F.lit(0)).alias("registered"),
        (F.coalesce("registered", F.lit(0)) / F.col("names")).alias("retention"),
    )


def reconcile_registrations(
    base_registered: DataFrame, base_renewed: DataFrame, registered: DataFrame, renewed: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Registrar events beside the controller events of the same transaction, name and kind.

    The registrar keeps the expiry and the controllers the price, so an event of
    one side alone has no price or no effect, and two expiries that differ
    point to a misread log.  Both sides are grouped at once, without a join.
    """

    def side(events: DataFrame, event: str, registrar: bool) -> DataFrame:
        return events.where(F.col("label_hash").isNotNull()).select(
            "transaction_hash", "label_hash", F.lit(event).alias("event"), "log_index", "expires", F.lit(registrar).alias("registrar")
        )

    rows = side(base_registered, "registered", True).unionByName(side(base_renewed, "renewed", True))
    rows = rows.unionByName(side(registered, "registered", False)).unionByName(side(renewed, "renewed", False))
    ours, theirs = F.col("registrar"), ~F.col("registrar")
    last = lambda of: F.max_by("expires", F.when(of, F.col("log_index")))
    both = rows.groupBy("transaction_hash", "label_hash", "event").agg(
        F.count_if(ours).alias("registrar_events"),
        F.count_if(theirs).alias("controller_events"),
        last(ours).alias("registrar_expires"),
        last(theirs).alias("controller_expires"),
    )
    status = (
        F.when(F.col("controller_events") == 0, "no price")
        .when(F.col("registrar_events") == 0, "no registrar event")
        .when(F.col("registrar_expires").eqNullSafe(F.col("controller_expires")), "matched")
        .otherwise("expiry differs")
    )
    called = transactions.select("transaction_hash", F.col("to_address").alias("called_contract"))
    return both.withColumn("status", status).join(called, "transaction_hash", "left").select(*both.columns, "called_contract", "status")
