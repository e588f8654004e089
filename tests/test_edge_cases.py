"""Registrations and loads at their edges: free prices, reversed periods, unknown hashes, late logs."""

import datetime as dt

from nametrail.operators import registrations
from nametrail.plans.refresh import extract_incremental

START = dt.datetime(2024, 1, 10)
PRICED = (
    "label string, start_time timestamp, end_time timestamp, cost double, base_cost double, premium double,"
    " eth_usd_rate double, labelhash string, event string, event_timestamp timestamp, transaction_hash string, log_index bigint"
)


def _priced(spark, end, rate):
    row = ("abcde", START, end, 0.5, None, None, rate, "0xa", "registered", START, "t", 1)
    return registrations.registration_periods(spark.createDataFrame([row], PRICED)).first()


def test_a_price_of_zero_leaves_the_derived_premium_open(spark):
    assert _priced(spark, START + dt.timedelta(days=365), 0.0).premium is None


def test_a_period_that_ends_before_it_starts_counts_whole_days(spark):
    assert _priced(spark, START - dt.timedelta(hours=36), 2000.0).duration_years == -1 / 365.25


def test_rows_without_a_label_hash_keep_their_label(spark):
    common = "label_hash string, block_timestamp timestamp, transaction_hash string, log_index bigint, expires bigint, name string"
    registered = spark.createDataFrame(
        [(None, START, "t", 1, 1800000000, "known", 1.0, 1.0, 0.0)], common + ", cost double, base_cost double, premium double"
    )
    renewed = spark.createDataFrame([], common + ", cost double")
    migrated = spark.createDataFrame([], common.removesuffix(", name string"))
    words = spark.createDataFrame([], "label_hash string, label string, hashed binary, text string")
    timeline = registrations.registration_events_timeline(registered, renewed, migrated, words)
    assert [row.label for row in timeline.collect()] == ["known"]
