"""Test that approximate jobs stay within their error bounds, even with saturated sketches."""

import bisect
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    format_string,
    length,
    lit,
    sha1,
    timestamp_seconds,
    when,
)

from eventweir.analytics import activity, delivery, failures, traffic
from eventweir.operators import bloom
from eventweir.plans import live, monitoring, product
from eventweir.sources.dataset import read_table
from tests import plain_rules
from tests.compare import collect_sorted, sql_rows
from tests.tables import (
    SECONDS_PER_DAY,
    START,
    timestamp_at,
    make_event_payload,
    make_df,
    make_message,
    wrap_payload,
)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_estimates_close(rows, exact_rows, exact_columns):
    assert [row[:exact_columns] for row in rows] == [
        row[:exact_columns] for row in exact_rows
    ]
    for row, exact in zip(rows, exact_rows):
        assert all(map(is_close, row[exact_columns:], exact[exact_columns:])), (
            row,
            exact,
        )


def test_hourly_users(spark, large_dir):
    exact_query = """
        SELECT event, date_trunc('hour', publish_time), count(*),
               count(DISTINCT nullif(user_id, ''))
        FROM valid_messages GROUP BY ALL"""
    estimates = collect_sorted(live.approx_hourly_users(spark, large_dir))
    assert_estimates_close(estimates, sql_rows(exact_query, large_dir), exact_columns=3)


def test_rolling_users(spark, data_dir):
    exact_query = """
        SELECT event_name, today.day,
               count(DISTINCT user_uuid) FILTER (recent.day = today.day),
               count(DISTINCT user_uuid) FILTER (recent.day > today.day - 7),
               count(DISTINCT user_uuid)
        FROM (SELECT DISTINCT event_name, day FROM user_events) AS today
        JOIN user_events AS recent USING (event_name)
        WHERE recent.day BETWEEN today.day - 27 AND today.day
        GROUP BY ALL"""
    estimates = collect_sorted(product.approx_rolling_users(spark, data_dir))
    assert_estimates_close(estimates, sql_rows(exact_query, data_dir), exact_columns=2)


def test_user_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    day = floor(col("id") / 100_000)
    raw_df = spark.range(300_000).select(
        lit("a").alias("event_name"),
        (col("id") - day * 50_000).cast("string").alias("user_uuid"),
        timestamp_seconds(day * 86_400).alias("event_time"),
        *(lit("").alias(name) for name in ("event_uuid", "event_tag")),
    )
    sketches_df = activity.build_daily_user_sketches(raw_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    weekly_users = [
        users
        for (users,) in collect_sorted(
            activity.estimate_rolling_users(sketches_df), "users_7d"
        )
    ]
    assert len(weekly_users) == 3 and all(
        map(is_close, weekly_users, [100_000, 150_000, 200_000])
    )


def test_delivery_delay(spark, large_dir):
    exact_query = """
        SELECT date_trunc('hour', publish_time),
               list_sort(list(epoch_us(delivery_time) - epoch_us(publish_time)))
        FROM messages GROUP BY ALL"""
    delays_by_hour = dict(sql_rows(exact_query, large_dir))
    rows = collect_sorted(monitoring.approx_delivery_delay(spark, large_dir))
    assert [row[0] for row in rows] == list(delays_by_hour)
    for hour, count, *estimates, max_delay in rows:
        delays = delays_by_hour[hour]
        assert (count, max_delay, estimates) == (
            len(delays),
            delays[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in delays
            assert bisect.bisect_left(delays, estimate) / count <= quantile + 0.002
            assert bisect.bisect_right(delays, estimate) / count >= quantile - 0.002


def test_heavy_hitters(spark, data_dir):
    exact_query = """
        SELECT date_trunc('hour', publish_time) AS hour_start, user_id, count(*),
               sum(count(*)) OVER (PARTITION BY hour_start)::BIGINT
        FROM valid_messages WHERE user_id <> '' GROUP BY hour_start, user_id"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted(monitoring.approx_heavy_users(spark, data_dir))
    }
    for hour, user, event_count, total in sql_rows(exact_query, data_dir):
        if (hour, user) not in heavy_hitters:
            assert event_count < 0.01 * total
            continue
        estimate, hour_total = heavy_hitters.pop((hour, user))
        assert (
            hour_total == total
            and abs(estimate - event_count) <= 0.005 * total <= event_count
        )
    assert not heavy_hitters


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user = (
        when(row_id % 100 == 0, "one percent")
        .when((row_id % 200 == 1) & (row_id > 1), "under half a percent")
        .otherwise(row_id.cast("string"))
    )
    payload = format_string(make_event_payload("a", user="%s"), user).alias("payload")
    messages_df = spark.range(100_000).select(lit(START).alias("publish_time"), payload)
    [(_, user, event_count, total)] = collect_sorted(
        traffic.find_heavy_hitters(messages_df)
    )
    assert (user, total) == ("one percent", 100_000) and abs(event_count - 1000) <= 500


def test_seen_ids_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_query = """
        SELECT event_id, count(*), coalesce(event_id IN (SELECT event_uuid FROM raw_history), false)
        FROM valid_messages WHERE event_id IS NOT NULL GROUP BY event_id"""
    expected = sql_rows(exact_query, data_dir)
    actual = collect_sorted(monitoring.approx_seen_uuids(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (is_stored, maybe_seen)
        for (*_, is_stored), (*_, maybe_seen) in zip(expected, actual)
    )
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark):
    ids_df = spark.range(200_000).select(
        "id", sha1(col("id").cast("string")).alias("text")
    )
    is_stored = col("id") < 100_000
    bloom_filter = bloom.build_bloom_filter(ids_df.where(is_stored), "text")
    assert bloom_filter.count() * 64 < 2.5 * 100_000
    positives_df = bloom.with_membership(ids_df, "text", bloom_filter, "maybe").where(
        "maybe"
    )
    true_positives, false_positives = positives_df.agg(
        count_if(is_stored), count_if(~is_stored)
    ).first()
    assert true_positives == 100_000 and false_positives < 300


def test_stratified_sample_is_unbiased_complete_and_deterministic(spark, large_dir):
    strata_query = """
        SELECT failed_at::DATE, if(is_wrapper, 'wrapped', 'record'),
               list((failed_at, failed_data) ORDER BY failed_at)
        FROM (SELECT DISTINCT * FROM dead_letter_history)
        LEFT JOIN judged_objects ON payload = failed_data
        GROUP BY ALL"""
    strata = {
        (day, kind): [tuple(dead_letter.values()) for dead_letter in dead_letters]
        for day, kind, dead_letters in sql_rows(strata_query, large_dir)
    }
    sample = collect_sorted(monitoring.sample_dead_letters(spark, large_dir))
    assert len(set(sample)) == len(sample)
    expected_sizes = {
        stratum: min(20, len(dead_letters)) for stratum, dead_letters in strata.items()
    }
    assert Counter(row[:2] for row in sample) == expected_sizes
    assert all(row[4] == len(strata[row[:2]]) for row in sample)
    in_first_half = [strata[row[:2]].index(row[2:4]) < row[4] / 2 for row in sample]
    assert 0.4 <= sum(in_first_half) / len(in_first_half) <= 0.6

    repartitioned_df = read_table(spark, large_dir, "dead_letter_history").repartition(
        5, "failed_data"
    )
    assert collect_sorted(failures.stratified_sample(repartitioned_df)) == sample


def test_payloads_cluster_into_one_pattern_per_faulty_producer(spark):
    # Synthetic payloads from faulty producers.
    hosts = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]
    payloads = [f"relay {host} gave up after {len(host)} ms" for host in hosts * 2]
    payloads += [f"disk {host} is almost full at night" for host in hosts]
    payloads += [make_event_payload("a")[:end] for end in range(1, 30)]
    payloads += [make_event_payload(7, user=host) for host in hosts] + [None, "", " \n"]
    dead_letters = [
        (timestamp_at(n), wrap_payload(payload, 1 + n % 3))
        for n, payload in enumerate(payloads)
    ]
    decodable = [
        make_event_payload("refused"),
        wrap_payload(make_event_payload("passes today"), 2),
        '{"event":"a","total":1}',
    ]
    dead_letters += [
        (timestamp_at(0), data)
        for data in (*decodable, wrap_payload("a letter that is cut off")[:-4])
    ]
    patterns = failures.cluster_payload_patterns(
        make_df(spark, "dead_letter_history", dead_letters)
    ).toArrow()
    assert dict(collect_sorted(patterns, "pattern", "letters")) == {
        "relay <*> gave up after <number> ms": 12,
        "disk <*> is almost full at night": 6,
        '{"Name": <number>, "UUID": "<text>", "UserUUID": "<text>"}': 6,
        "(JSON that breaks off)": 30,
        "(blank)": 2,
        "(null)": 1,
    }
    assert (payloads[0], "malformed_json") in collect_sorted(
        patterns, "example", "reason"
    )


def test_few_patterns_cover_all_undecodable_dead_letters(spark, large_dir):
    def is_undecodable(text, wrapped=False):
        record = plain_rules.parse(text)
        if record and record.keys() == {"json"} and isinstance(record["json"], str):
            return is_undecodable(record["json"], True)
        is_rollup = not wrapped and "total" in (record or {})
        return plain_rules.get_decode_error(record) is not None and not is_rollup

    dead_letters = collect_sorted(
        read_table(spark, large_dir, "dead_letter_history"), "failed_data"
    )
    patterns = collect_sorted(
        monitoring.cluster_bad_payloads(spark, large_dir), "letters", "reason"
    )
    counts, reasons = zip(*patterns)
    assert sum(counts) == sum(is_undecodable(text) for (text,) in dead_letters)
    assert set(reasons) == {"malformed_json", "missing_key", "invalid_key"}
    assert len(counts) < sum(counts) / 50


def test_backlog_includes_every_minute_of_multi_day_delay(spark):
    rows = [
        make_message(1, 30, None, delay=2 * SECONDS_PER_DAY),
        make_message(2, 3 * SECONDS_PER_DAY, None),
    ]
    backlog_rows = [
        (timestamp_at(60 * minute + 59), int(minute == 0), 0, 1, timestamp_at(30))
        for minute in range(2880)
    ]
    assert collect_sorted(
        delivery.compute_backlog(make_df(spark, "messages", rows))
    ) == [
        *backlog_rows,
        (timestamp_at(2 * SECONDS_PER_DAY + 59), 0, 1, 0, None),
        (timestamp_at(3 * SECONDS_PER_DAY + 59), 1, 1, 0, None),
    ]
