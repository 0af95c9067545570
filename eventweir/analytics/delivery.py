"""Message delivery metrics: latency, clock skew, late data and outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from eventweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_end_from_number,
    period_start,
)
from eventweir.operators import sequence
from eventweir.operators.decode import (
    producer_time,
    user_records,
    valid_records,
    with_column_computed_once,
)
from eventweir.operators.sequence import SequencedRows
from eventweir.operators.skew import detect_hot_keys, lookup_join
from eventweir.session import materialize

CANDIDATE_DELAY_MINUTES = (0, 2, 10, 60, 360)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of publish-to-delivery latency per hour."""
    delay = micros_between("publish_time", "delivery_time")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        delay, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return messages.groupBy(period_start("publish_time", HOUR).alias("hour_start")).agg(
        count("*").alias("deliveries"),
        *(
            estimates[index].alias(f"p{percent}_micros")
            for index, percent in enumerate(percentiles)
        ),
        F.max(delay).alias("max_micros"),
    )


def compute_backlog(messages: DataFrame) -> DataFrame:
    """Compute the backlog at the end of each minute with published, pending or delivered messages.

    ``waiting`` is the number of undelivered messages and ``oldest_waiting`` is their earliest
    publish time. No window after that time can be complete yet.
    """
    first_deliveries = messages.groupBy("message_id", "publish_time").agg(
        greatest(F.min("delivery_time"), "publish_time").alias("delivery_time")
    )
    is_delivery = col("step") == 1
    minute_counts = materialize(
        first_deliveries.select(
            "publish_time",
            posexplode(array("publish_time", "delivery_time")).alias("step", "time"),
        )
        .groupBy(period_number("time", MINUTE).alias("minute"))
        .agg(
            count_if(~is_delivery).alias("published"),
            count_if(is_delivery).alias("delivered"),
            F.min(when(is_delivery, col("publish_time"))).alias("oldest_delivered"),
        )
        .withColumns({"queue": lit(0), "age": -col("minute")})
    )
    # The backlog at the end of a minute is the sum of (delivered - published) over later minutes.
    backlog = (
        SequencedRows.of(minute_counts, ["queue"], ["age"], hot=lit(True))
        .measure(
            taken=sequence.running_sum(col("delivered") - col("published")),
            oldest=sequence.running_min(col("oldest_delivered")),
        )
        .measure(later=sequence.lag_struct("taken", "oldest", "minute"))
    )
    minute = col("minute")
    has_backlog = col("later.taken") > 0
    # Forward-fill the backlog until the next active minute. The gap may span years, so generate
    # the idle minutes in one-day chunks.
    fill_end = when(has_backlog, col("later.minute") - 1).otherwise(minute)
    chunk_minutes = DAY // MINUTE
    is_active = col("shown") == minute
    return (
        backlog.rows()
        .withColumn("from", explode(F.sequence(minute, fill_end, lit(chunk_minutes))))
        .withColumn(
            "shown",
            explode(
                F.sequence("from", least(col("from") + chunk_minutes - 1, fill_end))
            ),
        )
        .select(
            period_end_from_number(col("shown")).alias("timestamp"),
            when(is_active, col("published")).otherwise(0).alias("published"),
            when(is_active, col("delivered")).otherwise(0).alias("delivered"),
            coalesce("later.taken", lit(0)).alias("waiting"),
            when(has_backlog, col("later.oldest")).alias("oldest_waiting"),
        )
    )


def compute_clock_skew(messages: DataFrame) -> DataFrame:
    """Compute exact per-user percentiles of publish time minus producer time, in whole seconds."""
    lag = unix_seconds("publish_time") - unix_seconds(producer_time())
    histogram = materialize(
        with_column_computed_once(user_records(messages), "lag", lag)
        .where(col("lag").isNotNull())
        .groupBy("user_uuid", "lag")
        .count()
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("all") * percent, col("lag")))

    return (
        SequencedRows.of(
            histogram, ["user_uuid"], ["lag"], detect_hot_keys(histogram, ["user_uuid"])
        )
        .measure(
            up_to=sequence.running_sum(col("count")), all=sequence.total(col("count"))
        )
        .rows()
        .groupBy("user_uuid")
        .agg(
            F.sum("count").alias("records"),
            F.min("lag").alias("min_lag"),
            compute_percentile(50).alias("median_lag"),
            compute_percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def compute_late_data_loss(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the late records and affected minute rollups for each candidate watermark delay.

    Arrivals are neither sorted nor materialized. The first pass computes each minute window's close
    time per delay, and the second counts the records delivered after that time.
    """
    arrivals = valid_records(messages).select(
        "event", period_number("publish_time", MINUTE).alias("minute"), "delivery_time"
    )
    late_counts = (
        count_if(col("delivery_time") > col("closed_at")[delay]).alias(f"late_{delay}")
        for delay in delay_minutes
    )
    total_records = coalesce(F.sum("records"), lit(0))
    delay_stats = (
        struct(
            lit(delay * MINUTE).alias("delay_seconds"),
            total_records.alias("records"),
            coalesce(F.sum(f"late_{delay}"), lit(0)).alias("late_records"),
            count_if(col(f"late_{delay}") > 0).alias("damaged_rollups"),
        )
        for delay in delay_minutes
    )
    return (
        lookup_join(
            arrivals, _compute_window_close_times(arrivals, delay_minutes), ["minute"]
        )
        .groupBy("event", "minute")
        .agg(count("*").alias("records"), *late_counts)
        .agg(array(*delay_stats).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("late_share", try_divide("late_records", "records"))
    )


def _compute_window_close_times(
    arrivals: DataFrame, delay_minutes: Sequence[int]
) -> DataFrame:
    """For each minute window, map each delay to the delivery time when the watermark closes it."""
    first_deliveries = materialize(
        arrivals.groupBy("minute").agg(F.min("delivery_time").alias("delivered"))
    )
    minute_delays = first_deliveries.withColumn(
        "delay", explode(lit(list(delay_minutes)))
    )
    close_triggers = minute_delays.withColumn(
        "minute", col("minute") - col("delay") - 1
    )
    newest_first = Window.partitionBy("delay").orderBy(desc("minute"))
    return (
        close_triggers.unionByName(
            minute_delays.drop("delivered"), allowMissingColumns=True
        )
        .withColumn("closed", F.min("delivered").over(newest_first))
        .where(col("delivered").isNull())
        .groupBy("minute")
        .agg(
            map_from_entries(collect_list(struct("delay", "closed"))).alias("closed_at")
        )
    )


def find_publisher_gaps(
    messages: DataFrame,
    min_gap_seconds: int = 10 * MINUTE,
    backlog_seconds: int = MINUTE,
) -> DataFrame:
    """Find publisher gaps longer than ``min_gap_seconds`` and count the backlog sent after each.

    Such a gap cannot fit in a time bucket of that length, so only the first and last timestamps of
    each bucket are compared.
    """
    published = messages.where(col("publisher").isNotNull())
    publisher_window = Window.partitionBy("publisher").orderBy("slot")
    gap_micros = micros_between("silent_from", "silent_until")
    resume_bucket = period_number("silent_until", backlog_seconds)
    gaps = (
        published.groupBy(
            "publisher", period_number("publish_time", min_gap_seconds).alias("slot")
        )
        .agg(
            F.min("publish_time").alias("silent_until"),
            F.max("publish_time").alias("last"),
        )
        .select(
            "publisher",
            F.lag("last").over(publisher_window).alias("silent_from"),
            "silent_until",
        )
        .where(gap_micros > min_gap_seconds * MICROS_PER_SECOND)
        .withColumn("slot", explode(array(resume_bucket, resume_bucket + 1)))
    )
    candidates = published.select(
        "publisher",
        "message_id",
        "publish_time",
        period_number("publish_time", backlog_seconds).alias("slot"),
    )
    micros_since_resume = micros_between("silent_until", "publish_time")
    gap_seconds = call_function("div", gap_micros, lit(MICROS_PER_SECOND))
    return (
        lookup_join(candidates, gaps, ["publisher", "slot"])
        .where(micros_since_resume.between(0, backlog_seconds * MICROS_PER_SECOND - 1))
        .groupBy(
            "publisher",
            "silent_from",
            "silent_until",
            gap_seconds.alias("silent_seconds"),
        )
        .agg(count_distinct("message_id").alias("backlog"))
    )
