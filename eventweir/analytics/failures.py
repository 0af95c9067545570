"""Analysis of stored dead-letter records that contain only ``failed_at`` and ``failed_data``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    median,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from eventweir.functions.json_values import is_present, is_string, parse_record
from eventweir.functions.times import utc_day
from eventweir.operators.conform import conform
from eventweir.operators.dead_letters import (
    WRAPPER_KEY,
    is_wrapper,
    unwrap_payloads,
    wrapped_text,
)
from eventweir.operators.decode import (
    decode,
    decode_failure,
    is_valid,
    with_column_computed_once,
    with_record,
)
from eventweir.operators.skew import lookup_join
from eventweir.schemas import RAW_FIELDS
from eventweir.session import materialize

# (regex, placeholder) pairs, applied in order, that mask the parts that vary between payloads
# from the same producer.
_MASKING_RULES = (
    (r'(:\s*)"(?:[^"\\]++|\\.)*+"', '$1"<text>"'),
    (r"(:\s*)'[^']*+'", "$1'<text>'"),
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "<uuid>"),
    (r"\b\d+(?:\.\d+)?\b", "<number>"),
    (r"\s+", " "),
)
_WORD_PATTERN = r"[\p{L}\p{N}_]+"
_WILDCARD = "<*>"


def classify_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by day and by the failure stage and reason inferred from their payloads.

    The reason is ``none`` if the current validation rules find no error.
    """
    record = col("record")
    wrapped_value = record[WRAPPER_KEY]
    is_decode_failure = is_wrapper(record) & (
        is_string(wrapped_value) | ~is_present(wrapped_value)
    )
    stage = (
        when(is_decode_failure, "decode")
        .when(is_valid(), "raw")
        .when(record["total"].isNotNull(), "rollup")
        .otherwise("unknown")
    )
    reason = when(is_decode_failure, decode_failure(col("inner"))).when(
        is_valid(), col("refusal")
    )
    validated = conform(
        decode(dead_letters.withColumnRenamed("failed_data", "payload")), RAW_FIELDS
    )
    return (
        with_column_computed_once(
            validated, "inner", parse_record(wrapped_text(record))
        )
        .groupBy(
            utc_day("failed_at").alias("day"),
            stage.alias("stage"),
            coalesce(reason, lit("none")).alias("reason"),
        )
        .agg(
            count("*").alias("letters"),
            F.min("failed_at").alias("first_failed"),
            F.max("failed_at").alias("last_failed"),
        )
    )


def stratified_sample(
    dead_letters: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct dead letters per day and kind.

    Rows with the lowest hashes are selected, so for a given seed the sample depends only on content.
    """
    strata_cols = ["day", "kind"]
    population = with_record(dead_letters.distinct(), "failed_data").select(
        utc_day("failed_at").alias("day"),
        when(is_wrapper(col("record")), "wrapped").otherwise("record").alias("kind"),
        "failed_at",
        "failed_data",
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        count("*").alias("stratum_size")
    )
    row_hash = xxhash64(lit(seed), "failed_at", "failed_data")
    # Spark pushes the rank limit into each task, so few rows are shuffled.
    rank = row_number().over(
        Window.partitionBy(*strata_cols).orderBy(row_hash, "failed_at", "failed_data")
    )
    sampled = population.withColumn("place", rank).where(col("place") <= sample_size)
    return sampled.drop("place").join(stratum_sizes, strata_cols)


def cluster_payload_patterns(dead_letters: DataFrame) -> DataFrame:
    """Cluster undecodable dead letters by payload pattern, with a count and example for each.

    Includes records whose innermost payload fails the current decoder, whether the record is
    wrapped or itself truncated. Excludes rollup records, which have no name and were never payloads.

    Ids, numbers and quoted values are masked first. Payloads with the same punctuation are then
    compared word by word, and a word that is much less frequent at its position than the payload's
    other words becomes a wildcard. All truncated JSON payloads share one pattern. ``reason`` is the
    decode error for the example.
    """
    decoded = decode(unwrap_payloads(dead_letters))
    wraps_null = is_wrapper(col("record")) & ~is_present(col("record")[WRAPPER_KEY])
    payload = when(~wraps_null, col("payload"))
    reason = when(wraps_null, "malformed_json").otherwise(col("reason"))
    is_rollup = (col("wrappers") == 0) & col("record")["total"].isNotNull()
    separators = split("form", _WORD_PATTERN)
    masked_payloads = materialize(
        decoded.where(~is_valid() & ~is_rollup)
        .select("failed_at", payload.alias("payload"), reason.alias("reason"))
        .groupBy(_mask_payload(col("payload")).alias("form"))
        .agg(
            count("*").alias("letters"),
            F.min(struct("failed_at", "payload", "reason")).alias("first"),
            F.max("failed_at").alias("last_failed"),
        )
        .withColumns(
            {"form_id": sha2("form", 256), "punctuation": xxhash64(separators)}
        )
    )
    pattern_parts = zip_with(
        separators, "words", lambda sep, word: concat_ws("", sep, word)
    )
    return (
        masked_payloads.join(
            _extract_template_words(masked_payloads), "form_id", "left"
        )
        .groupBy(coalesce(array_join(pattern_parts, ""), "form").alias("pattern"))
        .agg(
            F.sum("letters").alias("letters"),
            F.min("first.failed_at").alias("first_failed"),
            F.max("last_failed").alias("last_failed"),
            F.min("first")["reason"].alias("reason"),
            F.min("first")["payload"].alias("example"),
        )
    )


def _mask_payload(payload: Column) -> Column:
    masked = payload
    for pattern, placeholder in _MASKING_RULES:
        masked = regexp_replace(masked, pattern, placeholder)
    without_strings = regexp_replace(payload, r'"(?:[^"\\]++|\\.)*+"?', "")
    open_count, close_count = (
        regexp_count(without_strings, lit(regex)) for regex in (r"[\[{]", r"[\]}]")
    )
    return (
        when(payload.isNull(), "(null)")
        .when(payload.rlike(r"\A\s*\z"), "(blank)")
        .when(
            payload.rlike(r"\A\s*[\[{]") & (open_count > close_count),
            "(JSON that breaks off)",
        )
        .otherwise(trim(masked))
    )


def _extract_template_words(masked_payloads: DataFrame) -> DataFrame:
    """Return each masked payload's ordered ``words``, replacing variable words with a wildcard."""
    words = masked_payloads.select(
        "form_id",
        "letters",
        "punctuation",
        posexplode(regexp_extract_all("form", lit(_WORD_PATTERN), 0)).alias(
            "place", "word"
        ),
    )
    join_keys = ["punctuation", "place", "word"]
    word_counts = words.groupBy(*join_keys).agg(F.sum("letters").alias("support"))

    def mask_rare_word(entry: Column) -> Column:
        return when(entry["support"] * 2 > col("typical"), entry["word"]).otherwise(
            _WILDCARD
        )

    return (
        lookup_join(words, word_counts, join_keys)
        .groupBy("form_id")
        .agg(
            sort_array(collect_list(struct("place", "word", "support"))).alias(
                "entries"
            ),
            median("support").alias("typical"),
        )
        .select("form_id", transform("entries", mask_rare_word).alias("words"))
    )
