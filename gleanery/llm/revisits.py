"""Resolve "not modified" WARC revisit records to their original content.

Crawlers store no payload when the server reports a page as unchanged. The content comes from the
latest prior full response for the same canonical URL, found by an as-of join that uses only keys
and timestamps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
)

from gleanery.functions.once import evaluate_once
from gleanery.llm.documents import deduplicate_by_key, releasing_shuffles
from gleanery.llm.urls import canonical_url
from gleanery.operators.joins import lookup_join
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 response doesn't update (RFC 9111, section 3.2): headers describing the stored
# payload, and hop-by-hop headers.
FIXED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the not-modified revisits in parsed WARC records, with a ``resolution`` column.

    A revisit's original is the latest complete response with status 200 that was fetched strictly
    earlier from the same canonical URL. Ties are broken by highest record id, then by hash. Adds
    ``original_id`` and ``original_fetched_at``. The resolution is one of:

    - ``resolved``: the validator matches. The revisit inherits the original's ``status``,
      ``payload`` and ``headers``, with its own updatable headers overriding those of the same name.
    - ``unvalidated``: the records have no validator in common. The content is still inherited.
    - ``validator_mismatch``: the page changed between fetches. The revisit is unchanged.
    - ``no_original``: no original exists, or the URL or timestamp is null. The revisit is unchanged.

    Duplicate revisits resolve identically, and duplicate responses count once. Empty payloads are
    valid. Empty input produces empty output. Added columns overwrite existing ones of the same name.
    """
    fetch_key, source_key, original_col = (
        unique_column_name(s, records) for s in ("moment", "source", "original")
    )
    url_and_time = struct(canonical_url(col("url")).alias("url"), "fetched_at")
    keyed_records = records.withColumn(fetch_key, evaluate_once(url_and_time))
    is_full_response = (
        (col("record_type") == "response") & (col("status") == 200) & col("is_complete")
    )
    is_revisit = (col("record_type") == "revisit") & coalesce(
        col("profile").endswith(NOT_MODIFIED_PROFILE), col("status") == 304
    )
    content = struct(
        "record_id", "fetched_at", "payload_digest", "status", "headers", "payload"
    )

    with releasing_shuffles(records.sparkSession):
        # First of two scans: keep all columns for revisits, but only the join key for responses.
        revisit = when(is_revisit, struct("*")).alias("revisit")
        fetches = stage(
            keyed_records.filter(is_full_response | is_revisit).select(
                fetch_key, revisit
            )
        )
        timeline = fetches.selectExpr(
            f"{fetch_key}.*", "isnull(revisit.record_type) AS is_full"
        )
        source_lookup = stage(
            _find_latest_prior_responses(timeline.dropna()).toDF(fetch_key, source_key)
        )
        responses = (
            keyed_records.filter(is_full_response)
            .select(fetch_key, content)
            .toDF(source_key, original_col)
        )
        unique_responses = deduplicate_by_key(
            responses, source_key, order=[desc(f"{original_col}.record_id")]
        )
        originals = stage(
            unique_responses.join(
                source_lookup.select(source_key).distinct(), source_key, "left_semi"
            )
        )
    revisits = fetches.filter(isnotnull("revisit")).select("revisit.*")
    revisits = lookup_join(revisits, source_lookup, fetch_key, "left")
    joined = lookup_join(revisits, originals, source_key, "left")
    return joined.withColumns(_resolution_columns(col(original_col))).drop(
        fetch_key, source_key, original_col
    )


def _find_latest_prior_responses(timeline: DataFrame) -> DataFrame:
    """Map each revisit's URL and timestamp to those of the latest prior full response.

    To avoid skew from hot URLs, equal timestamps are aggregated first and each URL's history is
    partitioned by hour. One seed row per hour carries the latest earlier response forward.
    """
    fetch_times = stage(
        timeline.groupBy("url", "fetched_at").agg(
            F.max(when(col("is_full"), col("fetched_at"))).alias("full_at"),
            bool_or(~col("is_full")).alias("has_revisit"),
        )
    ).withColumn("hour", expr("unix_seconds(fetched_at) div 3600"))

    def prior_response_time(partition_cols: list[str], order_col: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("full_at").over(preceding_rows)

    hourly_latest = fetch_times.groupBy("url", "hour").agg(
        F.max("full_at").alias("full_at")
    )
    # Seed rows get a null fetched_at in the union, so they sort first within their hour.
    seed_rows = hourly_latest.withColumn(
        "full_at", prior_response_time(["url"], "hour")
    )
    return (
        fetch_times.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("source_at", prior_response_time(["url", "hour"], "fetched_at"))
        .filter("has_revisit AND source_at IS NOT NULL")
        .selectExpr("struct(url, fetched_at)", "struct(url, source_at AS fetched_at)")
    )


def _resolution_columns(original: Column) -> dict[str, Column]:
    validators_match = _validators_agree(original)
    is_usable = original.isNotNull() & coalesce(validators_match, lit(True))
    content = {
        "status": original["status"],
        "headers": merge_headers(original["headers"], col("headers")),
        "payload": original["payload"],
    }
    return {
        "resolution": when(original.isNull(), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unvalidated"),
        "original_id": original["record_id"],
        "original_fetched_at": original["fetched_at"],
        **{
            name: when(is_usable, value).otherwise(col(name))
            for name, value in content.items()
        },
    }


def _validators_agree(original: Column) -> Column:
    """Return whether the strongest validator present in both records matches, or null if none is.

    The order of precedence is payload digest, ETag (weak comparison), then Last-Modified.
    """

    def extract_validators(digest: Column, headers: Column) -> list[Column]:
        etag = regexp_replace(header_value(headers, "etag"), "^W/", "")
        return [lower(digest), etag, header_value(headers, "last-modified")]

    current = extract_validators(col("payload_digest"), col("headers"))
    stored = extract_validators(original["payload_digest"], original["headers"])
    same_algorithm = substring_index(current[0], ":", 1) == substring_index(
        stored[0], ":", 1
    )
    digest_match, *header_matches = (a == b for a, b in zip(current, stored))
    return coalesce(when(same_algorithm, digest_match), *header_matches)


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return get(
        headers["value"], (array_position(headers["name"], name) - 1).cast("int")
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Merge updatable ``incoming`` headers into ``stored``, replacing all with the same name."""
    connection = coalesce(header_value(incoming, "connection"), lit(""))
    hop_by_hop = split(lower(connection), r"[,\s]+")
    updates = F.filter(
        coalesce(incoming, array()),
        lambda header: ~header["name"].isin(*FIXED_HEADERS)
        & ~array_contains(hop_by_hop, header["name"]),
    )
    unchanged = F.filter(
        coalesce(stored, array()),
        lambda header: ~array_contains(updates["name"], header["name"]),
    )
    return concat(unchanged, updates)
