"""Resolve WARC "not modified" revisit records to their original responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import salt_hot_keys
from tablesync.distributed.ordered import with_preceding_aggregates
from tablesync.llm.urls import canonical_url
from tablesync.llm.warc import get_header, parse_headers
from tablesync.storage.scratch import materialize

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Match each not-modified revisit in the parsed WARC records to its original response.

    The original is the latest non-truncated 200 response with the same canonical URL and a strictly earlier
    timestamp. Ties are broken by the greatest record ID. `outcome` is one of:

    - `validated`: the ETags match under weak comparison or, if either is missing, the Last-Modified dates match.
    - `unvalidated`: the two records have no validator in common.
    - `validator_mismatch`: the page changed between captures, and the revisited version is not in the archive.
    - `no_original`: no such response exists, or the revisit has no valid URL or timestamp.

    Returns one row per revisit with `record_id`, `url`, `canonical_url`, `captured_at`, `outcome`, `original_id`
    and `original_at`. The first two outcomes also include the original `payload` and `headers`, updated with the
    revisit's headers per RFC 9111. Duplicate revisits each produce a row, while duplicate responses are
    deduplicated. Other records and columns are ignored, and empty input returns no rows.

    The as-of join excludes payloads and splits the captures of a hot URL into even ranges to avoid skew.
    """
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated")
    )
    is_not_modified = F.col("profile").endswith("server-not-modified") | (
        F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    # Record IDs can be missing or reused, so the key also includes a hash of the response.
    capture_key = F.struct(
        "record_id",
        F.xxhash64("url", "captured_at", "http_head", "payload").alias("hash"),
    )

    captures_df = materialize(
        records_df.filter(is_full_response | is_revisit).select(
            "record_id",
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            F.coalesce("http_head", F.lit("")).alias("http_head"),
            F.when(is_full_response, capture_key).alias("capture"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    has_join_keys = (
        F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    )
    original = F.when(
        F.col("is_response"), F.struct("captured_at", "capture", "http_head")
    )
    timeline_df = captures_df.filter(has_join_keys).withColumn(
        "is_response", F.isnotnull("capture")
    )
    order_cols = ["captured_at", "is_response", "number"]
    matched_df = with_preceding_aggregates(
        timeline_df, ["canonical_url"], order_cols, maxima={"original": original}
    )
    revisits_df = matched_df.unionByName(
        captures_df.filter(~has_join_keys), allowMissingColumns=True
    ).filter("capture IS NULL")

    is_resolved = F.col("outcome").isin("validated", "unvalidated")
    outcomes_df = revisits_df.withColumn(
        "outcome", _validation_outcome(F.col("original.http_head"), F.col("http_head"))
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("original.capture.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(is_resolved, F.col("original.capture")).alias("capture"),
        F.when(is_resolved, parse_headers(F.col("original.http_head"))).alias("stored"),
        parse_headers(F.col("http_head")).alias("fresh"),
    )
    outcomes_df = materialize(_with_merged_headers(outcomes_df))

    resolved_df = _with_payload(
        outcomes_df.filter(is_resolved),
        records_df.filter(is_full_response).select(capture_key.alias("of"), "payload"),
    )
    return resolved_df.unionByName(
        outcomes_df.filter(~is_resolved), allowMissingColumns=True
    ).drop("capture")


def _with_payload(revisits_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Join each revisit to its payload. Payloads are deduplicated on the join keys, so both steps share a shuffle."""
    salted_df, payloads_df, join_keys = salt_hot_keys(
        revisits_df, payloads_df, {"of": F.col("capture")}
    )
    join_conditions = [key == F.col(name) for name, key in join_keys.items()]
    return salted_df.join(
        payloads_df.dropDuplicates(list(join_keys)), join_conditions
    ).select(*revisits_df.columns, "payload")


def _validation_outcome(original_head: Column, revisit_head: Column) -> Column:
    original_etag, revisit_etag = (
        F.regexp_replace(get_header(head, "ETag"), "^W/", "")
        for head in (original_head, revisit_head)
    )
    validators_match = F.coalesce(
        original_etag == revisit_etag,
        get_header(original_head, "Last-Modified")
        == get_header(revisit_head, "Last-Modified"),
    )
    return (
        F.when(original_head.isNull(), "no_original")
        .when(validators_match, "validated")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unvalidated")
    )


def _with_merged_headers(df: DataFrame) -> DataFrame:
    """Replace `stored` and `fresh` with `headers`, upserting unprotected `fresh` headers by name and listing them last."""
    connection_options = F.filter(
        "fresh", lambda header: header["name"] == "connection"
    )["value"]
    protected_names = F.concat(
        F.lit(list(PROTECTED_HEADERS)),
        F.split(F.lower(F.concat_ws(",", connection_options)), r"\s*,\s*"),
    )
    df = df.withColumn("barred", protected_names)
    df = df.withColumn(
        "fresh",
        F.filter("fresh", lambda header: ~F.array_contains("barred", header["name"])),
    )
    unchanged_headers = F.filter(
        "stored", lambda header: ~F.array_contains("fresh.name", header["name"])
    )
    return df.withColumn("headers", F.concat(unchanged_headers, "fresh")).drop(
        "stored", "fresh", "barred"
    )
