"""Resolve a crawl's "not modified" revisit records into full responses.

A crawler that gets ``304 Not Modified`` archives only the new headers. The page itself is in the latest
earlier full response for the same URL, which is found with an as-of join. The revisit's validators must
match that response, and its headers update the stored ones, as in an HTTP cache (RFC 9111).

The as-of join is a running maximum over balanced range partitions, so it tolerates skew toward one URL.
It shuffles only URLs, timestamps and ids. Payloads are shuffled once, to the revisits that need them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from sojourn.llm.urls import canonical_url
from sojourn.llm.warc_files import with_optional_columns
from sojourn.operators.scaling import with_balanced_blocks, with_running_maxima
from sojourn.scratch import staged, written

# Hop-by-hop headers, and headers that describe the stored payload. A 304 updates neither.
CONNECTION_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Match the start of a chunked body, and the empty chunk and trailer that terminate it (RFC 9112).
_FIRST_CHUNK_PATTERN = r"\A[0-9A-Fa-f]+(;[^\r\n]*)?\r\n"
_LAST_CHUNK_PATTERN = r"(\A|\r\n)0+(;[^\r\n]*)?\r\n([^\r\n]+\r\n)*+\r\n\z"

_IS_NOT_MODIFIED = (
    "record_type IN ('revisit', 'response') AND status = 304 "
    "OR record_type = 'revisit' AND endswith(profile, '/server-not-modified')"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified capture in ``records``, which has the ``read_warc`` schema.

    These are revisits with the server-not-modified profile, and any revisit or response with status 304. The
    original must satisfy ``is_full_response`` and be strictly earlier; timestamp ties go to the greatest id. A
    record without a URL or timestamp matches nothing. Duplicate revisits each get a row, while responses are
    deduplicated. Payloads are restored in full regardless of size. Extra columns are ignored, whatever their
    names. Empty input returns no rows.

    Returns:
        ``record_id``, ``url``, ``canonical_url``, ``captured_at``, the ``original_id`` and ``original_at`` of
        the latest earlier response, and an ``outcome``:

        - ``validated``: the revisit's ETag, or failing that its Last-Modified date, matches the response's;
        - ``unvalidated``: they have no validator type in common, so the match is assumed;
        - ``mismatch``: the validators differ, so the page changed in a capture that is missing;
        - ``no_original``: there is no earlier response.

        ``headers`` and ``payload`` hold the restored response for the first two outcomes and are otherwise null.
        A damaged file may have contained revisits or originals, so it also gets a row, with the outcome
        ``damaged_file``. Its only other non-null columns are ``error`` and ``file_path``, which all rows have.
    """
    records = with_optional_columns(records).withColumn("is_full", is_full_response())
    captures = records.filter(
        f"is_full OR error IS NOT NULL OR {_IS_NOT_MODIFIED}"
    ).select(
        *("record_id", "url", "captured_at", "is_full", "error"),
        canonical_url("url").alias("canonical_url"),
        expr("if(is_full, NULL, headers) AS fresh"),
        expr("if(is_full, NULL, file_path) AS file_path"),
    )
    with staged(captures) as staged_captures:
        revisits = written(_with_latest_response(staged_captures).filter("NOT is_full"))
    responses = records.filter("is_full").select(
        _capture_version().alias("original"), expr("headers AS stored"), "payload"
    )
    joined = _join_originals(revisits, responses)

    is_restored = col("outcome").isin("validated", "unvalidated")
    return joined.withColumn("outcome", _validation_outcome()).select(
        *("record_id", "url", "canonical_url", "captured_at"),
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        "outcome",
        when(is_restored, merge_headers("stored", "fresh")).alias("headers"),
        when(is_restored, col("payload")).alias("payload"),
        *("file_path", "error"),
    )


def is_full_response() -> Column:
    """Check whether a record is a response with status 200, a ``record_id`` and a complete body. Never null.

    The body is incomplete if the crawler marked the record as truncated or segmented. A dropped connection
    often goes unmarked, so the body must also reach its declared length or, if chunked, its last chunk.
    """
    body = coalesce("payload", lit(b""))
    is_chunked = lower(header_value("headers", "transfer-encoding")).contains("chunked")
    # Some crawlers decode a chunked body before storing it but leave the header unchanged.
    lacks_last_chunk = body.cast("string").rlike(_FIRST_CHUNK_PATTERN) & ~body.cast(
        "string"
    ).rlike(_LAST_CHUNK_PATTERN)
    lacks_bytes = length(body) < header_value("headers", "content-length").try_cast(
        "long"
    )
    is_truncated = coalesce(when(is_chunked, lacks_last_chunk), lacks_bytes, lit(False))
    is_success_with_id = expr(
        "(record_type = 'response' AND status = 200) IS TRUE AND record_id IS NOT NULL"
    )
    return is_success_with_id & isnull("truncated") & isnull("segment") & ~is_truncated


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored: Column | str, fresh: Column | str) -> Column:
    """Upsert the ``fresh`` headers into the ``stored`` ones, skipping fields that a 304 may not update."""
    stored, fresh = coalesce(stored, array()), coalesce(fresh, array())
    connection_options = split(
        lower(coalesce(header_value(fresh, "connection"), lit(""))), r"\s*,\s*"
    )
    fresh_names = array_except(
        transform(fresh, lambda header: lower(header["name"])), connection_options
    )
    updated_names = F.filter(
        fresh_names, lambda name: ~name.isin(*CONNECTION_HEADERS, *PAYLOAD_HEADERS)
    )

    def merge(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(names, lower(header["name"]))

        return concat(
            F.filter(stored, lambda header: ~is_updated(header)),
            F.filter(fresh, is_updated),
        )

    # Passing the names through a lambda evaluates them once instead of once per header.
    return transform(array(updated_names), merge)[0]


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Add ``original``, the timestamp and id of the latest earlier full capture of the same ``canonical_url``."""
    has_url_and_time = isnotnull("canonical_url") & isnotnull("captured_at")
    keyed = captures.withColumn("page", coalesce("canonical_url", lit("")))
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    order_cols = ["captured_at", "is_full", "record_id"]
    blocks = with_balanced_blocks(keyed, ["page", *order_cols])
    latest = with_running_maxima(
        blocks,
        ["page"],
        order_cols,
        original=when(has_url_and_time & col("is_full"), _capture_version()),
    )
    return latest.drop("page")


def _join_originals(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to its deduplicated ``original`` response, salting hot keys by block.

    An original with revisits in several blocks is replicated to each of them. Blocks are ranges, so there
    is at most one such original per block boundary, and the list is small enough to broadcast.
    """
    blocks_by_original = (
        revisits.filter("original IS NOT NULL")
        .groupBy("original")
        .agg(collect_set("block").alias("blocks"))
    )
    hot_keys = broadcast(blocks_by_original.filter("size(blocks) > 1"))
    salt = expr("if(original IS NULL OR blocks IS NOT NULL, block, -1)")
    replicated = responses.join(hot_keys, "original", "left").withColumn(
        "lane", expr("explode(nvl(blocks, array(-1)))")
    )
    row_number = F.row_number().over(
        Window.partitionBy("original", "lane").orderBy("stored", "payload")
    )
    deduplicated = (
        replicated.withColumn("number", row_number).filter("number = 1").drop("blocks")
    )
    salted_revisits = revisits.join(hot_keys, "original", "left").withColumn(
        "lane", salt
    )
    return salted_revisits.join(
        deduplicated.hint("merge"), ["original", "lane"], "left"
    )


def _capture_version() -> Column:
    return struct("captured_at", "record_id")


def _validation_outcome() -> Column:
    """Compute the ``outcome``. A strong ETag only matches a strong stored ETag; a weak one matches either kind."""
    fresh_etag = header_value("fresh", "etag")
    stored_etag = header_value("stored", "etag")
    etag_matches = (fresh_etag == stored_etag) | (
        fresh_etag == concat(lit("W/"), stored_etag)
    )
    date_matches = header_value("fresh", "last-modified") == header_value(
        "stored", "last-modified"
    )
    validators_match = coalesce(etag_matches, date_matches)
    return (
        when(isnotnull("error"), "damaged_file")
        .when(isnull("original"), "no_original")
        .when(validators_match, "validated")
        .when(~validators_match, "mismatch")
        .otherwise("unvalidated")
    )
