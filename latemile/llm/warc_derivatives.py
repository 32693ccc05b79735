"""Derive linked metadata and plain-text records from WARC response records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    least,
    lit,
    lower,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from latemile.llm import warc
from latemile.llm.batches import map_chunks
from latemile.llm.documents import with_columns_once
from latemile.llm.page_text import read_page

_DERIVED_RECORD_TYPES = ("metadata", "conversion")
_DIGEST_HEADERS = {"block": "WARC-Block-Digest", "payload": "WARC-Payload-Digest"}
_PAGE_SCHEMA = (
    "page struct<text string, title string, links array<string>, fault string>"
)
_PAYLOAD_HEADERS = ("Content-Type", "Transfer-Encoding", "Content-Encoding")


def derive_records(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a metadata record and a conversion record for each response in the `record` column, without a shuffle.

    Both reference the response by id, URI and date. The metadata is JSON containing all of the response's WARC and HTTP
    headers in order, its computed digests and whether the declared ones match, and the page's title and links. It
    references the conversion record, which contains the page text and repeats the response's digests.

    Returns `passthrough_cols`, warc_type, record_id, refers_to, target_uri, source_payload_digest, block_digest and
    the new `record`. Other columns are ignored, as are passthrough columns that collide with these names.

    Null and non-response records are skipped. An empty payload produces empty text, and uncompressed payloads are never
    truncated. Missing headers are omitted, except the response id, which is then generated from the record's bytes.
    Ids are derived from the response id, so duplicate rows produce identical records. Empty input produces no rows.

    Some payloads produce only metadata, with the reason in `fault`: `not_text`, `unreadable_encoding` if decoding
    fails, or `too_large` if a compressed payload expands beyond `page_text.MAX_DECOMPRESSED_BYTES` (256 MiB).
    That limit prevents a decompression bomb from exhausting a task's memory.
    """
    responses = _parse_responses(
        records.select(struct(*passthrough_cols).alias("row"), "record")
    )
    pages = map_chunks(responses, _read_pages, _PAGE_SCHEMA, content="payload")
    pages = with_columns_once(
        pages,
        **{
            warc_type: warc.record_id(concat("refers_to", lit(f"#{warc_type}")))
            for warc_type in _DERIVED_RECORD_TYPES
        },
    )
    has_text = col("page.text").isNotNull()
    metadata = struct(
        "warc_headers",
        "status_line",
        "http_headers",
        "computed_digests",
        "digests_agree",
        "payload_bytes",
        "page.title",
        "page.links",
        "page.fault",
    )
    derived_records = array(
        _build_derived_record(
            "metadata",
            "application/json",
            to_json(metadata),
            when(has_text, col("conversion")),
        ),
        _build_derived_record(
            "conversion",
            "text/plain; charset=utf-8",
            col("page.text"),
            lit(None).cast("string"),
        ),
    )
    blocks = pages.select("row", "refers_to", "source", inline(derived_records)).where(
        col("block").isNotNull()
    )
    blocks = with_columns_once(blocks, sha1=F.sha1("block")).withColumn(
        "block_digest", warc.format_sha1_digest(col("sha1"))
    )
    header_cols = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "source.date",
        "WARC-Target-URI": "source.target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Source-Block-Digest": "source.block_digest",
        "WARC-Source-Payload-Digest": "source.payload_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    output_cols = {
        **{name: col(name) for name in ("warc_type", "record_id", "refers_to")},
        "target_uri": col("source.target_uri"),
        "source_payload_digest": col("source.payload_digest"),
        "block_digest": col("block_digest"),
        "record": warc.build_record(
            {name: col(column) for name, column in header_cols.items()}, col("block")
        ),
    }
    passthrough_exprs = (
        col("row")[name].alias(name)
        for name in passthrough_cols
        if name not in output_cols
    )
    return blocks.select(
        *passthrough_exprs, *(value.alias(name) for name, value in output_cols.items())
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse response records into their headers, digests and `payload`."""

    def get_warc_header(name: str) -> Column:
        return warc.get_header_value(col("warc_headers"), name)

    record, block = col("record"), col("block")
    parsed = with_columns_once(records, warc_head=warc.extract_header(record))
    parsed = with_columns_once(
        parsed, warc_headers=warc.parse_header_fields(col("warc_head"))
    )
    parsed = parsed.where(lower(get_warc_header("WARC-Type")) == "response")
    # Without a Content-Length, the block extends to the blank line that terminates the record.
    length = coalesce(
        get_warc_header("Content-Length").try_cast("int"),
        F.length(record) - F.length("warc_head") - 8,
    )
    parsed = with_columns_once(
        parsed,
        refers_to=coalesce(get_warc_header("WARC-Record-ID"), warc.record_id(record)),
        block=warc.extract_body(record, col("warc_head"), length),
    ).drop("record")
    parsed = with_columns_once(
        parsed,
        http_head=when(
            substring(block, 1, 5) == lit(b"HTTP/"), warc.extract_header(block)
        ),
    )
    parsed = with_columns_once(
        parsed,
        http_headers=warc.parse_header_fields(col("http_head")),
        payload=coalesce(warc.extract_body(block, col("http_head")), block),
    )
    parsed = with_columns_once(
        parsed, **{f"{part}_sha1": F.sha1(part) for part in _DIGEST_HEADERS}
    )
    computed_digests = {
        part: warc.format_sha1_digest(col(f"{part}_sha1")) for part in _DIGEST_HEADERS
    }
    block_matches, payload_matches = (
        _digest_matches(get_warc_header(name), part)
        for part, name in _DIGEST_HEADERS.items()
    )
    source = struct(
        get_warc_header("WARC-Date").alias("date"),
        get_warc_header("WARC-Target-URI").alias("target_uri"),
        *(
            coalesce(get_warc_header(name), computed_digests[part]).alias(
                f"{part}_digest"
            )
            for part, name in _DIGEST_HEADERS.items()
        ),
    )
    payload_headers = [
        warc.get_header_value(coalesce("http_headers", "warc_headers"), name)
        for name in _PAYLOAD_HEADERS
    ]
    return parsed.select(
        "row",
        "refers_to",
        source.alias("source"),
        "warc_headers",
        warc.start_line(col("http_head")).alias("status_line"),
        "http_headers",
        struct(
            *(digest.alias(part) for part, digest in computed_digests.items())
        ).alias("computed_digests"),
        least(block_matches, payload_matches).alias("digests_agree"),
        F.length("payload").alias("payload_bytes"),
        array(*payload_headers).alias("payload_fields"),
        "payload",
    )


def _digest_matches(declared_digest: Column, part: str) -> Column:
    """Return whether the declared digest matches column `part`, or null if it is missing or in an unknown format."""
    declared_digest = lower(declared_digest)
    sha1 = col(f"{part}_sha1")
    sha1_encodings = lower(warc.format_sha1_digest(sha1)), concat(lit("sha1:"), sha1)
    return when(
        declared_digest.startswith("sha1:"), declared_digest.isin(*sha1_encodings)
    ).when(
        declared_digest.rlike("^sha256:[0-9a-f]{64}$"),
        declared_digest.endswith(sha2(part, 256)),
    )


def _read_pages(chunk: pa.RecordBatch) -> dict:
    payloads = zip(chunk["payload"].to_pylist(), chunk["payload_fields"].to_pylist())
    return {"page": [read_page(payload, *headers) for payload, headers in payloads]}


def _build_derived_record(
    warc_type: str, content_type: str, content: Column, concurrent_to: Column
) -> Column:
    return struct(
        lit(warc_type).alias("warc_type"),
        col(warc_type).alias("record_id"),
        concurrent_to.alias("concurrent_to"),
        lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )
