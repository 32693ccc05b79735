"""Read, write, parse and build WARC records (ISO 28500) stored in a binary column."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    get,
    lit,
    lower,
    lpad,
    overlay,
    regexp_replace,
    sha1,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from latemile.llm.batches import CHUNK_BYTES, map_chunks
from latemile.shipping import ship_library
from latemile.sources.files import Location

LINE_END = "\r\n"
_BLANK_LINE = 2 * LINE_END
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s*$")
_FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "fault": pa.string(),
    }
)
# Spark's base 32 alphabet, and the RFC 4648 alphabet used for WARC digests.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into the columns file, offset (uncompressed), record and fault.

    Each task holds one file in memory, conventionally at most 1 GB, and decompresses it record by record. Corrupt data
    yields a row with a `fault` instead of a record, and reading resumes at the next record if decompression allows.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record, error in _split_records(content.as_py()):
                    rows.append(
                        {
                            "file": file_path,
                            "offset": offset,
                            "record": record,
                            "fault": error,
                        }
                    )
                    buffered_bytes += len(record or error)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, from_arrow_schema(_FILE_SCHEMA))


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, as one `.warc.gz` file per task, or `.warc` for "none".

    Each record is a separate gzip member, as the standard recommends, so readers can seek to and decompress it alone.
    """
    if compression not in ("gzip", "none"):
        raise ValueError('The compression must be "gzip" or "none".')
    df = records.select("record").dropna()
    separator = _BLANK_LINE
    extension = ".warc"
    if compression == "gzip":
        df = map_chunks(df, _compress_records, "record binary", content="record")
        separator = "\0"
        extension = ".warc.gz"
    # The text writer outputs string bytes unchanged and appends the separator to each row.
    stripped_record = substring("record", 1, F.length("record") - len(separator)).cast(
        "string"
    )
    df.select(stripped_record).write.text(
        output_dir, compression="none", lineSep=separator
    )
    output_location = Location(records.sparkSession, output_dir)
    for name in output_location.names():
        if name.endswith(".txt"):
            output_location.rename_entry(name, name.removesuffix(".txt") + extension)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record from header fields and a binary block, adding Content-Length. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), translate(value, LINE_END, "  "))
        for name, value in fields.items()
    ]
    content_length = concat(lit("Content-Length: "), F.length(block))
    header = concat_ws(LINE_END, lit("WARC/1.1"), *lines, content_length, lit(LINE_END))
    return concat(header.cast("binary"), block, lit(_BLANK_LINE.encode()))


def extract_header(message: Column) -> Column:
    """Return the bytes before the first blank line of a WARC record or HTTP message."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def extract_body(
    message: Column, header: Column, length: Column | None = None
) -> Column:
    """Return the bytes after the header and its blank line, limited to `length` if given."""
    return substring(
        message,
        F.length(header) + len(_BLANK_LINE) + 1,
        F.length(message) if length is None else length,
    )


def start_line(header: Column) -> Column:
    return substring_index(_decode_header(header), LINE_END, 1)


def parse_header_fields(header: Column) -> Column:
    """Parse fields after the start line into (name, value), keeping order and duplicates. Folded lines are joined."""
    lines = split(regexp_replace(_decode_header(header), r"\r\n[ \t]+", " "), LINE_END)
    pairs = transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: split(line, ":", 2),
    )
    return transform(
        pairs,
        lambda pair: struct(
            pair[0].alias("name"), btrim(pair[1], lit(" \t")).alias("value")
        ),
    )


def get_header_value(fields: Column, name: str) -> Column:
    """Return the first value of the field `name` (case-insensitive), or null if it is missing."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def format_sha1_digest(hex_digest: Column) -> Column:
    """Format a SHA-1 digest for WARC as `sha1:` plus base 32. Every ten hex digits map to eight base 32 digits."""
    groups = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return concat(
        lit("sha1:"),
        translate(concat(*groups), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET),
    )


def record_id(name: Column) -> Column:
    """Build a record id from the UUIDv5 of `name` in the URL namespace, so that task retries produce the same ids."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(
        substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _decode_header(header: Column) -> Column:
    """Decode a header as UTF-8, falling back to Latin-1 for older servers."""
    return coalesce(
        try_validate_utf8(header.cast("string")), decode(header, "ISO-8859-1")
    )


def _compress_records(chunk: pa.RecordBatch) -> dict:
    """Gzip each record, ensuring that the result ends in a zero byte.

    A gzip member ends in the high byte of its uncompressed size, zero below 16 MiB. If nonzero, append an empty member.
    """
    members = (
        gzip.compress(record, compresslevel=6, mtime=0)
        for record in chunk["record"].to_pylist()
    )
    return {
        "record": [
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        ]
    }


def _split_records(content: bytes) -> Iterator[tuple[int, bytes | None, str | None]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    offset, in_sync = 0, True
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/1."):
                record = _read_record(stream, line)
                in_sync = record is not None
                yield offset, record, None if in_sync else "incomplete_record"
            elif line.strip() and in_sync:
                in_sync = False
                yield offset, None, "stray_bytes"
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None, "broken_compression"


def _read_record(stream: BinaryIO, first_line: bytes) -> bytes | None:
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    if length_match and len(block := stream.read(int(length_match[1]))) == int(
        length_match[1]
    ):
        return header + block + _BLANK_LINE.encode()
    return None
