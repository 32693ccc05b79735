"""Extract the readable text, title and links from an HTTP payload."""

import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

MAX_DECOMPRESSED_BYTES = 256 * 2**20

# The markup patterns also terminate at the end of the input, so unclosed markup is not rescanned repeatedly.
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\Z)"""
_INVISIBLE_MARKUP = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?=[\s>])[^>]*+>?(.*?)(?:</\1\s*>|\Z))"
)
_TAG = re.compile(rf"<(/?[A-Za-z][^\s/>]*+|[!?])({_TAG_REST})")
_HREF = re.compile(r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)(?:;[^\r\n]*)?\r\n")
# HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li
    main nav ol option p pre section table td th tr ul""".split()
)


class Page(NamedTuple):
    text: str | None = None
    title: str | None = None
    links: list[str] | None = None
    fault: str | None = None


def read_page(
    payload: bytes,
    content_type: str | None,
    transfer_encoding: str | None,
    encoding: str | None,
) -> Page:
    """Dechunk, decompress and decode the payload, then strip any markup. A missing content type defaults to HTML."""
    media_type = (content_type or "text/html").partition(";")[0].strip().lower()
    if not media_type.startswith("text/") and "html" not in media_type:
        return Page(fault="not_text")
    if "chunked" in (transfer_encoding or "").lower():
        payload = _dechunk(payload)
    if (encoding or "identity").lower() != "identity":
        if (payload := _decompress(payload)) is None:
            return Page(fault="unreadable_encoding")
        if len(payload) > MAX_DECOMPRESSED_BYTES:
            return Page(fault="too_large")
    source = _decode_payload(payload, content_type or "")
    return parse_html(source) if "html" in media_type else Page(source)


def parse_html(source: str) -> Page:
    """Extract the visible text (one line per block element), the title and the unresolved link targets."""
    titles, links = [], []

    def strip_invisible(match: re.Match) -> str:
        if (match[1] or "").lower() == "title":
            titles.append(" ".join(html.unescape(match[2]).split()))
        return ""

    def strip_tag(match: re.Match) -> str:
        tag_name = match[1].lower()
        if tag_name == "a" and (href_match := _HREF.search(match[2])):
            links.append(html.unescape(href_match[href_match.lastindex]))
        return "\n" if tag_name.lstrip("/") in _BLOCK_TAGS else ""

    text = html.unescape(
        _TAG.sub(
            strip_tag, _INVISIBLE_MARKUP.sub(strip_invisible, source.replace("\n", " "))
        )
    )
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return Page("\n".join(filter(None, lines)), next(iter(titles), None), links)


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often store the dechunked body with the original header, so a payload without chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(payload, offset)) and int(size_match[1], 16):
        offset = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if size_match or chunks else payload


def _decompress(payload: bytes) -> bytes | None:
    """Decompress gzip, zlib or raw deflate data, or return None. Stops one byte past MAX_DECOMPRESSED_BYTES."""
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        with suppress(zlib.error):
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES + 1)
            if decompressor.eof or len(content) > MAX_DECOMPRESSED_BYTES:
                return content
    return None


def _decode_payload(payload: bytes, content_type: str) -> str:
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    with suppress(LookupError, UnicodeError):
        return (
            payload.decode(
                charset_match[1] if charset_match else "utf-8-sig", "replace"
            )
            .encode()
            .decode("utf-8-sig")
        )
    return payload.decode("utf-8-sig", "replace")
