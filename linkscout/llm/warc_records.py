"""Byte-level serialization and recovery of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELDS = re.compile(rb"(?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+\r\n")
_MEMBER_OR_VERSION = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_LENGTH = re.compile("[0-9]{1,18}")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 1 << 14


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation; the message names the failed check."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record with its length and block digest, omitting null fields."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def gzip_member(content: bytes, level: int = zlib.Z_DEFAULT_COMPRESSION) -> bytes:
    """Compress ``content`` into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def salvage_records(
    data: bytes, max_member_bytes: int, nested: bool = False
) -> Iterator[dict]:
    """Yield each valid record and each corrupt byte range, with its ``offset`` and ``length``.

    Lengths in corrupt data are unreliable, so after a failure the scan resumes at the next byte and
    resynchronizes on the next gzip member or version line that passes all checks. A corrupt range
    reports its first error in ``problem``. Entries inside a gzip member get that member's offset
    and length.
    """
    resync_pattern = _VERSION if nested else _MEMBER_OR_VERSION
    offset, gap = 0, None
    while offset < len(data):
        try:
            if not nested and data.startswith(_GZIP_MAGIC, offset):
                content, end = _inflate(data, offset, max_member_bytes)
                entries = salvage_records(content, max_member_bytes, nested=True)
            else:
                record, end = _parse_record(data, offset)
                entries = [record]
        except CorruptRecordError as error:
            gap = gap or {"offset": offset, "problem": str(error)}
            match = resync_pattern.search(data, offset + 1)
            offset = match.start() if match else len(data)
            continue
        if gap:
            yield {**gap, "length": offset - gap["offset"]}
        for entry in entries:
            yield {**entry, "offset": offset, "length": end - offset}
        offset, gap = end, None
    if gap:
        yield {**gap, "length": offset - gap["offset"]}


def _inflate(data: bytes, start: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress and verify the gzip member at ``start``; return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    for offset in range(start, len(data), _INFLATE_STEP):
        chunk = data[offset : offset + _INFLATE_STEP]
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        size += len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("oversized_member")
        if decompressor.eof:
            return b"".join(parts), offset + len(chunk) - len(decompressor.unused_data)
    raise CorruptRecordError("truncated")


def _parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Parse the uncompressed record at ``start`` and return it with its end offset."""
    version = _VERSION.match(data, start)
    if not version:
        raise CorruptRecordError("no_version_line")
    header = _FIELDS.match(data, version.end())
    if not header:
        raise CorruptRecordError("bad_header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[0].decode(errors="replace")).split(
        "\r\n"
    )[:-2]
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if _REQUIRED_FIELDS - fields.keys() or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    end = header.end() + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise CorruptRecordError(
            "bad_length" if end + len(_BLANK_LINE) <= len(data) else "truncated"
        )

    payload = block = data[header.end() : end]
    _verify_digest(block, fields.get("warc-block-digest", ""), "bad_block_digest")
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if fields["warc-type"] == "revisit":
        return {"fields": fields}, end + len(_BLANK_LINE)
    digest = sha1_base32(payload)
    # Prefer the block digest: it covers the payload, and WARC writers define the payload differently.
    if "warc-block-digest" not in fields:
        _verify_digest(
            payload, fields.get("warc-payload-digest", ""), "bad_payload_digest"
        )
    return {"fields": fields, "payload": payload, "payload_digest": digest}, end + len(
        _BLANK_LINE
    )


def _verify_digest(content: bytes, digest_header: str, error_code: str) -> None:
    """Verify a Base32 or hex digest, skipping missing digests and unsupported algorithms."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise CorruptRecordError(error_code)
