"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

OK = "ok"
READ_BYTES = 2**14
PIECE_BYTES = 2**16
MAX_HEADER_BYTES = 2**22
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record at byte ``offset`` of an archive. Header names are lowercased.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the payload, or read from the headers
    for a revisit.
    """

    offset: int
    status: str
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


class _GzipMemberReader:
    """Streaming decompressor for one gzip member. ``pending`` holds compressed bytes read but not yet consumed."""

    def __init__(self, archive: BinaryIO, pending: bytes) -> None:
        self.pending = pending
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._ahead = b""

    def read(self, limit: int) -> bytes:
        """Read up to ``limit`` bytes; empty only at the end of the member. Raises EOFError if it is truncated."""
        inflater = self._inflater
        while not self._ahead and not inflater.eof:
            compressed = self.pending or self._archive.read(READ_BYTES)
            self._ahead = inflater.decompress(compressed, PIECE_BYTES)
            self.pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            if not (compressed or self._ahead or inflater.eof):
                raise EOFError
        chunk, self._ahead = self._ahead[:limit], self._ahead[limit:]
        return chunk

    def pieces(self, length: int) -> Iterator[bytes]:
        """Yield the next ``length`` bytes in chunks, stopping early if the member ends."""
        while length and (chunk := self.read(length)):
            length -= len(chunk)
            yield chunk

    def head(self, limit: int) -> bytes:
        """Read the header section, including the terminating blank line, up to ``limit`` bytes."""
        head = b""
        for chunk in self.pieces(limit):
            head, blank_line, rest = (head + chunk).partition(_BLANK_LINE)
            if blank_line:
                self._ahead = rest + self._ahead
                return head + blank_line
        return head

    def finish(self) -> None:
        """Drain the member so that its checksum is verified."""
        while self.read(PIECE_BYTES):
            pass


class _Digest:
    """Incremental SHA-256 hasher that also verifies a declared digest such as ``sha1:<base32>``."""

    def __init__(self, declared_digest: str | None) -> None:
        self.algorithm, _, self.stated = (
            (declared_digest or "").lower().replace("-", "").partition(":")
        )
        self._hashes = {
            name: hashlib.new(name)
            for name in {"sha256", self.algorithm}
            if name in _DIGEST_ALGORITHMS
        }
        self.size = 0

    def update(self, chunk: bytes) -> None:
        self.size += len(chunk)
        for hasher in self._hashes.values():
            hasher.update(chunk)

    def sha256(self) -> str:
        return self._hashes["sha256"].hexdigest()

    def is_wrong(self) -> bool:
        """Return True if the declared digest matches in neither hex nor base32. Unknown algorithms return False."""
        if self.algorithm not in self._hashes:
            return False
        actual = self._hashes[self.algorithm].digest()
        expected = self.stated.rstrip("=")
        return expected != actual.hex() and expected != base64.b32encode(
            actual
        ).decode().lower().rstrip("=")


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block's length and digest and omitting None-valued headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    return zlib.compress(
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def read_records(archive: BinaryIO, *, keep_payloads: bool = True) -> Iterator[Record]:
    """Read an archive sequentially. Without ``keep_payloads``, memory use is bounded regardless of record size.

    A record's status is "ok" or an error code: "corrupt_gzip", "truncated", "bad_header" (also used for headers over
    4 MiB), "bad_length", "bad_block_digest" or "bad_payload_digest". Reading resumes at the next gzip member.
    """
    offset, pending = 0, b""
    while pending := pending or archive.read(READ_BYTES):
        member = _GzipMemberReader(archive, pending)
        try:
            record = _parse_record(offset, member, keep_payloads)
            member.finish()
        except (EOFError, zlib.error) as error:
            record = Record(
                offset, "truncated" if isinstance(error, EOFError) else "corrupt_gzip"
            )
            offset, pending = _find_next_member(archive, offset + 1)
        else:
            offset, pending = archive.tell() - len(member.pending), member.pending
        yield record


def _find_next_member(archive: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan for the next gzip magic number and return its offset and the bytes already read from there."""
    archive.seek(offset)
    overlap = b""
    while chunk := archive.read(READ_BYTES):
        window = overlap + chunk
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + index, window[index:]
        overlap = window[1 - len(_GZIP_MAGIC) :]
        offset += len(window) - len(overlap)
    return offset, b""


def _parse_record(offset: int, member: _GzipMemberReader, keep_payload: bool) -> Record:
    head = member.head(MAX_HEADER_BYTES)
    headers = _parse_headers(head)
    length = parse_int64(headers.get("content-length"))
    if (
        not head.startswith(b"WARC/")
        or len(head) == MAX_HEADER_BYTES
        or length is None
        or length < 0
    ):
        return Record(offset, "bad_header")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = member.head(min(length, MAX_HEADER_BYTES)) if is_http else b""
    if len(http_head) == MAX_HEADER_BYTES:
        return Record(offset, "bad_header", headers)

    block_hash = _Digest(headers.get("warc-block-digest"))
    payload_hash = _Digest(headers.get("warc-payload-digest"))
    chunks = []
    block_hash.update(http_head)
    for chunk in member.pieces(length - len(http_head)):
        block_hash.update(chunk)
        payload_hash.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if b"".join(member.pieces(len(_BLANK_LINE) + 1)) != _BLANK_LINE:
        return Record(offset, "bad_length", headers)

    status = "bad_block_digest" if block_hash.is_wrong() else OK
    http_headers = _parse_headers(http_head)
    if headers.get("warc-type") == "revisit":
        digest = (
            payload_hash.stated
            if payload_hash.algorithm == "sha256" and len(payload_hash.stated) == 64
            else None
        )
        return Record(
            offset,
            status,
            headers,
            http_headers,
            parse_int64(http_headers.get("content-length")),
            digest,
        )
    if status == OK and payload_hash.is_wrong():
        status = "bad_payload_digest"
    content = b"".join(chunks) if keep_payload else None
    return Record(
        offset,
        status,
        headers,
        http_headers,
        payload_hash.size,
        payload_hash.sha256(),
        content,
    )


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    digits = (value or "").removeprefix("-")
    return (
        int(value)
        if digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(value) < 2**63
        else None
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the ``name: value`` headers after the start line, unfolding indented continuation lines."""
    lines = (
        head.rstrip()
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
