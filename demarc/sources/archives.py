"""Reader for ZIP archive members, which are streamed in chunks rather than extracted to disk or fully buffered.

An archive's central directory stores each member's offset. For a large standalone archive, one task reads only that
directory and partitions the members across other tasks, which read only the byte ranges of their assigned members.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import count, pairwise
from operator import itemgetter
from typing import IO, TypedDict
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import numpy as np
from pyspark.sql import DataFrame

from demarc.kernels.ragged import iter_bounded_slices
from demarc.sources.decoding import DecodeResult, DecodeStep, decode_files
from demarc.sources.ranges import FileBytes

CHUNK_BYTES = 4 << 20
CHUNKS_PER_TASK = 16
MEMBER_TYPE = "struct<number:long,name:string,stored_name:string,offset:long,method:int,packed:long,size:long,crc:long>"

# ZIP local file header: signature, flags, file name length and extra field length.
_LOCAL_HEADER = "<4s2xH18x2H"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_IS_ENCRYPTED, _HAS_UTF8_NAME = 0x1, 0x800
# Opening a member takes about as long as decompressing this many bytes.
_OPEN_COST_BYTES = 1 << 14


class Member(TypedDict):
    """A central directory entry, matching the ``MEMBER_TYPE`` schema."""

    number: int
    name: str
    stored_name: str
    offset: int
    method: int
    packed: int
    size: int
    crc: int


def expand_archives(
    archives: DataFrame, member_glob: str = "*", chunk_bytes: int = CHUNK_BYTES
) -> DecodeResult:
    """Extract the members whose paths match ``member_glob``, returning one row per chunk.

    Columns are ``file_id``, ``member_no``, ``member``, ``chunk_no`` (1-based) and ``content``. A member's last chunk,
    which may be empty, also has the member's ``n_bytes`` and ``sha256``. ``member_no`` is the 1-based position in
    the central directory, counting directory entries.
    """
    return decode_files(
        archives,
        partial(_partition_members, member_glob=member_glob, chunk_bytes=chunk_bytes),
        "member_no bigint, member string, chunk_no bigint, content binary, n_bytes bigint, sha256 string",
        [
            DecodeStep(
                "_members",
                f"array<{MEMBER_TYPE}>",
                partial(_extract_members, chunk_bytes=chunk_bytes),
            )
        ],
    )


def list_members(file: FileBytes) -> list[Member]:
    """List the files in an archive, reading only its central directory."""
    with ZipFile(file.open()) as archive:
        members = [
            Member(
                number=member_no,
                name=entry.filename,
                stored_name=entry.orig_filename,
                offset=entry.header_offset,
                method=entry.compress_type,
                packed=entry.compress_size,
                size=entry.file_size,
                crc=entry.CRC,
            )
            for member_no, entry in enumerate(archive.infolist(), 1)
            if not entry.filename.endswith("/")
        ]
    if any(
        a["offset"] + a["packed"] > b["offset"]
        for a, b in pairwise(sorted(members, key=itemgetter("offset")))
    ):
        raise BadZipFile("Members overlap.")
    return members


def open_member(file: FileBytes, member: Member) -> IO[bytes]:
    """Open a member as a decompressed stream, reading only its byte range. The CRC is verified at EOF."""
    header = file.open(member["offset"], struct.calcsize(_LOCAL_HEADER)).read()
    signature, flags, name_size, extra_size = struct.unpack(_LOCAL_HEADER, header)
    name = file.open(member["offset"] + len(header), name_size).read()
    encoding = "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
    if signature != _LOCAL_SIGNATURE or name.decode(encoding) != member["stored_name"]:
        raise BadZipFile(f"{member['name']} is not where the directory says.")
    if flags & _IS_ENCRYPTED:
        raise BadZipFile(f"{member['name']} is encrypted.")
    entry = ZipInfo(member["name"])
    entry.compress_type, entry.CRC = member["method"], member["crc"]
    entry.compress_size, entry.file_size = member["packed"], member["size"]
    return ZipExtFile(
        file.open(
            member["offset"] + len(header) + name_size + extra_size, member["packed"]
        ),
        "r",
        entry,
    )


def _partition_members(
    file: FileBytes, member_glob: str, chunk_bytes: int
) -> Iterator[dict]:
    members = [
        member
        for member in list_members(file)
        if fnmatchcase(member["name"], member_glob)
    ]
    if file.location is None:
        return _extract_members(file, members, chunk_bytes)
    costs = np.array(
        [member["size"] + _OPEN_COST_BYTES for member in members], np.int64
    )
    return (
        {"_members": [members[split]]}
        for split in iter_bounded_slices(costs, CHUNKS_PER_TASK * chunk_bytes)
    )


def _extract_members(
    file: FileBytes, members: list[Member], chunk_bytes: int
) -> Iterator[dict]:
    for member in members:
        for chunk in _read_chunks(open_member(file, member), chunk_bytes):
            yield {"member_no": [member["number"]], "member": [member["name"]]} | chunk


def _read_chunks(stream: IO[bytes], chunk_bytes: int) -> Iterator[dict]:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk_no in count(1):
        content = stream.read(chunk_bytes)
        digest.update(content)
        n_bytes += len(content)
        chunk = {"chunk_no": [chunk_no], "content": [content]}
        if len(content) < chunk_bytes:
            yield chunk | {"n_bytes": [n_bytes], "sha256": [digest.hexdigest()]}
            return
        yield chunk
