"""Find the members of a ZIP package by reading its directory only."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member's name, and where its bytes lie if ``stored`` uncompressed."""

    name: str
    start: int
    size: int
    stored: bool


def members(read: Callable[[int, int], bytes], size: int) -> list[Member]:
    """Members of the package of ``size`` bytes; ``read(start, length)`` gets
    a range of it.  Raises ValueError where it has no directory."""
    tail_start = max(0, size - 22 - FULL16)
    tail = read(tail_start, size - tail_start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<10xHII2x", tail[at : at + 22])
    if FULL16 == count or FULL32 in (length, start):
        locator = tail[at - 20 : at] if at >= 20 else b""
        if locator[:4] == LOCATOR64:
            (end64,) = struct.unpack("<8xQ4x", locator)
            record = read(end64, 56)
            if record[:4] != END64:
                raise ValueError("broken ZIP64 directory")
            count, length, start = struct.unpack("<32xQQQ", record)
    directory, at, found = read(start, length), 0, []
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("broken ZIP directory")
        method, packed, full, name, extra, comment, local = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        names = directory[at + 46 : at + 46 + name].decode()
        extras = directory[at + 46 + name : at + 46 + name + extra]
        packed, local = _wide(extras, full, packed, local)
        header = read(local, 30)
        if header[:4] != LOCAL:
            raise ValueError(f"no local header of {names}")
        skip = sum(struct.unpack("<26xHH", header))
        found.append(Member(names, local + 30 + skip, packed, method == 0))
        at += 46 + name + extra + comment
    return found


def _wide(extras: bytes, full: int, packed: int, local: int) -> tuple[int, int]:
    """Packed size and header offset, from the ZIP64 field where they are there."""
    at = 0
    while at + 4 <= len(extras):
        kind, length = struct.unpack("<HH", extras[at : at + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{length // 8}Q", extras[at + 4 : at + 4 + length // 8 * 8]))
            if full == FULL32:
                next(values)
            return next(values) if packed == FULL32 else packed, next(values) if local == FULL32 else local
        at += 4 + length
    return packed, local
