"""User-key expressions: GUID validation and seeded, layout-independent hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 8-4-4-4-12 hexadecimal GUID form, either case.
GUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
GUID_FULL = f"^{GUID_PATTERN}$"
LOWER_GUID_FULL = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# White space stripped around uploaded cohort lines: space, tab, CR, LF.
KEY_TRIM = " \t\r\n"


def trim_key(line: Column) -> Column:
    """Strip surrounding white space from an uploaded key line."""
    return F.trim(line, F.lit(KEY_TRIM))


def is_guid(value: Column) -> Column:
    """True when the value has the 8-4-4-4-12 hex GUID form; case is not changed."""
    return F.coalesce(value.rlike(GUID_FULL), F.lit(False))


def seeded_md5(seed: int | str, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...``; the same on any cluster layout."""
    pieces: list[Column] = [F.lit(f"{seed}")]
    for part in parts:
        pieces.append(F.lit(":"))
        pieces.append(F.col(part) if isinstance(part, str) else part)
    return F.md5(F.concat(*pieces))


def md5_fraction(digest: Column) -> Column:
    """First 8 hex digits of a digest as an unsigned number over 16^8, in [0, 1)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(16 ** 8))
