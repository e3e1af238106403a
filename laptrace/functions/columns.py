"""Column expressions shared by the jobs. All run on the JVM, inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space, tabs and newlines included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def utrim(col: Column | str) -> Column:
    """Trim Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)" + _EDGE_SPACE, "")


def le_int32(binary: Column | str, offset: int) -> Column:
    """Signed little-endian int32 at ``offset`` (0-based) of a binary column."""
    b = F.col(binary) if isinstance(binary, str) else binary
    h = F.hex(F.substring(b, offset + 1, 4))
    be = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    u = F.conv(be, 16, 10).cast("bigint")
    return F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u).cast("int")


def be_uint32(binary: Column | str, offset: int) -> Column:
    """Unsigned big-endian uint32 at ``offset`` (0-based), as bigint."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.conv(F.hex(F.substring(b, offset + 1, 4)), 16, 10).cast("bigint")


def be_uint32_bytes(value: Column | str) -> Column:
    """Four big-endian bytes of a non-negative integer below 2**32."""
    v = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(v.cast("bigint")), 8, "0"))


def name_uuid(*parts: Column | str) -> Column:
    """A deterministic name-based UUID (SHA-1, version 5 layout) of the parts.

    Task retries and re-runs give the same id, unlike a random UUID.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha1(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    variant_nibble = (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 8
    variant = F.lower(F.conv(variant_nibble.cast("string"), 10, 16))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def window_start_ms(ms: Column | str, length_ms: int) -> Column:
    """Start of the epoch-aligned window of ``length_ms`` holding ``ms``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(length_ms))


def utc_parts(ts: Column) -> list[Column]:
    """UTC year, month, day and hour of a timestamp (session time zone is UTC)."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour")]


def epoch_ms(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)
