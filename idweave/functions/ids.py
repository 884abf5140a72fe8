"""Identifier expressions: split, validate and canonicalise ids, and build binary keys.

A vertex is the text ``<id>:<space>``; the space is the text after the last
colon, since string ids may contain colons.  Each id space has a text format
(see the ``id_spaces`` registry) that fixes how an id is validated, how it is
printed canonically and how it is packed into a binary key:

    key = prefix (4 bytes) + space code (2 bytes) + body

Keys compare as unsigned bytes.  Everything here is a Spark Column expression,
so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the id space registry.
UUID = "uuid"
BARE_UUID = "bare_uuid"
HEX = "hex"
STRING = "string"
LONG = "long"
HASHED_LONG = "hashed_long"
POSITIVE_LONG = "positive_long"

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
BARE_UUID_PATTERN = r"^[0-9a-fA-F]{32}\z"
HEX_PATTERN = r"^(?:[0-9a-fA-F]{2})+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
LONG_MAX = 9223372036854775807

# Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def java_trim(col) -> Column:
    """Trim leading and trailing characters with code points up to U+0020."""
    return F.regexp_replace(_c(col), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def vertex_space(col) -> Column:
    """Text after the last colon of a vertex ('' when there is no colon)."""
    return F.regexp_extract(_c(col), r"(?s):([^:]*)\z", 1)


def vertex_id(col) -> Column:
    """Text before the last colon of a vertex ('' when there is no colon)."""
    return F.regexp_extract(_c(col), r"(?s)^(.*):[^:]*\z", 1)


def has_space(col) -> Column:
    return _c(col).contains(":")


def make_vertex(id_col, space) -> Column:
    """``<id>:<space>``; ``space`` is a literal space name or a Column."""
    space_col = F.lit(space) if isinstance(space, str) else space
    return F.concat(_c(id_col), F.lit(":"), space_col)


def is_uuid(col) -> Column:
    return F.coalesce(_c(col).rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(col) -> Column:
    """Lower-cased 8-4-4-4-12 UUID, or null when the text is not one."""
    return F.when(_c(col).rlike(UUID_PATTERN), F.lower(_c(col)))


def canonical_decimal(col) -> Column:
    """Digits only, at most 2^63-1, with leading zeros dropped; else null."""
    c = _c(col)
    ok = c.rlike(DIGITS_PATTERN)
    in_range = c.try_cast("decimal(38,0)") <= F.lit(LONG_MAX).cast("decimal(38,0)")
    return F.when(ok & in_range, F.regexp_replace(c, r"^0+(?=[0-9])", ""))


def canonical_id(id_col, format_col) -> Column:
    """Canonical text of ``id_col`` under the format in ``format_col``, or null if invalid."""
    i, f = _c(id_col), _c(format_col)
    return (
        F.when(f == UUID, F.when(i.rlike(UUID_PATTERN), F.lower(i)))
        .when(f == BARE_UUID, F.when(i.rlike(BARE_UUID_PATTERN), F.lower(i)))
        .when(f == HEX, F.when(i.rlike(HEX_PATTERN), F.lower(i)))
        .when(f.isin(LONG, HASHED_LONG, POSITIVE_LONG), canonical_decimal(i))
        .when(f == STRING, i)
    )


def _hex8(col) -> Column:
    return F.lpad(F.lower(F.hex(_c(col))), 8, "0")


def java_string_hash(col) -> Column:
    """Java's ``String.hashCode`` of the text, as an unsigned 32-bit value (bigint).

    The text is encoded as UTF-16 code units, exactly as Java hashes it, and
    folded with ``h = h * 31 + unit`` modulo 2^32.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_c(col), "UTF-16BE")), F.lit("(....)"), 1)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
    )


def signed_int32(col) -> Column:
    c = _c(col)
    return F.when(c >= 2147483648, c - 4294967296).otherwise(c)


def key_body_hex(id_col, format_col) -> Column:
    """Hex of the key body for a canonical id."""
    i, f = _c(id_col), _c(format_col)
    low_bytes = F.regexp_replace(F.lower(F.hex(F.encode(i, "UTF-16BE"))), r"(?s)(..)(..)", "$2")
    return (
        F.when(f == UUID, F.regexp_replace(F.lower(i), "-", ""))
        .when(f.isin(BARE_UUID, HEX), F.lower(i))
        .when(f.isin(LONG, HASHED_LONG), F.lpad(F.lower(F.hex(i.try_cast("bigint"))), 16, "0"))
        .when(f == POSITIVE_LONG, F.lpad(F.lower(F.hex(F.shiftleft(i.try_cast("bigint"), 1))), 16, "0"))
        .when(f == STRING, low_bytes)
    )


def key_prefix_hex(id_col, format_col, body_hex) -> Column:
    """Hex of the 4-byte key prefix; 00000000 and 80000000 become 7fffffff."""
    i, f, body = _c(id_col), _c(format_col), _c(body_hex)
    # Callers pass column references, so the pieces below are evaluated once.
    raw = (
        F.when(f.isin(UUID, BARE_UUID, LONG, POSITIVE_LONG), F.substring(body, 1, 8))
        .when(f == HEX, _hex8(F.crc32(F.unhex(body))))
        .when(f.isin(STRING, HASHED_LONG), _hex8(java_string_hash(i)))
    )
    return F.when(raw.isin("00000000", "80000000"), F.lit("7fffffff")).otherwise(raw)


def key_hex(id_col, format_col, code_col) -> Column:
    """Lower-case hex of the binary key of a canonical id in a registered space."""
    body = key_body_hex(id_col, format_col)
    prefix = key_prefix_hex(id_col, format_col, body)
    code = F.lpad(F.lower(F.hex(_c(code_col).bitwiseAND(0xFFFF))), 4, "0")
    return F.concat(prefix, code, body)


def key_bucket(key_hex_col, n: int) -> Column:
    """Range bucket of a key: its unsigned 4-byte prefix divided into ``n`` equal ranges."""
    prefix = F.conv(F.substring(_c(key_hex_col), 1, 8), 16, 10).cast("bigint")
    unit = 4294967295 // n
    return F.least(F.floor(prefix / F.lit(unit)), F.lit(n - 1)).cast("int")


def decode_key_body(body_hex, format_col) -> Column:
    """Canonical id text from a key body, by format; null when the body does not fit."""
    b, f = F.lower(_c(body_hex)), _c(format_col)
    unsigned = F.conv(b, 16, 10).cast("decimal(20,0)")
    signed = F.when(unsigned >= F.lit(str(2**63)).cast("decimal(20,0)"), unsigned - F.lit(str(2**64)).cast("decimal(21,0)")).otherwise(unsigned)
    dashed = F.concat_ws(
        "-",
        F.substring(b, 1, 8),
        F.substring(b, 9, 4),
        F.substring(b, 13, 4),
        F.substring(b, 17, 4),
        F.substring(b, 21, 12),
    )
    return (
        F.when((f == UUID) & (F.length(b) == 32), dashed)
        .when((f == BARE_UUID) & (F.length(b) == 32), b)
        .when((f == HEX) & (F.length(b) > 0), b)
        .when((f == POSITIVE_LONG) & (F.length(b) == 16), F.floor(unsigned / 2).cast("decimal(20,0)").cast("string"))
        .when(f.isin(LONG, HASHED_LONG) & (F.length(b) == 16), signed.cast("decimal(20,0)").cast("string"))
        .when(f == STRING, F.decode(F.unhex(b), "ISO-8859-1"))
    )
