"""Geohash decoding and great-circle distances, implemented with integer and floating-point SQL arithmetic."""

from __future__ import annotations

from demandcast.functions.sql import double, text

# The standard geohash alphabet, and the corresponding ordinary base-32 digits.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
BASE32 = "0123456789abcdefghijklmnopqrstuv"

CELL_LENGTH = 6
AREA_LENGTH = 4
CELL_BITS = 5 * CELL_LENGTH

# Characters beyond this length add more precision than a double can represent.
_SIGNIFICANT_LENGTH = 24


def is_geohash(value: str, length: int | None = CELL_LENGTH) -> str:
    """Check that the string is a geohash of the given length, or of any length if ``length`` is ``None``."""
    quantifier = "+" if length is None else f"{{{length}}}"
    pattern = rf"\A[{ALPHABET}]{quantifier}\z"
    return f"({value} RLIKE {text(pattern)})"


def validate_geohash(value: str, length: int | None = CELL_LENGTH) -> str:
    """Return a valid geohash unchanged. Malformed input fails the job."""
    error_expr = (
        f"raise_error(concat('Malformed geohash: ', coalesce({value}, 'NULL')))"
    )
    return f"if({is_geohash(value, length)}, {value}, {error_expr})"


def prefix(value: str, length: int) -> str:
    return f"substring({value}, 1, {length})"


def geohash_to_int(value: str, offset: int = 0) -> str:
    """Convert six characters starting at ``offset``, right-padded with zeros, to an order-preserving 30-bit integer."""
    digits = (
        f"rpad(substring({value}, {offset + 1}, {CELL_LENGTH}), {CELL_LENGTH}, '0')"
    )
    return f"bigint(conv(translate({digits}, '{ALPHABET}', '{BASE32}'), 32, 10))"


def _extract_even_bits(code: str) -> str:
    """Deinterleave bits 0, 2, 4, ... of a 30-bit integer by merging adjacent groups of 1, 2, 4 and 8 bits."""
    packed = f"({code} & {0x55555555})"
    for shift, mask in (
        (1, 0x33333333),
        (2, 0x0F0F0F0F),
        (4, 0x00FF00FF),
        (8, 0x0000FFFF),
    ):
        packed = f"(shiftright({packed} * {2**shift + 1}, {shift}) & {mask})"
    return packed


def _decode_axis(value: str, length: int | None, *, longitude: bool) -> tuple[str, str]:
    """Return the centre and half-width on one axis. Bits alternate between the axes, starting with longitude."""
    span, bit_offset = (360, 1) if longitude else (180, 0)
    terms = []
    for offset in range(0, length or _SIGNIFICANT_LENGTH, CELL_LENGTH):
        resolution = span / 2 ** (5 * (offset + CELL_LENGTH) // 2)
        terms.append(
            f"{_extract_even_bits(f'shiftright({geohash_to_int(value, offset)}, {bit_offset})')} * {double(resolution)}"
        )
    half_width = f"({span}D / pow(2, (5 * {length or f'length({value})'} + {bit_offset}) DIV 2 + 1))"
    return f"({double(-span / 2)} + {' + '.join(terms)} + {half_width})", half_width


def decode(value: str, length: int | None = CELL_LENGTH) -> dict[str, str]:
    """Decode a valid geohash to its centre (``lat``, ``lon``) and half-widths (``lat_err``, ``lon_err``), in degrees.

    Pass the number of characters as ``length`` for a shorter expression, or ``None`` to support any length.
    """
    lat, lat_err = _decode_axis(value, length, longitude=False)
    lon, lon_err = _decode_axis(value, length, longitude=True)
    return {"lat": lat, "lon": lon, "lat_err": lat_err, "lon_err": lon_err}


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance, in radians, between two points given in degrees."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"(2 * asin(sqrt(least(1D, {lat_term} + {lon_term}))))"


def unit_vector(lat: str, lon: str) -> dict[str, str]:
    """Convert a point to unit-sphere ``x``, ``y`` and ``z``, avoiding discontinuities at the poles and antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
