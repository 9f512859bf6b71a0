"""Writes SAS transport (XPORT v5) files, made up as input for the SAS reader: 80-byte
records, IBM floating point for numbers, blank-padded text."""

from __future__ import annotations

import math
import struct

import pandas as pd
from pyspark.sql import types as T

_STAMP = "01JAN16:00:00:00"


def _ibm_double(x: float | None) -> bytes:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return b"\x2e" + b"\x00" * 7
    if x == 0:
        return b"\x00" * 8
    sign = 0x80 if x < 0 else 0
    x = abs(x)
    exp = 0
    frac = x
    while frac >= 1:
        frac /= 16
        exp += 1
    while frac < 1 / 16:
        frac *= 16
        exp -= 1
    mantissa = int(round(frac * (1 << 56)))
    if mantissa >= 1 << 56:
        mantissa >>= 4
        exp += 1
    return bytes([sign | (exp + 64)]) + mantissa.to_bytes(7, "big")


def _record(text: str) -> bytes:
    return text.ljust(80).encode("ascii")[:80]


def xport_bytes(frame: pd.DataFrame, schema: T.StructType, widths: dict[str, int], name: str = "ARRIVALS") -> bytes:
    """One SAS transport file holding ``frame``."""
    fields = schema.fields
    out = [
        _record("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _record("SAS     SAS     SASLIB  6.06    " + " " * 8 + " " * 24 + _STAMP),
        _record(_STAMP),
        _record("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        _record("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _record("SAS     " + name.ljust(8)[:8] + "SASDATA 6.06    " + " " * 8 + " " * 24 + _STAMP),
        _record(_STAMP + " " * 16 + " " * 40 + " " * 8),
        _record(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(fields):04d}00000000000000000000"),
    ]
    names = b""
    pos = 0
    lengths = []
    for i, f in enumerate(fields):
        numeric = not isinstance(f.dataType, T.StringType)
        length = 8 if numeric else max(1, widths.get(f.name, 1))
        lengths.append(length)
        names += struct.pack(">hhhh8s40s8shhh2s8shhi52s", 1 if numeric else 2, 0, length, i + 1,
                             f.name.encode("ascii").ljust(8), b" " * 40, b" " * 8, 0, 0, 0, b"  ",
                             b" " * 8, 0, 0, pos, b"\x00" * 52)
        pos += length
    names += b" " * (-len(names) % 80)
    out.append(names)
    out.append(_record("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000"))
    rows = bytearray()
    columns = [frame[f.name].tolist() for f in fields]
    for r in range(len(frame)):
        for f, col, length in zip(fields, columns, lengths):
            v = col[r]
            if isinstance(f.dataType, T.StringType):
                text = "" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)
                rows += text.encode("latin-1", "replace")[:length].ljust(length, b" ")
            else:
                rows += _ibm_double(None if v is None else float(v))
    rows += b" " * (-len(rows) % 80)
    out.append(bytes(rows))
    return b"".join(out)
