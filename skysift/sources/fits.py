"""Decoding FITS frame files: a primary float image with a tangent-plane WCS.

Only an uncompressed primary image (BITPIX -32, two axes) with RA---TAN /
DEC--TAN axes is accepted; anything else becomes a failed row, so one bad
file never stops a job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skysift.schema import WCS_TYPE

BLOCK = 2880
CARD = 80
WCS_KEYS = ["CRPIX1", "CRPIX2", "CRVAL1", "CRVAL2", "CD1_1", "CD1_2", "CD2_1", "CD2_2"]

FRAME_DDL = ("path string, status string, band string, run int, camcol int, field int, width int, height int, "
             f"wcs {WCS_TYPE.simpleString()}, pixels array<float>")


def parse_header(content: bytes) -> tuple[dict, int] | None:
    """Header cards up to END as a dict, and the offset where data starts."""
    cards: dict[str, str] = {}
    pos = 0
    while pos + BLOCK <= len(content):
        block = content[pos:pos + BLOCK]
        pos += BLOCK
        for k in range(0, BLOCK, CARD):
            card = block[k:k + CARD].decode("ascii", errors="replace")
            key = card[:8].strip()
            if key == "END":
                return cards, pos
            if card[8:10] == "= ":
                value = card[10:]
                if value.lstrip().startswith("'"):
                    body = value.lstrip()[1:]
                    end = body.find("'")
                    cards[key] = "'" + (body[:end] if end >= 0 else body) + "'"
                else:
                    cards[key] = value.split("/", 1)[0].strip()
    return None


def _text(v: str | None) -> str | None:
    if v is None:
        return None
    return v.strip().strip("'").strip()


def _int(v: str | None) -> int | None:
    """A header's whole number that fits 32 bits, or None."""
    if v is None or not re.fullmatch(r"[+-]?[0-9]{1,10}", v.strip()):
        return None
    return value if -(1 << 31) <= (value := int(v)) < 1 << 31 else None


def _float(v: str | None) -> float | None:
    try:
        return float(v.replace("D", "E")) if v is not None else None
    except ValueError:
        return None


def decode_frame(content: bytes | None, pixels: bool = True) -> dict | None:
    """The decoded fields of one usable frame file, or None; pixels only where wanted."""
    if not content:
        return None
    parsed = parse_header(content)
    if parsed is None:
        return None
    h, start = parsed
    if _text(h.get("SIMPLE")) != "T" or _int(h.get("BITPIX")) != -32 or _int(h.get("NAXIS")) != 2:
        return None
    w, hh = _int(h.get("NAXIS1")), _int(h.get("NAXIS2"))
    if not w or not hh or w <= 0 or hh <= 0:
        return None
    if _text(h.get("CTYPE1")) != "RA---TAN" or _text(h.get("CTYPE2")) != "DEC--TAN":
        return None
    wcs = [_float(h.get(k)) for k in WCS_KEYS]
    if any(v is None for v in wcs):
        return None
    n = w * hh
    if len(content) - start < n * 4:
        return None
    data = np.frombuffer(content, dtype=">f4", count=n, offset=start).astype(np.float32) if pixels else None
    band = (_text(h.get("FILTER")) or "").replace(" ", "") or None
    return {"band": band, "run": _int(h.get("RUN")), "camcol": _int(h.get("CAMCOL")), "field": _int(h.get("FIELD")),
            "width": w, "height": hh, "wcs": dict(zip([k.lower() for k in WCS_KEYS], wcs)), "pixels": data}


WCS_ARROW = pa.struct([(k.lower(), pa.float64()) for k in WCS_KEYS])
HEADER_DDL = f"path string, band string, run int, camcol int, field int, width int, height int, wcs {WCS_TYPE.simpleString()}"


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"band": pa.string(), "run": pa.int32(), "camcol": pa.int32(), "field": pa.int32(), "width": pa.int32(), "height": pa.int32(), "wcs": WCS_ARROW}
    for batch in batches:
        rows = [(p, h) for p, c in zip(batch.column("path").to_pylist(), batch.column("content"))
                if (h := decode_frame(c.as_py(), pixels=False))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in rows], pa.string()), *[pa.array([h[k] for _, h in rows], t) for k, t in types.items()]],
            names=["path", *types])


def read_headers(files: DataFrame) -> DataFrame:
    """Band, field, size and sky position of every usable frame file, without decoding its pixels."""
    return files.select("path", "content").mapInArrow(_header_batches, HEADER_DDL)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [decode_frame(c) for c in batch.column("content").to_pylist()]
        def col(name, typ):
            return pa.array([None if r is None else r[name] for r in rows], typ)
        offsets, flat = [0], []
        for r in rows:
            if r is not None:
                flat.append(r["pixels"])
            offsets.append(offsets[-1] + (0 if r is None else len(r["pixels"])))
        values = pa.array(np.concatenate(flat) if flat else np.zeros(0, np.float32), pa.float32())
        pixels = pa.ListArray.from_arrays(pa.array(offsets, pa.int64()).cast(pa.int32()), values,
                                          mask=pa.array([r is None for r in rows]))
        yield pa.RecordBatch.from_arrays([
            batch.column("path"), pa.array(["failed" if r is None else "ok" for r in rows]),
            col("band", pa.string()), col("run", pa.int32()), col("camcol", pa.int32()), col("field", pa.int32()),
            col("width", pa.int32()), col("height", pa.int32()), col("wcs", WCS_ARROW), pixels],
            names=["path", "status", "band", "run", "camcol", "field", "width", "height", "wcs", "pixels"])


def decode_frames(files: DataFrame) -> DataFrame:
    """One frame row per file of a binary-file listing (path, content)."""
    return files.select("path", "content").mapInArrow(_decode_batches, FRAME_DDL)
