"""Decoding stored cutout files (NumPy format 1.0) into image rows.

Decoding runs inside Arrow batches on the executors; object arrays are
refused and never unpickled.
"""

from __future__ import annotations

import ast
import struct as _struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.schema import IMAGE_TYPE

MAGIC = b"\x93NUMPY"
ACCEPTED = {"<f4": np.dtype("<f4"), "<f8": np.dtype("<f8")}

#: Bytes of image rows that Spark hands to Python at a time; convolution needs up to 60 times as much.
BATCH_BYTES = 2_000_000

IMAGE_ARROW = pa.struct([("height", pa.int32()), ("width", pa.int32()), ("channels", pa.int32()),
                         ("data", pa.list_(pa.float32()))])


def in_small_batches(images: DataFrame) -> DataFrame:
    """`images`, of which Spark hands Python no more than about BATCH_BYTES at a time.

    This is a setting of the session. It bounds the memory of a task
    however many images it has; rows without images stay far below it.
    """
    conf, key = images.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    now = conf.get(key).removesuffix("b")
    if not (now.isdigit() and 0 < int(now) <= BATCH_BYTES):
        conf.set(key, str(BATCH_BYTES))
    return images


def decode_npy(content: bytes) -> np.ndarray | None:
    """A (h, w, c) float32 array from .npy bytes, or None when unreadable."""
    if content is None or len(content) < 10 or not content.startswith(MAGIC):
        return None
    if content[6:8] != b"\x01\x00":
        return None
    (hlen,) = _struct.unpack("<H", content[8:10])
    start = 10 + hlen
    if len(content) < start:
        return None
    try:
        header = ast.literal_eval(content[10:start].decode("latin1").strip())
    except (ValueError, SyntaxError, UnicodeDecodeError):
        return None
    if not isinstance(header, dict):
        return None
    descr = header.get("descr")
    dtype = ACCEPTED.get(descr) if isinstance(descr, str) else None
    shape = header.get("shape")
    if dtype is None or header.get("fortran_order") is not False:
        return None
    if not isinstance(shape, tuple) or len(shape) != 3 or not all(isinstance(s, int) and s >= 1 for s in shape):
        return None
    count = shape[0] * shape[1] * shape[2]
    need = count * dtype.itemsize
    if len(content) - start < need:
        return None
    arr = np.frombuffer(content, dtype=dtype, count=count, offset=start).reshape(shape)
    return arr.astype(np.float32)


def image_struct(arrays: list[np.ndarray | None]) -> pa.Array:
    """Arrow image structs (height, width, channels, flat data) from arrays."""
    heights, widths, chans, offsets, flat, valid = [], [], [], [0], [], []
    for a in arrays:
        if a is None:
            heights.append(0), widths.append(0), chans.append(0)
            offsets.append(offsets[-1]), valid.append(False)
            continue
        h, w, c = a.shape
        heights.append(h), widths.append(w), chans.append(c)
        flat.append(np.ascontiguousarray(a, dtype=np.float32).ravel())
        offsets.append(offsets[-1] + h * w * c)
        valid.append(True)
    values = pa.array(np.concatenate(flat) if flat else np.zeros(0, np.float32), type=pa.float32())
    data = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values)
    mask = pa.array([not v for v in valid])
    return pa.StructArray.from_arrays(
        [pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), pa.array(chans, pa.int32()), data],
        fields=list(IMAGE_ARROW), mask=mask)


def image_arrays(column: pa.Array) -> list[np.ndarray | None]:
    """Arrays (h, w, c) from an Arrow column of image structs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return []
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    hs = column.field("height").to_numpy(zero_copy_only=False)
    ws = column.field("width").to_numpy(zero_copy_only=False)
    cs = column.field("channels").to_numpy(zero_copy_only=False)
    data = column.field("data")
    data_valid = data.is_valid().to_numpy(zero_copy_only=False)
    offsets = data.offsets.to_numpy()
    values = data.values.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    out = []
    for k in range(n):
        if not valid[k] or not data_valid[k]:
            out.append(None)
        else:
            flat = values[offsets[k]:offsets[k + 1]]
            out.append(flat.reshape(int(hs[k]), int(ws[k]), int(cs[k])))
    return out


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content").to_pylist()
        arrays = [decode_npy(c) for c in contents]
        status = pa.array(["ok" if a is not None else "failed" for a in arrays])
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("objid"), status, image_struct(arrays)],
            names=["path", "objid", "status", "image"])


def named_files(files: DataFrame, *columns: str) -> DataFrame:
    """Path, object id and the given columns of the files named '<digits>.npy'."""
    return files.where(F.col("path").rlike(r"/[0-9]+\.npy$")).select(
        "path", F.regexp_extract("path", r"/([0-9]+)\.npy$", 1).try_cast("bigint").alias("objid"), *columns)


def read_image_files(files: DataFrame) -> DataFrame:
    """Image rows keyed by object id from a binary-file listing.

    Only paths ending in '/<digits>.npy' are read; the digits are the
    object id. Unreadable files give status 'failed' and a NULL image.
    """
    schema = f"path string, objid bigint, status string, image {IMAGE_TYPE.simpleString()}"
    return in_small_batches(named_files(files, "content")).mapInArrow(_decode_batches, schema)


def object_path(objid_col, folder: str) -> "F.Column":
    """`<folder>/<objid>.npy` for an object id column."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), objid_col.cast("string"), F.lit(".npy"))


def encode_npy(arr: np.ndarray) -> bytes:
    """NumPy format 1.0 bytes of a float32 (h, w, c) array, C order."""
    a = np.ascontiguousarray(arr, dtype="<f4")
    header = repr({"descr": "<f4", "fortran_order": False, "shape": tuple(int(x) for x in a.shape)})
    pad = 64 - (10 + len(header) + 1) % 64
    text = (header + " " * pad + "\n").encode("latin1")
    return MAGIC + b"\x01\x00" + _struct.pack("<H", len(text)) + text + a.tobytes()


def write_image_files(images: DataFrame, folder: str) -> DataFrame:
    """Export each image as `<folder>/<objid>.npy`, keeping files that already exist.

    Each task writes to a temporary name and links it into place, so a
    retried task never leaves a partial file and an existing file is never
    replaced. `folder` must be a path every executor sees as a file system
    mount (a local path or file: URI). Returns objid, path and status
    ('written', 'kept' or 'no_image').
    """
    import os
    import uuid
    if "://" in folder and not folder.startswith("file:"):
        raise ValueError("write_image_files needs a mounted folder, not " + folder)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("objid").to_pylist()
            arrays = image_arrays(b.column("image"))
            paths, status = [], []
            for oid, arr in zip(ids, arrays):
                target = os.path.join(folder.replace("file:", ""), f"{oid}.npy")
                paths.append(target)
                if arr is None:
                    status.append("no_image")
                    continue
                if os.path.exists(target):
                    status.append("kept")
                    continue
                os.makedirs(os.path.dirname(target), exist_ok=True)
                tmp = f"{target}.{uuid.uuid4().hex}.tmp"
                with open(tmp, "wb") as fh:
                    fh.write(encode_npy(arr))
                try:
                    os.link(tmp, target)
                    status.append("written")
                except FileExistsError:
                    status.append("kept")
                finally:
                    os.remove(tmp)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths), pa.array(status)],
                                             names=["objid", "path", "status"])

    return in_small_batches(images.select("objid", "image")).mapInArrow(part, "objid bigint, path string, status string")
