"""Malformed tokens and files, made up for the tests, give NULL or 'failed' and stop no job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from skysift.functions.values import decimal_places, token_to_double
from skysift.sources.fits import _int
from skysift.sources.npy import encode_npy, read_image_files


def test_only_decimal_numbers_are_numbers(spark):
    rows = spark.createDataFrame([(t,) for t in ["12.5d", "1.5f", "0x1p3", "nan", "", " 1.25\t", "-.5e2", "7."]], "t string")
    assert [r[0] for r in rows.select(token_to_double("t")).collect()] == [None] * 5 + [1.25, -50.0, 7.0]
    assert rows.filter("t like ' 1%'").select(decimal_places(F.col("t"))).first()[0] == 2


def test_structured_and_misnamed_image_files_fail_alone(spark):
    good = encode_npy(np.ones((2, 2, 3), np.float32))
    structured = good.replace(b"'<f4'", b"[('a','<f4')]")[:len(good)]
    files = spark.createDataFrame([("i/1.npy", bytearray(good)), ("i/2.npy", bytearray(structured)),
                                   ("i/12345678901234567890.npy", bytearray(good))], "path string, content binary")
    found = {r["path"]: (r["objid"], r["status"]) for r in read_image_files(files).collect()}
    assert found["i/1.npy"] == (1, "ok") and found["i/2.npy"] == (2, "failed")
    assert found["i/12345678901234567890.npy"][0] is None


def test_header_numbers_are_whole_and_fit():
    assert [_int(v) for v in ("400", " -32 ", "1E999", "-32.9", "2.7", "99999999999", "3000000000", None)] == [
        400, -32, None, None, None, None, None, None]
