"""The whole pipeline over small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from skysift.llm import queries
from skysift.llm.text import documents
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, name):
    folder = os.path.join(data_root(), name)
    docs = start = documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == start.columns and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.packed_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_held_out_quality_and_language(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null").select("doc_id", "quality")
    scored = queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    langs = documents(spark, folder).select("doc_id", "lang")
    found = queries.document_languages(spark, folder).filter("held_out").join(langs, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.98
