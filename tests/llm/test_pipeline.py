"""The corpus pipeline over small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.rows import clashing, odd_rows, table


def test_every_stage_works_on_what_the_last_one_kept(spark):
    folder = f"{data_root()}/odd"
    docs = corpus_pipeline.documents(spark, folder)
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        before, docs = docs, corpus_pipeline.land(stage(spark, docs, folder), "stage")
        if number < len(corpus_pipeline.STAGES):
            assert docs.columns == columns and docs.count() > 0.5 * before.count()
            assert docs.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` != 2048").count() <= 1


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_take_odd_rows_and_empty_tables(spark, number):
    folder, (_, stage) = f"{data_root()}/odd", corpus_pipeline.STAGES[number]
    docs = clashing(table(spark, odd_rows()))
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns or number == len(corpus_pipeline.STAGES) - 1
    assert result.count() >= 0
    assert stage(spark, docs.limit(0), folder).count() == 0
