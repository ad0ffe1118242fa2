"""Jobs over tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from vitrine.llm import jobs
from vitrine.sources.tables import read_table


@pytest.mark.parametrize("job", ["near_copy_groups", "exact_copy_groups", "token_ids", "personal_data_spans", "text_quality", "source_mix"])
def test_every_document_has_a_row(spark, odd, job):
    assert getattr(jobs, job)(spark, odd).count() == read_table(spark, odd, "documents").count()


@pytest.mark.parametrize("job", ["repeated_passages", "similar_vectors", "page_languages", "page_main_texts"])
def test_odd_tables_are_read(spark, odd, job):
    getattr(jobs, job)(spark, odd).collect()
