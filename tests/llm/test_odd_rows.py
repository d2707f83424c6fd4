import pytest

from odd_rows import odd_documents
from wavelore.llm.simhash import without_near_duplicates


def labels(spark, values):
    return spark.createDataFrame(values, "doc_id long, label int")


def test_near_duplicates_keep_one_row_of_a_group(spark):
    kept = without_near_duplicates(odd_documents(spark))
    ids = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect())
    assert ids == [(False, 0), (False, 3), (False, 6), (False, 7), (False, 8), (False, 9), (True, 0)]
    assert kept.columns == odd_documents(spark).columns
