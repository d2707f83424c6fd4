"""Stages of the corpus pipeline on odd rows."""

from odd_rows import odd_documents

from corpus_pipeline import hide_personal_data, keep_good


def test_stages_keep_columns_that_share_a_name_with_their_own(spark, tmp_path):
    documents = odd_documents(spark).selectExpr("*", "7 AS quality_score", "'mine' AS held_by", "'too' AS row")
    labels = [(0, 1, 0), (5, 1, 0), (8, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (keep_good, hide_personal_data):
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, documents.collect()))
