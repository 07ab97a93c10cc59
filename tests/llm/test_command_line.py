"""Tests for the corpus report CLI."""

from viewlytics.llm.__main__ import main


def test_writes_complete_report(spark, data_root, target):
    data_dir = data_root / "sf0.001"
    main(["license_scan", str(data_dir), target])
    documents = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert spark.read.parquet(target).count() == documents.count()
