"""Tests for the corpus query CLI."""

from orgpulse.llm.cli import main
from tests.llm.support import stored


def test_cli_writes_query_result(spark, sample_sources, target):
    main(["token_counts", "--source", sample_sources, "--output", target])
    assert spark.read.parquet(target).count() == len(
        stored(sample_sources, "documents")
    )
