"""Pipeline from raw documents to packed training sequences, built on ``orgpulse.llm`` operators.

Each stage takes a Spark session, the previous stage's output, and the source directory. Every stage
except the last returns documents with the same columns as its input. The first stage drops rows
with a null ``doc_id``, which cannot be traced; the third deduplicates repeated rows. Empty input
produces empty output.

Run it with ``python corpus_pipeline.py --source FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from orgpulse.llm import cli
from orgpulse.llm.dedup.near_duplicates import drop_near_duplicates
from orgpulse.llm.dedup.repeats import remove_duplicate_substrings
from orgpulse.llm.filters.language import extract_document_signals, identify_languages
from orgpulse.llm.filters.quality import NeighbourVote, score_quality
from orgpulse.llm.filters.trigrams import TrigramModel
from orgpulse.llm.queries import (
    BYTE_LEVEL,
    END_ID,
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    load_vocabulary,
    read_table,
)
from orgpulse.llm.tokens.encoding import encode
from orgpulse.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from orgpulse.sinks.scratch import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column."""
    predictions = identify_languages(
        extract_document_signals(docs), TrigramModel.fit(docs)
    )
    rejected_ids = materialize(predictions.filter(~col("kept")).select("doc_id"))
    return docs.filter(col("doc_id").isNotNull()).join(rejected_ids, "doc_id", "anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest-neighbour quality score meets the threshold."""
    model = NeighbourVote.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(_pack_columns(docs), model, keep=["text", "others"])
    return _unpack_columns(scored.filter(col("score") >= QUALITY_THRESHOLD), like=docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings duplicated from an earlier document, and drop documents left blank."""
    deduped = remove_duplicate_substrings(
        _pack_columns(docs), keep=["others"], whole_characters=True
    )
    decoded = deduped.select("others", col("kept").cast("string").alias("text"))
    non_blank = _unpack_columns(decoded.filter(col("text").rlike(r"\S")), like=docs)
    return non_blank.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its padded token ids and source pieces."""
    pieces = split_into_pieces(
        encode(docs, load_vocabulary(BYTE_LEVEL)), SEQUENCE_TOKENS, END_ID
    )
    return assemble_sequences(
        pack_pieces(pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS, END_ID
    )


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    cli.add_options(parser, run)
    cli.write_result(parser.parse_args(argv))


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run ``stages`` in order, freeing each intermediate result after use to limit disk usage."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_scope() as retain:
        return retain(stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select("text", "others.*").select(*(f"`{name}`" for name in like.columns))


if __name__ == "__main__":
    main()
