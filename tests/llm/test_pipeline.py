"""End-to-end tests of the corpus pipeline on a synthetic corpus that exercises every stage."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from orgpulse.llm.queries import BYTE_LEVEL, read_table
from orgpulse.sinks.scratch import materialize
from tests.llm.support import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, score int"
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 120, ["en", "fr"][doc_id % 2]) for doc_id in range(60)
}
PASSAGE = " ".join(CLEAN_DOCS[1].split()[10:70])
UNKNOWN_LANGUAGE_DOCS = {100: "совсем другой язык", 101: None, 102: ""}
LOW_QUALITY_DOCS = {
    doc_id: "!! ".join(generate_text(doc_id, 80).split()).upper()
    for doc_id in range(200, 240, 2)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 302: CLEAN_DOCS[2] + " er"}
SHARED_PASSAGE_DOCS = {
    401: f"{generate_text(401, 90, 'fr')}\n{PASSAGE}\nle fin",
    403: PASSAGE,
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (
            n,
            text,
            None if n in (None, *UNKNOWN_LANGUAGE_DOCS) else ["en", "fr"][n % 2],
            None,
            None,
            7,
            8,
        )
        for n, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 10
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [
        *(
            CLEAN_DOCS
            | UNKNOWN_LANGUAGE_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
        ).items(),
        (4, CLEAN_DOCS[4]),
        (None, CLEAN_DOCS[6]),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    dropped_ids_by_stage = [
        {None, *UNKNOWN_LANGUAGE_DOCS},
        set(LOW_QUALITY_DOCS),
        set(DUPLICATE_DOCS),
        {403},
    ]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, corpus))
        assert result_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, result_df)
        )
        assert output_ids == input_ids - dropped_ids
        docs_df = result_df
    assert all(row[4:] == (len(row.text), 7, 8) for row in docs_df.collect())


def test_sequences_decode_to_the_cleaned_corpus(spark, corpus, tokenizers):
    reference_tokenizer = tokenizers(BYTE_LEVEL)[1]
    texts = []
    for sequence in corpus_pipeline.run(spark, corpus).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for offset, doc_id, _, length in sequence.pieces:
            texts.append(
                (
                    doc_id,
                    reference_tokenizer.decode(token_ids[offset : offset + length - 1]),
                )
            )
    assert sorted(texts) == [
        *CLEAN_DOCS.items(),
        (401, SHARED_PASSAGE_DOCS[401].replace(PASSAGE, "")),
    ]


def test_intermediate_tables_are_deleted_once_consumed(spark, corpus, monkeypatch):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs_df, sf_dir):
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths[1:]])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", passthrough_stage)] * 4)
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.count() == read_table(spark, corpus, "documents").count()
    assert exists_by_stage == [[], [True], [False, True], [False, False, True]]


def test_cli_handles_empty_corpus(spark, tmp_path, target):
    corpus_pipeline.main(
        ["--source", write_corpus(spark, tmp_path, []), "--output", target]
    )
    assert spark.read.parquet(target).isEmpty()
