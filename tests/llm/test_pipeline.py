"""Test that each stage filters out the bad documents it targets and retains the clean ones."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from atlasmill.llm.tables import SCHEMAS
from atlasmill.llm.tasks import stored
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.sources.tables import table_path
from tests.llm.support import (
    documents,
    apply_random_edits,
    junk,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)

CLEAN = set(range(0, 150))
JUNK = set(range(150, 210))
TOXIC = set(range(210, 260))
POOR = set(range(260, 264))
COPIES = set(range(264, 268))


def write_corpus(spark, data_dir, texts, labels, ids=None):
    pq.write_table(
        documents(spark, texts, ids).toArrow(), table_path(data_dir, "documents")
    )
    labels_df = create_local_dataframe(spark, labels, SCHEMAS["labels"])
    pq.write_table(labels_df.toArrow(), table_path(data_dir, "labels"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = [prose(n, 150) for n in sorted(CLEAN)] + [
        junk(n, 150) for n in sorted(JUNK)
    ]
    texts += [f"{prose(n, 150)} you blockhead" for n in sorted(TOXIC)]
    texts += [None, "", prose(900, 12), prose(901, 40) * 4]
    texts += [
        texts[0],
        texts[0],
        apply_random_edits(texts[1], 0, 2),
        apply_random_edits(texts[2], 0, 1),
    ]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 260, 2)]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), texts, labels)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_stages_filter_documents_and_preserve_conflicting_columns(spark, planted_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(table_path(planted_dir, "documents")), "kept", "p_junk"
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(collect_doc_ids(docs_df))
    assert (
        ids_by_stage[0] - POOR == ids_by_stage[1] == CLEAN | COPIES
        and ids_by_stage[0] & POOR
    )
    assert (
        ids_by_stage[2]
        == collect_doc_ids(corpus_pipeline.pack(spark, docs_df, planted_dir))
        == CLEAN
    )


def test_handles_edge_cases_and_duplicates_without_labels(spark, tmp_path):
    texts = make_edge_case_texts()
    ids = [*range(len(texts) - 1), None]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts * 2, [], ids * 2)
    )
    long_doc_ids = {texts.index(prose(n, 7 * n + 1)) for n in range(3, 20)}
    assert collect_doc_ids(pieces_df) == {
        *long_doc_ids,
        texts.index(prose(0, 40_000)),
        None,
    }


def test_cli_handles_empty_tables(spark, tmp_path):
    output_path = str(tmp_path / "pieces")
    corpus_pipeline.main(
        ["--source", write_corpus(spark, tmp_path, [], []), "--output", output_path]
    )
    pieces_df = spark.read.parquet(output_path)
    assert pieces_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} < set(
        pieces_df.columns
    )
