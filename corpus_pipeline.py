"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. The first three filter ``docs`` and preserve all
of its columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from atlasmill.llm.expressions import temp_column_name
from atlasmill.llm.near_duplicates import drop_near_duplicates
from atlasmill.llm.queries import (
    run_quality_classifier,
    run_quality_rules,
    pack_to_pieces,
)
from atlasmill.llm.tables import DOCUMENT_COLUMNS, read_documents, read_table
from atlasmill.llm.tasks import stored
from atlasmill.session import get_session


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as junk or toxic by a classifier co-trained on ``labels``.

    Null and empty texts are classified like any other, and duplicate rows get the same result.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _kept(docs, lambda df: run_quality_classifier(df, labels))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike those labelled as good.

    Null and empty texts count as too short, and duplicate rows get the same result.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _kept(docs, lambda df: run_quality_rules(df, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingles, similarity >= 0.8).

    Rows with no words or a null ID are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields only the EOS token."""
    return pack_to_pieces(docs)


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    run(spark, args.source).write.parquet(args.output)


def _kept(
    docs: DataFrame, quality_check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that pass ``quality_check``.

    Extra columns are temporarily renamed so that the check's output columns cannot overwrite them.
    """
    aliases = [
        name if name in DOCUMENT_COLUMNS else temp_column_name()
        for name in docs.columns
    ]
    return (
        quality_check(docs.toDF(*aliases))
        .filter("kept")
        .select(*aliases)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    main()
