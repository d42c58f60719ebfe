"""Queries that run each operator with production settings, called as ``query(spark, data_dir)``.

Texts and token ids are reported as digests, which keeps results small and comparable across runs.
``sql/`` contains DuckDB reference queries for the exactly computable parts of some results.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    substring,
)

from atlasmill.llm import (
    bpe,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
)
from atlasmill.llm.arrays import TOKEN_ID
from atlasmill.llm.language_model import score_documents
from atlasmill.llm.minhash import MinHash
from atlasmill.llm.near_duplicates import near_duplicate_groups
from atlasmill.llm.tables import read_documents, read_table
from atlasmill.llm.tokens import resolve_tokenizer_path
from atlasmill.sources.scratch import scratch_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE)
    ).select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log ratio, and whether the quality rules keep it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return run_quality_rules(docs, read_table(spark, data_dir, "labels")).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus language model, with 1/7 held out."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_documents(spark, data_dir), held_out)


def classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-trained classifier's ``kept`` flag and probabilities for each document."""
    docs = read_documents(spark, data_dir)
    predictions = run_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    score = (1 - col("p_junk")).alias("quality_score")
    return predictions.select(
        "doc_id", score, *predictions.columns[len(docs.columns) :]
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to compressed token files, then read back an index row for each document."""
    path = scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path(BYTE_BPE), end_id=0
    )
    read_back = token_files.read_token_files(spark, path)
    return read_back.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards that are contiguous in ``doc_id`` and balanced by byte size."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each piece with its checksum and position in its sequence."""
    pieces = pack_to_pieces(read_documents(spark, data_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def run_quality_classifier(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Co-train low-quality and toxicity detectors on the documents, then classify them."""
    is_junk = col("quality") == 0
    is_toxic = col("toxic") == 1
    defect_labels = labels.select(
        "doc_id", is_junk.alias("junk"), is_toxic.alias("toxic")
    )
    return quality_classifier.classify(
        docs, quality_classifier.co_train(docs, defect_labels)
    )


def run_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using all documents labelled as good as the target corpus."""
    trusted = quality_rules.select_trusted_documents(
        docs, labels.filter(col("quality") == 1)
    )
    return quality_rules.apply_rules(docs, quality_rules.fit_log_ratios(docs, trusted))


def pack_to_pieces(docs: DataFrame) -> DataFrame:
    """Pack into 2,048-token sequences and return each piece with its slice of the ``ids``."""
    sequences = packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE), end_id=1, capacity=2048
    )
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID.itemsize for name in ("offset", "length")
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        substring("ids", byte_offset + 1, byte_length).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def load_sql(name: str) -> str:
    """Load a query from ``sql/``. The query references its input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
