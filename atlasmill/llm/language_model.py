"""Score documents with a log-bilinear language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from atlasmill.llm.arrays import RaggedArray
from atlasmill.llm.log_bilinear import LogBilinear, AdaGradTrainer
from atlasmill.llm.tasks import (
    ColumnBatch,
    map_partitions,
    split_batches,
    stored,
    with_computed_columns,
)
from atlasmill.llm.vocabulary import (
    ENCODED_SCHEMA,
    SYMBOL_DTYPE,
    HeadVocabulary,
    count_words,
    collect_head_vocabulary,
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters and training task sizes.

    ``head_words`` caps the size of the broadcast vocabulary. Other words are looked up with a join,
    so it does not affect scores as long as the head vocabulary can hold the ``symbol_words``.
    """

    symbol_words: int = 256
    word_classes: int = 256
    context: int = 3
    dim: int = 16
    rounds: int = 4
    least_tokens_per_task: int = 2**20
    most_tasks: int = 20_000
    head_words: int = 2**18

    def __post_init__(self) -> None:
        if self.symbol_words + self.word_classes > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("there are too many symbols")


def score_documents(
    df: DataFrame, held_out: Column, config: LanguageModelConfig = LanguageModelConfig()
) -> DataFrame:
    """Train on every token of the documents that are not ``held_out``, then score all documents.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two base-10 log probabilities of the whole text: ``base_score`` under
    a unigram model with add-one smoothing and ``score`` under the trained model.

    A null or empty text is just the end token, and a null ``held_out`` is false. Every row is
    scored, including duplicates and null IDs, and each duplicate counts in training. Without
    training data, ``base_score`` is 0 and the model is uniform. Other columns are ignored.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts_df = df.select("doc_id", held_out, "text")
    counts_df = count_words(texts_df.filter("NOT held_out"), config.word_classes)
    vocab = collect_head_vocabulary(
        counts_df, config.head_words, config.symbol_words, config.word_classes
    )
    encoded_df = _encode(texts_df, vocab)
    model = train(encoded_df.filter("NOT held_out"), vocab, config)

    def score_symbols(column: pa.Array) -> ColumnBatch:
        symbols = RaggedArray.from_binary(column, SYMBOL_DTYPE)
        log_probs = model.log_probabilities(model.contexts(symbols), symbols.values)
        return {"symbol_score": symbols.sums(log_probs) / log(10)}

    scored_df = with_computed_columns(
        encoded_df, score_symbols, "symbol_score double", "symbols"
    )
    log_total = col("n_tokens") * log10(vocab.n_tokens + vocab.n_distinct + 1)
    rare_log_counts = zeroifnull("rare_log_counts")
    return scored_df.join(
        _rare_word_totals(encoded_df, counts_df), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(vocab.n_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") + rare_log_counts - log_total).alias("base_score"),
        (col("symbol_score") + col("log_shares") + rare_log_counts).alias("score"),
    )


def train(
    encoded_df: DataFrame, vocab: HeadVocabulary, config: LanguageModelConfig
) -> LogBilinear:
    """Train for one epoch split into rounds, averaging the per-task model replicas after each.

    A hash of each document determines its round, partition and sort order, so the model is
    independent of input partitioning and task retries are deterministic.
    """
    model = LogBilinear.initial(
        vocab.masses / vocab.masses.sum(), config.context, config.dim
    )
    target_tasks = ceil(vocab.n_tokens / config.rounds / config.least_tokens_per_task)
    hashed_df = encoded_df.select("symbols", xxhash64("doc_id", "symbols").alias("lot"))
    for round_index in range(config.rounds if target_tasks else 0):
        round_df = hashed_df.filter(pmod("lot", config.rounds) == round_index)
        partitioned_df = round_df.repartition(
            min(target_tasks, config.most_tasks), "lot"
        )
        model = _train_round(
            partitioned_df.sortWithinPartitions("lot"), model, round_index
        )
    return model


def _train_round(
    round_df: DataFrame, model: LogBilinear, round_index: int
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        trainer = AdaGradTrainer(
            model, [round_index, TaskContext.get().partitionId()], 1 / (round_index + 1)
        )
        for batch in split_batches(batches, "symbols"):
            trainer.learn(RaggedArray.from_binary(batch["symbols"], SYMBOL_DTYPE))
        if trainer.tokens_seen:
            weights = trainer.model.weights
            token_counts = np.full(len(weights), trainer.tokens_seen)
            yield {
                "place": np.arange(len(weights)),
                "weight": weights,
                "tokens": token_counts,
            }

    replicas_df = map_partitions(
        round_df, train_partition, "place bigint, weight double, tokens bigint"
    )
    weighted_mean = F.sum(col("weight") * col("tokens")) / F.sum("tokens")
    mean_weights = (
        replicas_df.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = model.weights.copy()
    weights[mean_weights["place"].to_numpy()] = mean_weights["weight"].to_numpy()
    return replace(model, weights=weights)


def _encode(texts_df: DataFrame, vocab: HeadVocabulary) -> DataFrame:
    """Encode texts as symbols and materialise them, with a unique ``row`` key as IDs may repeat."""
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(vocab)
    encoded_df = with_computed_columns(
        texts_df,
        lambda column: broadcast_vocab.value.encode(column),
        ENCODED_SCHEMA,
        "text",
    )
    return stored(
        encoded_df.drop("text").withColumn("row", monotonically_increasing_id())
    )


def _rare_word_totals(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Aggregate rare-word counts per row. Frequent (head vocabulary) words never enter this join."""
    occurrences_df = encoded_df.select("row", explode("rare_words").alias("word")).join(
        counts_df, "word"
    )
    return occurrences_df.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
    )
