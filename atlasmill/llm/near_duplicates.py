"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each canonical document is indexed by its (coordinate, value) pairs, and the posting lists are
   counted. With each document's lists sorted by size, two signatures with enough matches must
   share a list in a short prefix of both. This prefix filter eliminates most documents.
3. The remaining candidates are partitioned into bounded-size blocks that co-locate likely matches.
   Each task self-joins one block: it counts collisions, verifies matches on the full shingle
   sets, and emits only component merges, never the matching pairs.
4. Some posting lists still span several blocks and components. Documents outside such a list's
   leader component probe the block where that component has the most postings, which merges
   large clusters in linear time. Documents still outside it then probe every block of their
   lists, so no candidate is missed.

The cost is quadratic only among documents that share most of their text but fall below the
similarity threshold.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from atlasmill.llm.minhash import MinHash, cluster_block
from atlasmill.llm.tasks import ColumnBatch, stored, with_computed_columns
from atlasmill.operators.graph import connected_components_from_edges
from atlasmill.operators.joins import join_skewed
from atlasmill.sources.scratch import IterationCheckpointer

# A block holds about ``block_size`` documents of this many shingles, or twice as many empty ones.
_DOCUMENT_WEIGHT = 2048

_BLOCK_KEYS = ("anchor", "lane")


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in a connected component of similar texts, and that
    document is marked ``kept``. ``block_size`` bounds task memory and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Texts are never
    truncated. Rows with a null id are dropped. Duplicate rows count once; an id with several
    different texts gets a row for each. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    # Each signature checkpoint is deleted as soon as its smaller successor is materialized.
    doc_checkpointer = IterationCheckpointer(docs.sparkSession)
    set_checkpointer = IterationCheckpointer(docs.sparkSession)
    sketches = stored(_with_sketch(texts, minhash).drop("text"), doc_checkpointer)
    unique_sketches = stored(_deduplicate_sketches(sketches), set_checkpointer)
    members = stored(_with_canonical_id(sketches, unique_sketches), doc_checkpointer)
    assignments = stored(
        _assign_blocks(
            stored(_shared_prefixes(unique_sketches, minhash), set_checkpointer),
            block_size,
        )
    )
    candidates = texts.join(assignments, "doc_id").distinct()
    shingle_sets = stored(_with_shingle_sets(candidates, minhash).drop("text"))

    labels = _ComponentMerger(shingle_sets, minhash, block_size).run(assignments)
    labels = labels.select(col("doc_id").alias("first_copy"), "label")
    labelled = join_skewed(
        members, labels, ["first_copy"], "left", spread_by=["doc_id"]
    )
    component = coalesce("label", "first_copy")
    is_kept = component == col("doc_id")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the smallest id in each component.

    Rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    duplicates = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _with_sketch(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute(column: pa.Array) -> ColumnBatch:
        shingle_sets = minhash.shingle_sets(column)
        return {
            "n_shingles": shingle_sets.lengths,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": minhash.signatures(shingle_sets).to_lists(),
        }

    schema = "n_shingles bigint, digest binary, signature array<bigint>"
    return with_computed_columns(texts, compute, schema, "text")


def _with_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute(column: pa.Array) -> ColumnBatch:
        shingle_sets = minhash.shingle_sets(column)
        return {
            "shingles": shingle_sets.to_binary(),
            "signature": minhash.signatures(shingle_sets).to_lists(),
        }

    return with_computed_columns(
        texts, compute, "shingles binary, signature array<bigint>", "text"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its smallest id.

    Duplicates are combined map-side, before the shuffle.
    """
    shared_columns = (
        any_value(name).alias(name) for name in ("n_shingles", "signature")
    )
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *shared_columns
    )


def _with_canonical_id(sketches: DataFrame, unique_sketches: DataFrame) -> DataFrame:
    canonical_ids = stored(
        unique_sketches.filter(col("copies") > 1).selectExpr(
            "digest", "doc_id AS first"
        )
    )
    unique_docs = sketches.select("doc_id", "n_shingles", "digest").distinct()
    joined = join_skewed(
        unique_docs, canonical_ids, ["digest"], "left", spread_by=["doc_id"]
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("first_copy")
    )


def _shared_prefixes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shared posting lists in each document's prefix, and the smallest id in them."""
    postings = sketches.select(
        "doc_id", "n_shingles", explode("signature").alias("entry")
    )
    list_stats = postings.groupBy("entry").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_lists = stored(list_stats.filter(col("size") > 1))
    # Both sides come straight from an exchange, so AQE can split skewed posting lists.
    doc_lists = postings.join(shared_lists, "entry").groupBy("doc_id")
    doc_lists = doc_lists.agg(
        (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        sort_array(collect_set(struct("size", "entry", "head"))).alias("lists"),
    )
    prefix = F.slice("lists", 1, size("lists") - minhash.min_matches + 1)
    return doc_lists.filter(size("lists") >= minhash.min_matches).select(
        "doc_id",
        "weight",
        prefix["entry"].alias("prefix"),
        array_min(prefix["head"]).alias("anchor"),
    )


def _assign_blocks(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Salt oversized anchors: hash each document to a ``lane`` out of its anchor's ``lanes``."""
    block_counts = prefixes.groupBy("anchor").agg(
        _required_block_count(block_size).alias("lanes")
    )
    oversized_anchors = stored(block_counts.filter(col("lanes") > 1))
    joined = join_skewed(
        prefixes, oversized_anchors, ["anchor"], "left", spread_by=["doc_id"]
    )
    return joined.fillna({"lanes": 1}).withColumn(
        "lane", pmod(xxhash64("doc_id"), "lanes")
    )


def _required_block_count(block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of documents needs."""
    return least(
        ceil(F.sum("weight") / (2 * _DOCUMENT_WEIGHT * block_size)), count("*")
    )


class _ComponentMerger:
    """Resolves each candidate's ``label``, initially its own id, to its component's smallest id."""

    def __init__(
        self, shingle_sets: DataFrame, minhash: MinHash, block_size: int
    ) -> None:
        self._sets = shingle_sets
        self._method = minhash
        self._block_size = block_size

    def run(self, assignments: DataFrame) -> DataFrame:
        initial_columns = {
            "label": col("doc_id"),
            "posted": lit(True),
            "probe": lit(True),
        }
        merges = stored(
            self._join(self._sets.withColumns(initial_columns), *_BLOCK_KEYS)
        )
        state = _relabel(assignments.withColumn("label", col("doc_id")), merges)
        for plan_probes in (_leader_block_probes, _all_block_probes):
            probes = stored(plan_probes(_postings(state)))
            if not probes.isEmpty():
                merges = self._join(self._seat(state, probes), *_BLOCK_KEYS, "shift")
                components = connected_components_from_edges(
                    merges.toDF("node", "other")
                )
                state = _relabel(state, components.toDF("label", "merged"))
        return state

    def _seat(self, state: DataFrame, probes: DataFrame) -> DataFrame:
        """Salt each block's probes by ``shift``, and replicate its indexed rows for each salt."""
        salt_counts = stored(
            probes.groupBy(*_BLOCK_KEYS).agg(
                _required_block_count(self._block_size).alias("n")
            )
        )

        def salt_side(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
            side_flags = lit(is_probe).alias("probe"), lit(not is_probe).alias("posted")
            joined = join_skewed(df, salt_counts, _BLOCK_KEYS, spread_by=["doc_id"])
            return joined.select(
                "doc_id", "label", *_BLOCK_KEYS, salt.alias("shift"), *side_flags
            )

        probe_side = salt_side(probes, pmod(xxhash64("doc_id", "anchor"), "n"), True)
        build_side = salt_side(state, explode(sequence(lit(0), col("n") - 1)), False)
        shingle_sets = self._sets.select("doc_id", "prefix", "signature", "shingles")
        return probe_side.unionByName(build_side).join(shingle_sets, "doc_id")

    def _join(self, df: DataFrame, *keys: str) -> DataFrame:
        minhash = self._method
        projected = df.select(
            *keys, "label", "posted", "probe", "prefix", "signature", "shingles"
        )

        def join_block(block: pa.Table) -> pa.Table:
            return cluster_block(block, minhash)

        merges = projected.groupBy(*keys).applyInArrow(
            join_block, "label bigint, merged bigint"
        )
        return merges.distinct()


def _relabel(state: DataFrame, merges: DataFrame) -> DataFrame:
    joined = join_skewed(state, merges, ["label"], "left", spread_by=["doc_id"])
    return stored(
        joined.withColumn("label", coalesce("merged", "label")).drop("merged")
    )


def _postings(state: DataFrame) -> DataFrame:
    return state.withColumn("entry", explode("prefix")).drop("prefix")


def _non_leader_postings(postings: DataFrame) -> DataFrame:
    """Return the postings outside the ``leader`` component, for lists that span several blocks."""
    block = struct(*_BLOCK_KEYS)
    leaders = (
        postings.groupBy("entry", *_BLOCK_KEYS, "label")
        .count()
        .groupBy("entry")
        .agg(
            F.max(struct("count", *_BLOCK_KEYS, "label")).alias("leader"),
            ((F.min(block) != F.max(block)) & (F.min("label") != F.max("label"))).alias(
                "is_open"
            ),
        )
    )
    leaders = stored(leaders.filter("is_open").drop("is_open"))
    joined = join_skewed(postings, leaders, ["entry"], spread_by=["doc_id"])
    return joined.filter(col("label") != col("leader.label"))


def _leader_block_probes(postings: DataFrame) -> DataFrame:
    """Plan one probe per non-leader document, targeting the block of its largest leader."""
    cross_block = _non_leader_postings(postings).filter(
        struct(*_BLOCK_KEYS) != struct("leader.anchor", "leader.lane")
    )
    top_leaders = cross_block.groupBy("doc_id", "label", "weight").agg(
        F.max("leader").alias("leader")
    )
    return top_leaders.select(
        "doc_id", "label", "weight", "leader.anchor", "leader.lane"
    )


def _all_block_probes(postings: DataFrame) -> DataFrame:
    """Plan probes from each non-leader document to all other blocks of the anchors in its lists."""
    source_block = struct(*_BLOCK_KEYS).alias("home")
    non_leaders = _non_leader_postings(postings).select(
        "entry", "doc_id", "label", "weight", source_block
    )
    anchors = stored(postings.select("entry", "anchor", "lanes").distinct())
    targets = join_skewed(stored(non_leaders), anchors, ["entry"], spread_by=["doc_id"])
    lane = explode(sequence(lit(0), col("lanes") - 1))
    probes = targets.drop("entry").distinct().withColumn("lane", lane)
    return probes.filter(struct(*_BLOCK_KEYS) != col("home")).drop("home", "lanes")
