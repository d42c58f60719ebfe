"""Check that shards are contiguous, balanced and complete."""

import zlib
from collections import defaultdict

import pytest

from atlasmill.llm.queries import balanced_shards
from atlasmill.llm.sharding import assign_shards, write_shards
from atlasmill.llm.tables import read_table
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    prose,
    collect_rows,
    load_sample_texts,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import session_settings

SHARD_ASSIGNMENT_COLUMNS = ["doc_id", "size", "shard", "slot"]


def test_edge_case_texts_match_global_running_sum(spark, as_if_large):
    texts = make_edge_case_texts()
    docs = documents(spark, texts, [(n * 37) % 101 - 50 for n in range(len(texts))])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        sharded_df = assign_shards(with_conflicting_columns(docs, "shard", "SIZE"), 24)
    assert collect_rows(
        sharded_df.select(SHARD_ASSIGNMENT_COLUMNS), "doc_id"
    ) == run_reference_sql("balanced_shards", docs)
    assert sharded_df.columns == [
        *with_conflicting_columns(docs).columns,
        "size",
        "shard",
        "slot",
    ]


def test_duplicate_rows_and_null_ids_get_unique_slots(spark, as_if_large):
    texts = [prose(n % 40, 20) for n in range(300)]
    docs = documents(spark, texts, [(None, 7, n)[n % 3] for n in range(300)])
    shards = defaultdict(list)
    for row in collect_rows(assign_shards(docs, 5), "slot"):
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(5)) and sum(map(len, shards.values())) == 300
    sizes = [len(text.encode()) + 8 for text in texts]
    for rows in shards.values():
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - sum(sizes) / 5) <= max(sizes)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(documents(spark, ["ab", "cd", "ef", "gh"]), str(tmp_path / "s"), 2)
    shard_df = spark.read.parquet(str(tmp_path / "s" / "shard=1")).select(
        "slot", "text"
    )
    assert sorted(shard_df.collect()) == [(0, "ef"), (1, "gh")]


def test_balanced_shards_query(spark, sample_dir):
    result = balanced_shards(spark, sample_dir)
    expected = run_reference_sql(
        "balanced_shards", read_table(spark, sample_dir, "documents")
    )
    assert collect_rows(result.select(SHARD_ASSIGNMENT_COLUMNS), "doc_id") == expected
    checksums = {
        id_: zlib.crc32(text.encode())
        for id_, text in load_sample_texts(sample_dir).items()
    }
    assert dict(result.select("doc_id", "text_crc32").collect()) == checksums
