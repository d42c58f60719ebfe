"""Round-trip tests for the range coder and range-coded token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring

from atlasmill.llm.queries import BYTE_BPE, token_file_index
from atlasmill.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from atlasmill.llm.token_files import read_token_files, write_token_files
from atlasmill.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_texts,
    pack_uint32,
    collect_rows,
    load_sample_texts,
    with_conflicting_columns,
)


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 3, 50_257, MAX_ALPHABET])
def test_blocks_round_trip(count, alphabet):
    rng = np.random.default_rng(count)
    bits_per_id(rng.integers(alphabet, size=count))
    bits_per_id(alphabet - 1 - rng.zipf(1.3, count) % alphabet)


def test_each_context_order_compresses_predictable_ids():
    rng = np.random.default_rng(0)
    first, second = rng.integers(32, size=(2, 100_000))
    assert bits_per_id(first + 50_000) < 5.5
    assert bits_per_id(np.column_stack([first, 32 + first]).ravel()) < 3
    third = 64 + (first + second) % 32
    assert bits_per_id(np.column_stack([first, 32 + second, third]).ravel()) < 4.6


def test_detects_bit_flips_and_truncation():
    block = encode_block(np.arange(40))
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupt_block in (flipped, block[:offset]):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below"):
        encode_block(np.array([MAX_ALPHABET]))


def round_trip_token_files(docs, path):
    write_token_files(docs, str(path), resolve_tokenizer_path(BYTE_BPE), end_id=7)
    return collect_rows(read_token_files(docs.sparkSession, str(path)), "start")


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, as_if_large):
    texts = make_edge_case_texts()
    ids = [None, None, 2**62, 5, 5, *range(-1, 4 - len(texts), -1)]
    docs = with_conflicting_columns(documents(spark, texts * 2, ids * 2), "ids", "part")
    rows = round_trip_token_files(docs, tmp_path / "t")
    expected = [
        (id_, pack_uint32([*reference_token_ids(BYTE_BPE, text), 7]))
        for id_, text in zip(ids, texts)
    ]
    actual = [(row["doc_id"], row["ids"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected * 2, key=repr)
    assert [row["doc_id"] for row in rows] == [None] * 4 + sorted(ids[2:] * 2)
    offsets = accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    assert [row["start"] for row in rows] == list(offsets)
    assert len(list((tmp_path / "t").glob("*.parquet"))) > 4


def test_empty_table(spark, tmp_path):
    assert round_trip_token_files(documents(spark, []), tmp_path / "t") == []


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    round_trip_token_files(documents(spark, ["some text"]), tmp_path / "good")
    blocks = spark.read.parquet(str(tmp_path / "good"))
    blocks.withColumn("block", substring("block", 1, 30)).write.parquet(
        str(tmp_path / "cut")
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "cut")).collect()


def test_token_file_index_query(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = [*reference_token_ids(BYTE_BPE, text), 0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_uint32(ids))))
        offset += len(ids)
    assert sorted(token_file_index(spark, sample_dir).collect()) == expected
