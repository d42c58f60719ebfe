"""Small test corpora and helpers. All text is synthetic, including the junk and toxic samples."""

import random
import re
import struct
from functools import cache

import duckdb
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from atlasmill.llm.queries import load_sql
from atlasmill.llm.tables import SCHEMAS
from atlasmill.llm.tokens import resolve_tokenizer_path
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.sources.tables import table_path

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vel", "on", "dé", "pri", "st", "ü"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "Two words",
    "two WORDS",
    "it's they'RE 'll we've\n\n  indented,  twice   thrice \n",
    "no break   em space 　 wide\u0085next   \x1c\x1f \x00 nul",
    "Ünïcödé İSTANBUL ΟΔΟΣ ß é ́ 数据处理 🙂🙃 👩‍👩‍👧 \U0001d518 ՘x",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|endoftext|><|endoftext| <|ENDOFTEXT|>",
    "12345 3.14 1,000 x²  #*$%&|<> ...!!! \\ '' \"",
    "same line\nsame line\n\n\nsame line \n \n \nsame line\r\nsame line",
    "x" * 30_000,
    "ab" * 5_000 + " " + "=" * 999,
    "la " * 4_000,
]

FRAGMENTS = [*" \n\t\r \u0085 　\x1caB1.,'-!<|é́数🙂", "'s", "'ll", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def prose(seed, n_words):
    """Generate sentences of synthetic words in which short words recur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators, strict=True))


def junk(seed, n_words):
    words = words_of(prose(seed, n_words))
    variants = (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
    )
    return variants[seed % 3]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_texts():
    return [
        *EDGE_CASE_TEXTS,
        prose(0, 40_000),
        *(prose(n % 20, 7 * (n % 20) + 1) for n in range(30)),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return [word.encode().lower().decode() for word in words_of(text)]


def documents(spark, texts, ids=None):
    rows = [
        (
            doc_id,
            text,
            *((None, None, None) if n % 11 == 3 else ("xx", "web", len(text or ""))),
        )
        for n, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add the named columns, plus others whose names may collide or need escaping."""
    extra_columns = (*names, "_slice", "count", "a.b", "we`ird")
    return df.select("*", *(lit("own").alias(name) for name in extra_columns))


def collect_rows(df, *sort_columns):
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def load_sample_texts(data_dir):
    table = pq.read_table(table_path(data_dir, "documents")).sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_reference_sql(name, docs_df):
    """Run the named library query on the documents in DuckDB and return rows sorted by doc_id."""
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        result = connection.sql(load_sql(name)).order("doc_id")
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_uint32(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
