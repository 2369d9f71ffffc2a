"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaylake.llm.pre_tokens import read_tokenizer
from assaylake.sources.tables import literal_table, table_path
from tests.support import sort_rows

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *"row set size score length start key count rank offset copies budget weight label".split(),
    *"words spots secrets n_tokens digest threshold target expected_grade _salt a.b".split(),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "?!",
    "Ünïcödé ΣΊΣΥΦΟΣ 漢字 😀 nul\x00byte\u00a0nbsp \u2003 em",
    "x" * 20_000,
    "again " * 5_000,
]


def generate_prose(seed: int, length: int = 60, vocab_size: int = 5000) -> str:
    """Generate synthetic text in which every third word is an English stop word."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "to", "in"]
    return " ".join(
        rng.choice(stop_words) if position % 3 == 2 else f"w{rng.randrange(vocab_size)}"
        for position in range(length)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(99)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return literal_table(spark, rows, schema).repartition(3)


def corpus_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_corpus(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column] for row in df.select("doc_id", column).orderBy("doc_id").collect()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: list[str | None], path: str | None = None
) -> list[list[int]]:
    """Return the token IDs from encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            path = Path(table_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return sort_rows(connection.execute(sql).fetchall())
