"""Small test corpora. All texts, addresses and keys are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.execution import create_literal_df

_SYLLABLES = "ba be do fi gu ha je ko lu ma ne pi ro sa te vu wa zi ré mö".split()
_FUNCTION_WORDS = "the of and to a in is that".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE  two\tthree",
    "no\u00a0break\u2003space\x1cseparator\x85line and a\x00nul",
    "😀 Émile ÉMILE émile İ ß ΣΑΣ e\u0301 \u0301 漢字 it's ^ a^ <|endoftext|>x",
    "a a a a a a a a a a a a",
    "line\nline\n line\n\nline\r\n \n ",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def word(draw: random.Random) -> str:
    if draw.random() < 0.3:
        return draw.choice(_FUNCTION_WORDS)
    return "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 4)))


def prose(draw: random.Random, n_words: int) -> str:
    separators = (
        draw.choices([" ", ". ", ".\n"], [90, 7, 3])[0] for _ in range(n_words)
    )
    return (
        "".join(word(draw) + separator for separator in separators).rstrip(". \n") + "."
    )


def junk(draw: random.Random, n_words: int) -> str:
    """Generate low-quality text by corrupting random prose in one of four ways."""
    words = words_of(prose(draw, n_words))
    return draw.choice(
        [
            " ".join(token + draw.choice("#$%&*") * 3 for token in words),
            " ".join(token.upper() + "!!" for token in words),
            " | ".join(token for token in words if len(token) > 4),
            " ".join(token for token in words[: n_words // 4] for _ in range(4)),
        ]
    )


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = words_of(text)
    for _ in range(n_edits):
        pos = draw.randrange(len(words))
        words[pos : pos + draw.randint(0, 1)] = [word(draw)][: draw.randint(0, 3)]
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with output and intermediate columns."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(statement: str, **tables) -> list[dict]:
    """Run SQL in DuckDB. Each table is a DataFrame or a directory containing a Parquet table of that name."""
    with duckdb.connect() as connection:
        for name, source in tables.items():
            is_dir = isinstance(source, str)
            connection.register(
                name,
                (
                    pq.read_table(Path(source, f"{name}.parquet"))
                    if is_dir
                    else source.toArrow()
                ),
            )
        return connection.sql(statement).to_arrow_table().to_pylist()
