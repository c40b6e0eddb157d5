"""Helpers for small test corpora. All text is synthetic, including the insults and garbled text."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from random import Random

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.bpe import get_tokenizer_path
from lotledger.llm.chunks import SPLIT_PATTERN
from lotledger.llm.queries import RANK_FILE
from tests.support import create_df

INSULTS = ["blockhead", "nitwit", "dunce", "numbskull"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "One two  three\tfour",
    "one two three four",
    "Élan élan ÉLAN    x　　y \u0085z",
    "it's they're I'LL 'd don't '' 's",
    "trailing space \n\n",
    "\n\nleading\x00nul \x1c\x1f separators",
    "日本語のテキスト 🙂👩‍👩‍👧 ١٢٣ 12345678901234567890",
    "before <|endoftext|> after",
    "=" * 700,
    "ab" * 1500,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Return ``count`` random words drawn from a synthetic vocabulary of the given size."""
    numbers = (str(rng.randrange(vocabulary)) for _ in range(count))
    return [
        number.translate(str.maketrans("0123456789", "aeioustnrl"))
        for number in numbers
    ]


def mutate_words(rng: Random, words: list[str], num_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``num_changes`` of them replaced by unique random words."""
    result = list(words)
    for position in rng.sample(range(len(words)), num_changes):
        result[position] = f"x{rng.getrandbits(40):x}"
    return result


def inject_insults(rng: Random, words: list[str]) -> list[str]:
    result = list(words)
    for insult in rng.sample(INSULTS, 2):
        result.insert(rng.randrange(len(result) + 1), insult)
    return result


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns whose names collide with columns an operator uses itself."""
    return df.withColumns({name: F.lit("own") for name in names})


def build_tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, get_tokenizer_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
