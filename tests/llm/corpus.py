"""Synthetic texts for the corpus tests, and helpers for building tables from them."""

from collections.abc import Iterable, Mapping
from itertools import accumulate, product
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.llm.tables import SCHEMAS
from keelsync.session import create_local_dataframe

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wä ço ñe".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "İstanbul ΟΔΟΣ Straße ǅ ſ K",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile",
    "日本語のテキスト 🙂 e\u0301 \ufeff \x00 end",
    "it's they'll 'S  12345 ½ ...  \n\n  <|endoftext|> x ",
]

# Names that could collide with the operators' output or temporary columns.
CLASHING_NAMES = (
    "row row_key _key _computed _lines _dropped _found _salt _copy key a.b".split()
)


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words with Zipf frequencies, as in natural language."""
    words = Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def preserves_clashing_columns(rows: Iterable) -> bool:
    return {row[name] for row in rows for name in CLASHING_NAMES} == {"mine"}


def write_corpus(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, list[tuple]]
) -> str:
    """Write every corpus table to `data_dir`. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        df = create_local_dataframe(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
