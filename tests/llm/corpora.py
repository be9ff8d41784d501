"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "one two three four",
    "It's  we'll\n\n  THEY'RE\t'd end.\nNext, line.. x,y",
    "no\u00a0break\u00a0 wide\u3000 \u2003em \u0085 next\x1c field\x00nul",
    "naïve café İstanbul ΑΣ 日本語の文 😀😀 e\u0301",
    "before<|endoftext|> after <|endoftext|><s> </s>",
    "1234567 3.14 ### $$$ | | <b>",
    "a" * 3_001,
    " " * 500 + "x" + "\n" * 300,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc size digest count row hash rank score kept language measures sums carried address host rule window "
    "cell probability tokens toxic class_id component_id n_tokens token_ids odd.name"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri mo lu sa ke di po va"
) -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with doc_id, text, the columns in ``extra_ddl`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(
            spark, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}", rows
        )
    )


def sample_texts(data_dir: str, count: int) -> list[str]:
    return pq.read_table(f"{data_dir}/documents.parquet")["text"][:count].to_pylist()
