"""Small test corpora. All texts, pages and conversations in this directory are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df

# Texts that tend to break tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "ONE two",
    "it's  they'll\n\n we've \n",
    "a  b   c　\td\u0085 e\x1c f   g",
    "ÉTÉ été İstanbul ß 漢字 かな 🙂 🙂",
    "nul\x00inside 123 4.5e6 !!! ...",
    "before <|endoftext|> after<|endoftext|>\n<|endoftext|>",
]


def make_documents_df(spark, texts, partitions: int = 1) -> DataFrame:
    """Build a DataFrame with a zero-based `doc_id` and a `text` column."""
    return with_partitions(
        make_df(spark, list(enumerate(texts)), "doc_id long, text string"), partitions
    )


def with_partitions(df: DataFrame, partitions: int) -> DataFrame:
    return df.coalesce(1) if partitions == 1 else df.repartition(partitions)


def random_text(seed: int, num_words: int, vocabulary: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
