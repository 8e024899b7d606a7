"""Builders for small test corpora. All text, insults and addresses are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.sources.tables import local_table

# Column names that the operators use internally or in their output.
CLASHING_NAMES = """
    doc_key row found size draw pattern node cell pack bucket label score rule host text_hash origin
    payload sha1 place first lang_pred predicted taken_for _salt
""".split()

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "12 34 !!",
    "É\xa0b\x0bc\x00d 🌌\r\n",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: Random, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate ``num_words`` random words of two to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1, "za zo zu zy ze zi")
    return " ".join(words)


def sort_in_corpus_order(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def table(
    spark, rows, schema: str = "doc_id bigint, text string", parts: int = 3
) -> DataFrame:
    """Build a DataFrame with ``parts`` partitions and a column for each of ``CLASHING_NAMES``."""
    clashing_columns = dict.fromkeys(CLASHING_NAMES, F.lit("other"))
    return (
        local_table(spark, rows, schema)
        .repartition(parts)
        .withColumns(clashing_columns)
    )
