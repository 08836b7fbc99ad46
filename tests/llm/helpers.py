"""DataFrame builders and synthetic text generators for the corpus tests."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from lanecost.sources.tables import input_path, create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def generate_random_text(seed, num_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(input_path(folder, name)).to_pylist()


def sha256(value: str | bytes) -> str:
    """Return the lowercase SHA-256 hex digest."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
