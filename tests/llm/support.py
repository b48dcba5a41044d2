"""Small synthetic corpora for testing the text operators."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import get_sample_dir

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "text_hash",
    "n_words",
    "node",
    "score",
    "spans",
    "shard",
    "kept",
    "hit_words",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and IDs, and rare characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 20_000),
        (9007, generate_text(9007, 70)),
        (9007, generate_text(9007, 70)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9009, 61)),
        (None, generate_text(9010, 62)),
        (None, None),
        (-(2**62), "ÉCOLE École   İß 😀😀 漢字かな  x\u0085y \x00\x1c é K"),
        (9011, "go " * 400),
    ]


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
