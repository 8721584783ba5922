"""Synthetic texts and reference implementations for testing the operators."""

import random
import re

import pyarrow.parquet as pq

from modelmill.runtime import create_local_dataframe

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "Score predicted lang_pred rejected slot shard host kept ids fingerprint component_id "
    "n_words id row others first _hot _lane _0 a.b"
).split()
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)


def random_text(seed, count: int) -> str:
    """Generate a text of `count` random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrd", k=rng.randint(3, 8))) for _ in range(count)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 34 !?",
    "One",
    "  Mixed\tWHITE\r\n\r\nspace \x0bhere ",
    "no\xa0break wide \x85 next\x1c　 line \n\nsep\xa0\n x",
    "ÉCOLE Straße İstanbul 日本語 🙂🙂 é ́",
    "it's they'LL  'quoted'   <|endoftext|> nul\x00byte",
    "again " * 70,
    "same line\n" * 30,
    "x" * 30_000,
    random_text("long", 20_000),
    random_text("twin", 60),
    random_text("twin", 60),
]


def edge_case_rows() -> list[tuple]:
    """Return one row per edge-case text (ID = index), plus a duplicate row and a null-ID row."""
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 3 else None,
            "site" if doc_id % 4 else None,
            None,
            *extra_values,
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[5],
        (None, random_text("nameless", 60), *[None] * (3 + len(CONFLICTING_COLUMNS))),
    ]


def documents(spark, texts):
    """Create a documents DataFrame from a dict of ID to text, or a list with indices as IDs."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def read_table_as_dict(data_dir: str, table_name: str, key: str, value: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[key, value])
    return dict(zip(table[key].to_pylist(), table[value].to_pylist()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
