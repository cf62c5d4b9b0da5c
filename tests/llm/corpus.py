"""Small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.builders import frame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row digest node root copies times number document size start block lane rank copy piece length
    ids offset sequence_id score toxic held_out fingerprint component_id kinds replaced n_words kept
    quality words shard host path rule verdict members target taken turn tie _piece _total
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


# Nulls in each column, empty and very long texts, special characters, ties, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "One", "a"),
    (5, "oNE two", "b"),
    (6, "ÉCOLE école İ ẞ 😀  x  y\x1cz\x00 \x85 end", "é"),
    (7, generate_text(7, 30_000), "b"),
    (8, "x" * 20_000, "b"),
    (9, "same same same same same\n\nsame same same same same\n \n \n", None),
    (10, generate_text(10, 80), "a"),
    (10, generate_text(10, 80), "a"),
    (10, generate_text(11, 80), "b"),
    (None, generate_text(10, 80), "a"),
    (None, generate_text(12, 60), None),
    (None, None, None),
    (-(2**62), "It's <|endoftext|>  here,\n\n and... there!!", "B"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame with extra columns every operator must tolerate."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    extra_columns["a.map"] = create_map(lit("key"), lit(1))
    return frame(spark, "doc_id long, text string, source string", rows).withColumns(
        extra_columns
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted([components[src], components[dst]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    frozen_by_id = {
        id(members): frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }
    return {node: frozen_by_id[id(members)] for node, members in components.items()}
