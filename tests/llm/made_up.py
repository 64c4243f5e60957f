"""Test data builders for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b",
    "  ",
    "\U0001f697 中文 é",
    "x" * 5000,
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents. Each id defaults to the index of its text."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names to test for column name collisions."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words mixed with stop words. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if index % 4 == 0
            else "".join(rng.choices("aeinorst", k=rng.randint(3, 8)))
        )
        for index in range(length)
    ]


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
