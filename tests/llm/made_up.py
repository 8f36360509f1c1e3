"""Small synthetic corpora and shared test helpers."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\tTabs\x0bbetween\x0cfour\r\nwords ",
    "no break thin　wide \x1c\x85 spaces",
    "nul\x00 nul\x00\x00 bytes",
    "Ünï ΣΑΣ İstanbul é かな 漢字 🙂🙂 ²½٣",
    "it's we'll I'd 'tis ''s x 's 'S don't're",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|><|startoftext|>'s",
]


def words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words. Different seeds produce disjoint words."""
    rng = random.Random(str(seed))
    return [f"{rng.getrandbits(48):x}{'x' * rng.randrange(9)}" for _ in range(count)]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def documents(spark: SparkSession, rows: list[tuple] | dict | enumerate) -> DataFrame:
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return spark.createDataFrame(pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one with a dot in its name, all set to the literal ``mine``."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*column_names, "odd.name")]
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_test_data_dir(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
