"""Check that the corpus queries return the same columns and rows as their DuckDB reference SQL."""

import random

import duckdb
import pyarrow as pa
import pytest

from newsloom.llm import queries, queries_sql
from newsloom.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, get_test_data_dir, generate_text

TABLES = "documents", "benchmark", "embeddings"

# Maps each query to an output column that is truthy for the rows it flags.
FINDING_INDICATORS = {
    "benchmark_contamination": "contaminated",
    "repeated_passage_removal": "n_removed",
    "near_duplicate_documents": "n_links",
    "repeated_line_removal": "n_removed",
    "near_duplicate_embeddings": "n_links",
}


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory) -> str:
    """Write synthetic tables where most rows are edits of earlier ones, so many are near a threshold."""
    rng = random.Random(11)
    line_pool = [generate_text(i, rng.randint(1, 25)) for i in range(60)] + [
        "",
        " \t",
        "\r",
    ]
    texts, vectors = [], []
    for i in range(150):
        is_new = i % 10 == 0
        lines = (
            rng.choices(line_pool, k=rng.randint(2, 14))
            if is_new
            else list(rng.choice(texts))
        )
        edit_index = rng.randrange(len(lines))
        edits = [
            lines[edit_index],
            lines[edit_index].upper(),
            f" {lines[edit_index]}\r",
            *rng.sample(line_pool, 3),
        ]
        lines[edit_index : edit_index + rng.randint(0, 2)] = [rng.choice(edits)]
        texts.append(lines)
        base_vector = (
            [rng.gauss(0, 1) for _ in range(8)] if is_new else rng.choice(vectors)
        )
        vectors.append([x + rng.gauss(0, 0.35) for x in base_vector])
    texts = [
        *map("\n".join, [*texts, texts[0] * 3]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    vectors += vectors[:9] + edge_case_vectors * 4
    rng.shuffle(texts)
    # Add single repeated lines just below and at the word count and document frequency thresholds.
    for word_count, doc_freq in (9, 3), (10, 3), (2, 9), (3, 10):
        line = generate_text(("lone", word_count), word_count)
        texts += [
            f"{generate_text((word_count, i), 6)}\n{line}" for i in range(doc_freq)
        ]
    rows_by_table = {
        "documents": [
            (3 * i - 20, text, None, "web", None) for i, text in enumerate(texts)
        ],
        "benchmark": list(
            enumerate(
                [*(f"{line}, and so?" for line in line_pool[:20]), *EDGE_CASE_TEXTS]
            )
        ),
        "embeddings": [
            (i, v, rng.choice([0, 0, 0, 1, None])) for i, v in enumerate(vectors)
        ],
    }
    data_dir = tmp_path_factory.mktemp("tangled")
    for name in TABLES:
        table = spark.createDataFrame(rows_by_table[name], SCHEMAS[name]).toArrow()
        duckdb.from_arrow(table).write_parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_and_compare_with_sql(spark, query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, query.upper())))
    actual = getattr(queries, query)(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return actual


@pytest.mark.parametrize("query", FINDING_INDICATORS)
def test_matches_sql_on_near_duplicates_and_edge_cases(spark, tangled, query):
    indicators = run_and_compare_with_sql(spark, query, tangled)[
        FINDING_INDICATORS[query]
    ].to_pylist()
    assert 20 < sum(map(bool, indicators)) < len(indicators) - 20


@pytest.mark.parametrize("query", FINDING_INDICATORS)
def test_matches_sql_on_sample_data(spark, query):
    assert run_and_compare_with_sql(spark, query, get_test_data_dir("sf0.01")).num_rows
