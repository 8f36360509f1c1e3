import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsloom.llm import queries
from newsloom.llm.tables import SCHEMAS
from newsloom.llm.tokenizing import get_tokenizer_path
from tests.llm.made_up import index_by_id, generate_text, with_conflicting_columns

# An invented word used as a placeholder for toxic language.
TOXIC_WORD = "blorgish"
ITEM = generate_text("item", 20)
FOOTER = "Home\nAbout us\nContact"


def write_tables(spark, data_dir, **tables) -> str:
    for name in "documents", "labels", "benchmark":
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def to_document_rows(texts) -> list[tuple]:
    return [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]


def test_pipeline_applies_all_filters_and_keeps_clean_documents(spark, tmp_path):
    toxic_texts = {n: f"{generate_text(n, 40)} {TOXIC_WORD}" for n in range(30)}
    clean_texts = {n: generate_text(n, 80) for n in range(30, 90)} | {
        90: f"first\n{FOOTER}",
        91: None,
        92: "",
    }
    dirty_texts = {
        100: f"{generate_text('long', 30_000)} {TOXIC_WORD}",
        101: FOOTER,
        102: clean_texts[40],
        103: f"{clean_texts[41]} and more",
        104: f"{generate_text('leak', 30_000)} {ITEM}",
        105: f"second\n{FOOTER}",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=to_document_rows((toxic_texts | clean_texts | dirty_texts).items()),
        labels=[(n, 1, int(n in toxic_texts)) for n in range(80)],
        benchmark=[(1, ITEM)],
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    actual = index_by_id(corpus_pipeline.run(spark, data_dir))
    expected = {doc_id: text or "" for doc_id, text in clean_texts.items()} | {
        105: "second"
    }
    assert {
        doc_id: tokenizer.decode(row.ids) for doc_id, row in actual.items()
    } == expected
    assert all(
        row.decodes_back and row.n_chars == len(expected[i])
        for i, row in actual.items()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 50_000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = spark.createDataFrame(
        [*to_document_rows(texts), (None,) * 5], SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(
        docs_df, "n_removed", "_rest", "component_id", "toxic_probability", "item_id"
    )
    result_df = stage(
        spark, docs_df, write_tables(spark, tmp_path, labels=[(None, None, None)])
    )
    if name == "bpe":
        assert [row.decodes_back for row in result_df.collect()] == [True] * 7
    else:
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) == set(
            docs_df.collect()
        )


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).count() == 0
