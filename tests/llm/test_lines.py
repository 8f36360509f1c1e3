import random
from collections import Counter

import pytest

from newsloom.llm import queries
from newsloom.llm.lines import remove_repeated_lines
from newsloom.llm.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_line_dedup(texts: dict, run_lines: int, common_docs: int = 10) -> dict:
    """Deduplicate lines in document ID order, tracking all sliding windows up to ``run_lines`` long."""
    doc_freq = Counter(
        stripped
        for text in texts.values()
        for stripped in {line.strip(" \t\r\f\v") for line in (text or "").split("\n")}
    )
    seen_windows, seen_docs, result = set(), set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        non_blank = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        removed = set()
        for length in range(1, run_lines + 1):
            for start in range(len(non_blank) - length + 1):
                line_numbers, window = zip(*non_blank[start : start + length])
                if window in seen_windows and (
                    length == run_lines
                    or len(" ".join(window).encode().split()) >= 10
                    or any(doc_freq[stripped] >= common_docs for stripped in window)
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen_windows.add(window)
        normalized_doc = tuple(stripped for _, stripped in non_blank)
        if normalized_doc and normalized_doc in seen_docs:
            removed.update(range(non_blank[0][0], non_blank[-1][0] + 1))
        seen_docs.add(normalized_doc)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (doc_id, text and deduplicated_text, len(lines), len(removed))
    return result


def test_removes_later_duplicate_runs_and_keeps_shorter_repeats(spark):
    texts = {
        1: "a\nb\nc\nd\ne",
        2: "new\n b\r\n\nc\nd\ne\nend",
        3: "a\nb\nother\nd\ne",
        4: "a\nb\nc\nd\ne",
        5: "x\ny\nz\n\nx\ny\nz",
    }
    assert index_by_id(remove_repeated_lines(documents(spark, texts))) == {
        1: (1, texts[1], 5, 0),
        2: (2, "new\nend", 7, 5),
        3: (3, texts[3], 5, 0),
        4: (4, "", 5, 5),
        5: (5, "x\ny\nz\n", 7, 3),
    }


def test_removes_single_boilerplate_line_and_keeps_infrequent_short_line(spark):
    texts = {n: f"top {n}\nShare this\nmiddle {n}\nYes." for n in range(9)}
    texts |= {9: "top 0\n\nShare this\nend", 8: f"{texts[8]}\nagain\nYes."}
    actual = index_by_id(remove_repeated_lines(documents(spark, texts)))
    expected = {n: text.replace("Share this\n", "") for n, text in texts.items()}
    assert {n: row.text for n, row in actual.items()} == expected | {
        0: texts[0],
        9: "end",
    }


def test_removes_long_one_or_two_line_repeats_and_short_duplicate_documents(spark):
    ten_words = generate_text(1, 10)
    nine_words = generate_text(2, 9)
    two_lines = f"{generate_text(3, 5)}\n{generate_text(4, 5)}"
    first_doc = f"{ten_words}\nshort\n{nine_words}\n{two_lines}"
    cases = [
        (first_doc, first_doc),
        (ten_words, ""),
        (f"a\n{ten_words}\n\nshort\nb", "a\nb"),
        (f"c\n{two_lines}\nd", "c\nd"),
        (nine_words, nine_words),
        (nine_words, ""),
        (f"e\n{nine_words}", f"e\n{nine_words}"),
    ]
    actual = index_by_id(
        remove_repeated_lines(documents(spark, enumerate(text for text, _ in cases)))
    )
    assert [actual[doc_id].text for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]


# With common_docs=10 every single-letter line is boilerplate; with 1,000 none is, so only
# winnowing detects the duplicate runs.
@pytest.mark.parametrize(
    "run_lines, common_docs", [(1, 1_000), (3, 1_000), (5, 1_000), (3, 10)]
)
def test_winnowing_detects_all_duplicate_runs(
    spark, no_broadcasts, run_lines, common_docs
):
    rng = random.Random(run_lines)
    texts = [
        "\n".join(rng.choices([*"aaabcdef", ""], k=rng.randrange(25)))
        for _ in range(300)
    ]
    long_doc_lines = words("long", 150_000)
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "\n".join(long_doc_lines),
                "\n".join([*long_doc_lines[9:], "tail"]),
            ]
        )
    )
    actual = index_by_id(
        remove_repeated_lines(documents(spark, texts), run_lines, 10, common_docs)
    )
    assert actual == brute_force_line_dedup(texts, run_lines, common_docs)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a"),
        (2, "a\nb\nc\nd"),
        (None, "a\nb\nc"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "_cut", "n_removed", "lines", "row", "count"
    )
    actual = index_by_id(remove_repeated_lines(docs_df))
    assert {doc_id: (row.text, row.n_removed) for doc_id, row in actual.items()} == {
        1: ("a\nb\nc", 0),
        2: ("d", 3),
        None: ("a\nb\nc", 0),
    }
    assert {
        actual[2][name] for name in ("_cut", "lines", "row", "count", "odd.name")
    } == {"mine"}


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark):
    texts = dict(
        read_table(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.repeated_line_removal(spark, get_test_data_dir("sf0.01"))
    assert index_by_id(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_line_dedup(texts, 3)
