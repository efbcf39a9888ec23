"""Test that winnowing removes the same lines as a brute-force comparison of each run with all earlier runs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plantseries.llm import jobs
from plantseries.llm.line_dedup import WHITE_SPACE, remove_repeated_runs
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import physical_plan, collect_sorted_tuples


def brute_force_dedup(rows, min_lines=3, min_words=50):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.strip(WHITE_SPACE))
            for line_no, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        removed = set()
        for start in range(len(non_blank)):
            run, n_words = (), 0
            for line_no, line in non_blank[start : start + 2 * min_lines]:
                run = (*run, line)
                n_words = n_words + len(line.encode().split())
                if run in seen and (len(run) >= min_lines or n_words >= min_words):
                    removed.update(range(non_blank[start][0], line_no + 1))
                seen.add(run)
        for line_no, line in enumerate(lines):
            if line_no - 1 in removed and not line.strip(WHITE_SPACE):
                removed.add(line_no)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, deduped_text if removed else text, sorted(removed)))
    return result


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    paragraph = random_text(0, 50)
    rows = [
        (1, f"a\nb\nc\nd\n{paragraph}\n{random_text(1, 49)}"),
        (2, "own\n  b\r\n\nc\nd\t\nend"),
        (3, f"a\nb\nother\n{random_text(1, 49)}"),
        (4, f"before\n\n{paragraph}\n\nafter"),
        (5, "x\nx\nx\nx\nx"),
        (6, "a\nb\nc"),
    ]
    result_df = remove_repeated_runs(make_documents_df(spark, rows))
    assert "Python" not in physical_plan(result_df)
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_lines") == [
        (*rows[0], []),
        (2, "own\nend", [1, 2, 3, 4]),
        (*rows[2], []),
        (4, "before\n\nafter", [2, 3]),
        (5, "x", [1, 2, 3, 4]),
        (6, "", [0, 1, 2]),
    ]


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 7), (5, 12)])
def test_finds_all_duplicate_runs_in_skewed_data(
    spark, as_if_huge, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *["a very common line"] * 6,
        *(random_text(n, 1 + n % 9) for n in range(14)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for n in rng.sample(range(-500, 500), 300)
    ]
    result_df = remove_repeated_runs(
        make_documents_df(spark, rows), min_lines, min_words
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(rows, min_lines, min_words)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "\n".join(str(n % 30_000) for n in range(60_000))
    run = "one\ntwo\nthree"
    rows = [(1, long_text), (None, run), (2, run), (2, run)]
    source_df = make_documents_df(spark, [*edge_case_documents(), *rows]).withColumn(
        "removed_lines", lit("replaced")
    )
    actual = remove_repeated_runs(source_df).collect()
    expected = [
        *edge_case_documents(),
        (1, "\n".join(map(str, range(30_000)))),
        (None, ""),
        (2, run),
        (2, run),
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert_clashing_columns_preserved(actual)
    assert remove_repeated_runs(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_documents(spark, larger_sample_dir):
    expected = brute_force_dedup(
        read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_tuples(jobs.deduplicate_lines(spark, larger_sample_dir))
        == expected
    )
