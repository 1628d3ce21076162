"""Test boilerplate removal against a reference implementation that uses exact distinct site counts."""

import random
import re
import string
from collections import defaultdict

from starload.llm.line_dedup import remove_boilerplate
from starload.llm.queries import texts_without_boilerplate
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["doc_id", "n_lines", "n_removed", "text"]


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(string.whitespace) and site is not None:
                sites_by_line[line.strip(string.whitespace)].add(site)
    for doc_id, text, _, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(string.whitespace)]) < min_sites
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), (
            None if text is None else "\n".join(retained_lines)
        )


def test_sample_matches_reference_without_python_udfs(spark, sample, capsys):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_rows(sample, "documents")
    ]
    expected = list(reference_line_dedup(rows, 10))
    actual_df = texts_without_boilerplate(spark, sample)
    assert any(row[2] for row in expected)
    assert_same_rows(actual_df, expected)
    actual_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = make_edge_case_rows() + [
        (i, f"house style\nstory {i}", None, "hot") for i in range(300)
    ]
    rows += [
        (500, f" Accept cookies\r\n\nown {site}\nAccept cookies", None, site)
        for site in "abc"
    ]
    rows += [(600, "two sites\nline", None, site) for site in ("a", "b", None)]
    rows += [(None, "Accept cookies", None, None)] * 2
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(create_documents_df(spark, rows)), min_sites=3
    )
    expected = [(*row, "extra", "extra") for row in reference_line_dedup(rows, 3)]
    assert_same_rows(cleaned_df.select(*RESULT_COLUMNS, "key", "`a.b`"), expected)


def test_result_is_exact_near_threshold_with_low_precision_sketch(spark, large_tables):
    rng = random.Random(1)
    lines_by_site = defaultdict(list)
    for i, n_sites in enumerate([1, 20, *[98, 99, 100, 101] * 8, 390]):
        for site in rng.sample(range(400), n_sites):
            lines_by_site[site].append(f"line {i}")
    rows = [
        (site, "\n".join(lines), None, str(site))
        for site, lines in lines_by_site.items()
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=100, precision=7
    )
    assert_same_rows(cleaned_df.select(RESULT_COLUMNS), reference_line_dedup(rows, 100))


def test_empty_table(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
