"""Tests for template line removal, using synthetic boilerplate and a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.corpora import documents, edge_case_texts, generate_sentence, words
from tests.support import assert_rows_equal, collect_dicts, get_physical_plan
from tidegate.llm import line_templates
from tidegate.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)


def pages(count):
    """Yield the lines of synthetic pages, each mixing two unique sentences with templated boilerplate."""
    rng = random.Random(1)
    for page_number in range(count):
        yield [
            f"Posted on 2024-01-{page_number:02} by {''.join(words(rng, 3))} in the forum",
            generate_sentence(rng, 12),
            "",
            f"Write to us at user{page_number}@example.org\r",
            generate_sentence(rng, 7),
            "All  rights\treserved." if page_number % 2 else "All rights reserved.",
            f"{page_number} {page_number + 1}",
        ]


def reference_dropped_lines(rows, tree):
    def parse_line(line):
        tokens = re.findall(r"[^ \t\r]+", line)
        is_variable = [bool(re.search("[0-9@/]", token)) for token in tokens]
        tokens = (
            tokens
            if all(is_variable)
            else [
                "<*>" if masked else token for token, masked in zip(tokens, is_variable)
            ]
        )
        leaf = (len(tokens), *tokens[: tree.depth])
        suffix = tokens[tree.depth :]
        bounds = [len(suffix) * i // tree.fields for i in range(tree.fields + 1)]
        return tuple(tokens), [
            (leaf, start, tuple(suffix[start:stop]))
            for start, stop in zip(bounds, bounds[1:])
            if stop > start
        ]

    lines = [
        (doc_id, line_index, *parse_line(line))
        for doc_id, text in rows
        for line_index, line in enumerate((text or "").split("\n"))
    ]
    field_counts = Counter(field for *_, fields in lines for field in fields)
    lines_by_template = defaultdict(set)
    for doc_id, line_index, tokens, fields in lines:
        frequent_counts = sorted(
            field_counts[field]
            for field in fields
            if field_counts[field] >= tree.min_documents
        )
        constants = [
            field
            for field in fields
            if field_counts[field] in frequent_counts
            and 2 * field_counts[field] > frequent_counts[len(frequent_counts) // 2]
        ]
        constant_token_count = tree.depth + sum(len(field[2]) for field in constants)
        is_template = (
            constants
            and tree.min_constant_tokens <= constant_token_count < len(tokens)
            and constant_token_count / len(tokens) >= tree.similarity
        )
        if tokens:
            lines_by_template[tuple(constants) if is_template else tokens].add(
                (doc_id, line_index)
            )
    recurring = [
        occurrences
        for occurrences in lines_by_template.values()
        if len({doc_id for doc_id, _ in occurrences}) >= tree.min_documents
    ]
    dropped = [
        (doc_id, line_index)
        for occurrences in recurring
        for doc_id, line_index in occurrences
        if doc_id != min(occurrences)[0]
    ]
    return [
        (
            doc_id,
            sorted(
                line_index
                for line_doc_id, line_index in dropped
                if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in rows
    ]


def test_drops_template_lines_and_keeps_prose_numeric_and_blank_lines(spark):
    page_lines = list(pages(12))
    input_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(page_lines)]
    )
    cleaned_df = drop_template_lines(input_df, keep_first=False)
    assert cleaned_df.columns == input_df.columns
    expected = [
        (doc_id, "\n".join(lines[i] for i in (1, 2, 4, 6)), [0, 3, 5])
        for doc_id, lines in enumerate(page_lines)
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "dropped_lines"), expected)
    templates = [
        "Posted on <*> by <*> in the forum",
        "Write to us at <*>",
        "All rights reserved.",
    ]
    assert_rows_equal(
        find_recurring_templates(input_df), [(template, 12) for template in templates]
    )


def test_keeps_lines_in_first_document_and_ignores_repeats_within_a_document(spark):
    rows = [
        (3, "menu"),
        (2, "menu\nmenu\n"),
        (None, "menu\nrest"),
        (5, "own\n" * 9),
        (5, "own\n" * 9),
        (6, None),
        (7, ""),
    ]
    cleaned_df = drop_template_lines(
        documents(spark, rows), TemplateTree(min_documents=2)
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(3, ""), rows[1], (None, "rest"), *rows[3:]],
    )


def test_dropped_lines_match_reference_on_repetitive_random_input(spark):
    rng = random.Random(2)
    tree = TemplateTree(min_documents=3, fields=4)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "x1", "y2"], [30, 4, 2, 1, 1], k=rng.randint(0, 11)
            )
        )

    rows = list(
        enumerate(
            ["\n".join(generate_line() for _ in range(6)) for _ in range(300)]
            + edge_case_texts()
        )
    )
    cleaned_df = drop_template_lines(documents(spark, rows), tree)
    assert_rows_equal(
        cleaned_df.select("doc_id", "dropped_lines"),
        reference_dropped_lines(rows, tree),
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, monkeypatch):
    assert collect_dicts(drop_template_lines(documents(spark, []))) == []
    monkeypatch.setattr(line_templates, "materialize", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(drop_template_lines(documents(spark, [(1, "a")]))),
    )
