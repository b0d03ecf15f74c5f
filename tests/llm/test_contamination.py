"""Test benchmark contamination detection against a brute-force n-gram lookup in pure Python."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import ascii_lower, documents, edge_case_texts, generate_sentence
from tests.support import assert_rows_equal, collect_dicts, get_physical_plan
from tidegate.llm.contamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def normal_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, *texts in items:
        for tokens in filter(None, map(normal_words, texts)):
            for start in range(max(len(tokens) - ngram_size + 1, 1)):
                ngram_index[tuple(tokens[start : start + ngram_size])].add(
                    "" if item_id is None else str(item_id)
                )
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = normal_words(text), set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - width + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids), sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )


@pytest.mark.parametrize("automaton_bytes", [500_000, 600])
def test_matches_reference_with_single_or_multiple_automata(
    spark, frame, automaton_bytes
):
    # Synthetic benchmark questions and answers.
    rng = random.Random(1)
    source_words = generate_sentence(rng, 120).split()
    items = [
        (item_id, " ".join(source_words[8 * item_id :][:15]), generate_sentence(rng, 3))
        for item_id in range(12)
    ]
    items += [items[0], (100, items[1][1], None), (None, "la la", ""), (7, "?!", "É é")]
    excerpts = [
        " ".join(source_words[rng.randrange(110) :][: rng.randint(8, 40)])
        for _ in range(40)
    ]
    texts = [
        f"{generate_sentence(rng, 4)} {excerpt.upper().replace(' ', ', ')}"
        for excerpt in excerpts
    ] + edge_case_texts()
    texts += [
        items[3][2],
        f"x{items[3][2]}",
        " ".join(source_words[:5]),
        " ".join(source_words[5:10]),
        "la",
        "la",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    options = {"item_texts": ["question", "answer"], "automaton_bytes": automaton_bytes}
    result_df = find_contamination(
        documents(spark, rows), frame(BENCHMARK_SCHEMA, *items), **options
    )
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "item_ids", "size(passages)"
        ),
        reference_contamination(rows, items, 10),
    )


def test_passage_offsets_index_original_text_and_matches_do_not_span_documents(
    spark, frame
):
    text = "Über 😀: WHAT is\n(two) plus two?! Nobody knows."
    input_df = frame(
        "doc_id BIGINT, text STRING", (1, text), (2, "what is two"), (3, "plus two")
    ).coalesce(1)
    result_df = find_contamination(
        input_df, frame("item_id STRING, text STRING", ("q", "What is two plus two?"))
    )
    assert "Exchange" not in get_physical_plan(result_df)
    passages = {
        row["doc_id"]: [text[span["start"] : span["stop"]] for span in row["passages"]]
        for row in collect_dicts(result_df)
    }
    assert passages == {1: ["WHAT is\n(two) plus two"], 2: [], 3: []}


def test_preserves_uncontaminated_rows_and_handles_empty_inputs(spark, frame):
    input_df = documents(spark, [(1, "a leaked answer"), (2, "an answer"), (3, None)])
    benchmark_df = frame("item_id INT, text STRING", (1, "Leaked answer"))
    assert_rows_equal(
        drop_contaminated(input_df, benchmark_df), input_df.filter("doc_id > 1")
    )
    assert_rows_equal(drop_contaminated(input_df, benchmark_df.limit(0)), input_df)
    assert collect_dicts(drop_contaminated(input_df.limit(0), benchmark_df)) == []
