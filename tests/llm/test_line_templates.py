"""Tests for template-based line deduplication."""

from collections import defaultdict
from itertools import product

from crosswave.llm.line_templates import drop_recurring_lines, find_recurring_lines
from crosswave.llm.queries import texts_without_recurring_lines
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    make_documents_with_bad_ids,
)
from tests.support import read_table_rows

BODIES = {doc_id: prose(doc_id, 12) for doc_id in range(36)}


def collect_cleaned_texts(spark, texts, **options):
    return collect_by_id(
        drop_recurring_lines(documents(spark, texts), **options), "text"
    )


def test_query_drops_recurring_lines_with_few_false_positives(spark, larger_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(larger_dir, "documents")
    }
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    actual = collect_by_id(
        texts_without_recurring_lines(spark, larger_dir), "text", "n_dropped"
    )
    assert actual.keys() == texts.keys()
    assert all(
        len(texts_by_line[line]) < 5
        for text, _ in actual.values()
        for line in text.split("\n")
        if line.strip()
    )
    recurring_count = sum(
        len(texts_by_line[line]) >= 5
        for text in texts.values()
        for line in text.split("\n")
        if line.strip()
    )
    assert (
        0
        < recurring_count
        <= sum(dropped for _, dropped in actual.values())
        <= 1.05 * recurring_count
    )


def test_generalises_variable_fields_and_keeps_other_lines_in_same_leaf(spark):
    def make_boilerplate(n):
        # The names and email addresses are synthetic.
        name = prose(f"name {n % 6}", 1)
        topic = prose(f"topic {n // 6}", 1)
        return [
            f"Page {n} of {n * n}, mail {prose(n, 1)}@example.com",
            f"Posted by {prose(n + 100, 1)} in the evening news",
            f"Written by {name} for our section on {topic}",
            f"{prose('long', 30)} {prose(n + 200, 1)} {prose('notice', 40)}",
        ]

    expected = {
        n: f"{body}\nPosted by {prose(n + 300, 5)}\n{n} {n + 1}"
        for n, body in BODIES.items()
    }
    texts = {
        n: "\n".join([*make_boilerplate(n)[:2], text, *make_boilerplate(n)[2:]])
        for n, text in expected.items()
    }
    assert collect_cleaned_texts(spark, texts) == expected
    assert (
        find_recurring_lines(documents(spark, texts))
        .select("template")
        .distinct()
        .count()
        == 4
    )


def test_line_frequency_counts_only_distinct_documents(spark):
    texts = {n: f"{BODIES[n]}\nin four texts" for n in range(4)} | {
        n: "a much copied text" for n in range(10, 20)
    }
    texts[20] = "\n".join(f"row {n} of one table" for n in range(50))
    at_threshold = {
        n: f"in  five texts \r\n{BODIES[n]}" if n % 2 else f"in five texts\n{BODIES[n]}"
        for n in range(30, 35)
    }
    assert collect_cleaned_texts(spark, texts | at_threshold) == texts | {
        n: BODIES[n] for n in at_threshold
    }


def test_keep_first_preserves_template_in_first_document_and_its_duplicates(spark):
    texts = {n: f"{BODIES[n]}\nvisitor number {n}" for n in range(6)}
    expected = {n: BODIES[n] for n in texts} | {0: texts[0], 9: texts[0]}
    assert (
        collect_cleaned_texts(spark, texts | {9: texts[0]}, keep_first=True) == expected
    )


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(prose(f"line {n}", 6) for n in range(20_000))
    bodies = {n: f"\n \n{BODIES[n]}\n" for n in range(5)} | {
        10: many_lines,
        11: prose(1, 100_000),
    }
    texts = {n: f"Home\n{text}" for n, text in bodies.items()} | {
        20: None,
        21: "",
        22: "Home\nHome",
    }
    docs = make_documents_with_bad_ids(spark, texts)
    result = drop_recurring_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    expected = {n: (text, 1) for n, text in bodies.items()} | {
        20: (None, 0),
        21: ("", 0),
        22: ("", 2),
    }
    assert collect_by_id(result, "text", "n_dropped") == expected
    assert collect_cleaned_texts(spark, {}) == {}


def test_frequent_lines_and_templates_do_not_mask_rarer_templates_in_same_leaf(spark):
    # The bylines and names are synthetic. Each two-word prefix maps to a separate leaf.
    names = [prose(f"name {n}", 3).replace(" ", "") for n in range(1000)]
    lines = ["Posted by admin in the evening news"] * 100
    lines += [f"Posted by {name} in the evening news" for name in names[:5]]
    lines += ["Filed by admin in the evening news"] * 200
    lines += [
        f"Filed by {name} in the evening news" for name in names[:3] * 5 + names[3:5]
    ]
    lines += [f"Sent by {name} in the morning paper" for name in names[:100]]
    lines += [f"Sent by {name} for our evening news" for name in names[100:200]]
    lines += [f"Sent by {name} in the evening news" for name in names[200:205]]
    lines += ["Read by admin in the evening news"] * 1000
    lines += [f"Read by admin in the evening {name}" for name in names[:70]]
    lines += [f"Read by {name} in the evening news" for name in names[70:75]]
    rare_lines = [f"Posted by {name} on a quiet day" for name in names[:4]]
    bodies = {n: prose(n, 12) for n in range(len(lines))}
    rare_texts = {-n: line for n, line in enumerate(rare_lines, 1)}
    assert (
        collect_cleaned_texts(
            spark,
            {n: f"{bodies[n]}\n{line}" for n, line in enumerate(lines)} | rare_texts,
        )
        == bodies | rare_texts
    )


def test_individually_frequent_words_do_not_form_template(spark):
    choices = [prose(f"place {position}", 5).split() for position in range(3)]
    sentences = [f"It was {' '.join(words)}" for words in product(*choices)] * 5
    unique_texts = {
        n: f"{sentence} {prose(n, 3).replace(' ', '')}"
        for n, sentence in enumerate(sentences)
    }
    bodies = {1000 + n: body for n, body in BODIES.items()}
    texts = unique_texts | {
        n: f"{body}\nIt was sent from my desk" for n, body in bodies.items()
    }
    assert collect_cleaned_texts(spark, texts) == unique_texts | bodies


def test_long_templates_are_compared_token_by_token(spark):
    def fill_template(n, length, variable_positions):
        # Build a synthetic template with document-specific words at the variable positions.
        fixed_words = prose(f"form {length}", length).split()
        doc_words = prose(f"entries {n}", length).split()
        return " ".join(
            doc_words[i] if i in variable_positions else fixed_words[i]
            for i in range(length)
        )

    layouts = [
        (20, range(2, 20, 4)),
        (100, range(2, 100, 14)),
        (1000, range(2, 1000, 3)),
    ]
    half_variable = {n: fill_template(n, 60, range(2, 60, 2)) for n in range(6)}
    texts = {
        n: "\n".join([line, *[fill_template(n, *layout) for layout in layouts]])
        for n, line in half_variable.items()
    }
    assert collect_cleaned_texts(spark, texts) == half_variable
