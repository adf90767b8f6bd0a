import random
from collections import defaultdict

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    lower,
    generate_text,
)
from tests.support import assert_same_rows
from threadtone.llm.line_dedup import (
    apply_bitmaps,
    drop_shared_lines,
    build_keep_bitmaps,
)

FOOTER = "This made-up footer is found on very many pages."


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def test_matches_reference_implementation(spark, many_tasks):
    rng = random.Random(0)
    common_lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        "",
        "short",
        "🙂" * 39,
        "🙂" * 40,
        "É" * 40,
        "é" * 40,
    ]
    rare_lines = [generate_text(n, 12) for n in range(120)]
    texts = [
        "\n".join(rng.choices(common_lines, k=3) + rng.choices(rare_lines, k=3))
        for _ in range(200)
    ]
    texts += [
        "\n".join(rng.choices(["short"] * 60 + common_lines, k=30_000)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{'4' * 40}\n{'4' * 40}"] * 4 + [f"{'5' * 40}\n{'5' * 40}\n"] * 5
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    corpus = documents(spark, rows)
    result = apply_bitmaps(corpus, build_keep_bitmaps(corpus))
    result = result.select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert_same_rows(result.collect(), reference_line_dedup(rows))
    plan = get_executed_plan(result)
    assert (
        "rangepartitioning(hash" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_bitmaps_omit_blocks_without_dropped_lines(spark):
    lines = [FOOTER if position in (1, 255) else "x" for position in range(1000)]
    bitmaps = build_keep_bitmaps(
        documents(spark, ["\n".join(lines), FOOTER]), min_documents=2
    )
    assert bitmaps.select("document.doc_id", "keep_bitmap").collect() == [
        (0, [(0, ~0b10), (2, 2**63 - 1)])
    ]


def test_preserves_schema_and_counts_duplicate_rows_once(spark):
    other_line = "y" * 40
    rows = [(None, f"a\n{FOOTER}"), (1, FOOTER), (1, FOOTER), (2, FOOTER), (3, None)]
    corpus = documents(
        spark, rows + [(4, other_line), (4, other_line), (5, other_line)]
    )
    result = drop_shared_lines(corpus, min_documents=3)
    assert result.dtypes == corpus.dtypes
    expected = [
        (None, "a", 1),
        (1, "", 0),
        (1, "", 0),
        (2, FOOTER, len(FOOTER)),
        (3, None, None),
    ]
    expected += [(4, other_line, 40), (4, other_line, 40), (5, other_line, 40)]
    assert_same_rows(result.select("doc_id", "text", "n_chars").collect(), expected)


def test_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
