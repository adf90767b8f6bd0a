"""Builders for small test corpora. All texts are synthetic, and some are deliberate noise."""

import random
import re

from pyspark.sql.functions import lit

from threadtone.operators.joins import ROWS_PER_SALT_BUCKET_SETTING
from threadtone.runtime import create_inline_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Force small inputs through the large-table code paths: many tasks and salted joins.
MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_BUCKET_SETTING: "20",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block chance cluster copies count document found hash host key keep_bitmap kept_text n_words "
    "node overlap path priority range rank row score size vector weight word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\n\v\f\r ",
    "one",
    "  Two WORDS\r\n",
    "two words",
    "É é İ ß\u00a0ǅ\u2028x\u0085y \x1c\x00 🙂𐐀",
    "12 345 ... !!!",
    "x" * 200_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, syllables="ba de fi go hu ka le mi no pu ré sü"):
    """Generate text from random words of one to three syllables."""
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"] if name not in df.columns
    ]
    return df.select("*", *[lit(name).alias(name) for name in names])


def documents(spark, rows):
    """Build a multi-partition corpus from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return with_conflicting_columns(
        create_inline_table(spark, rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {}
    for root in sorted(nodes):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return component_ids


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
