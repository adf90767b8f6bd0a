"""Builders for small test archives. All comments, names and labels are synthetic."""

import bz2
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from threadtone.sources.schemas import TABLES

DAY = 86_400
NEW_YEARS_EVE_2017 = 1_514_736_000
MISDATED_TIMESTAMP = 1_546_272_000
MAY_2017 = 1_493_596_800

# Weights are multiples of 1/8, so floating-point sums are exact in any order.
MODEL_TERMS = {
    "great": (2.0, -1.0),
    "awful": (-1.0, 2.0),
    "not_great": (-3.0, 2.5),
    "not_so_awful": (1.5, -2.5),
    "plan": (0.125, 0.25),
    "50%": (0.5, 0.5),
    "café": (0.375, -0.125),
    "never_seen": (4.0, 4.0),
}


def comment(id, body="plain words", thread="s1", **overrides):
    return {
        "id": id,
        "link_id": f"t3_{thread}",
        "parent_id": f"t3_{thread}",
        "author": "someone",
        "author_flair_text": "Utah",
        "body": body,
        "score": 1,
        "created_utc": MAY_2017,
        "retrieved_on": MISDATED_TIMESTAMP,
        **overrides,
    }


def submission(id, title="A title", **overrides):
    return {
        "id": id,
        "title": title,
        "score": 10,
        "author": "someone",
        "url": None,
        "created_utc": MAY_2017,
        "retrieved_on": MISDATED_TIMESTAMP,
        **overrides,
    }


def label(comment_id, label_main, label_a="0", label_b="0"):
    return {
        "comment_id": comment_id,
        "label_a": label_a,
        "label_b": label_b,
        "label_main": label_main,
    }


def make_arrival_rows(timestamped_labels):
    """Build ``label_arrivals`` rows from ``(timestamp, label)`` pairs."""
    return [
        {"arrival_id": arrival_id, "arrived_at": arrived_at, **row}
        for arrival_id, (arrived_at, row) in enumerate(timestamped_labels)
    ]


def lines(records, n_files=3):
    """Build raw line table rows, serializing non-string records as JSON."""
    return [
        {
            "line_id": line_id,
            "file_name": f"part {line_id % n_files}.txt",
            "raw_line": record if isinstance(record, str) else json.dumps(record),
        }
        for line_id, record in enumerate(records)
    ]


def write_lines(path, texts):
    """Write a text file, compressed if the suffix is ``.bz2``, and return its path."""
    content = "".join(f"{text}\n" for text in texts).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bz2.compress(content) if path.suffix == ".bz2" else content)
    return str(path)


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def append_table_file(archive_dir, table_name, rows):
    """Append rows to a table directory as a new Parquet file."""
    table_dir = archive_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_auxiliary_tables():
    saved_at = datetime(2018, 1, 1, tzinfo=UTC)
    models = {2: {"awful": (1.0, 1.0), "plan": (-0.5, 1.0)}, 5: {}, 7: MODEL_TERMS}
    intercepts = {"pos_intercept": -1.5, "neg_intercept": -1.25}
    regions = ["Utah", "Utah", "Texas", "Maine", "Puerto Rico", "District of Columbia"]
    return {
        "saved_models": [
            {"model_id": id, "saved_at": saved_at, **intercepts} for id in models
        ],
        "saved_model_terms": [
            {"model_id": id, "term": term, "pos_weight": pos, "neg_weight": neg}
            for id, terms in models.items()
            for term, (pos, neg) in terms.items()
        ],
        "subject_models": [
            {"model_id": id, "subject": subject, "saved_at": saved_at, **intercepts}
            for id, subject in {2: "a", 7: "a", 8: "main", 9: "B"}.items()
        ],
        "subject_model_terms": [
            {"model_id": id, "term": term, "pos_weight": neg, "neg_weight": pos}
            for id in (7, 8)
            for term, (pos, neg) in MODEL_TERMS.items()
        ],
        "map_shapes": [
            {"shape_id": id, "region_name": name} for id, name in enumerate(regions)
        ],
        "contraction_forms": [
            {"bare": "dont", "spelled": "don't"},
            {"bare": "were", "spelled": "we're"},
        ],
    }


def write_archive(archive_dir, **tables):
    """Write all input tables. Omitted tables use the auxiliary defaults or are written empty."""
    tables = make_auxiliary_tables() | tables
    Path(archive_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            f"{archive_dir}/{name}.parquet",
        )
    return str(archive_dir)


_WORDS = (
    "great GREAT! awful awful, not not so plan plan. the 50% Café dont were not_great . -- (a) "
    "www.x.test x.test/a \r é é “so” 🙂 don’t a_b"
).split(" ")
_EDGE_CASE_BODIES = [
    None,
    "",
    " \t\n",
    "[deleted]",
    "&gt; great",
    " &gt; great",
    "> awful",
    "great /s",
    "/s",
    "awful/s",
    "great /sx\n/s_",
    "awful /S",
    "see http://x.test/story great",
    "plan " * 6000 + "not great",
]
_TITLES = [
    None,
    "",
    " The plan ",
    "The plan",
    "the PLAN, again",
    'The "plan" \\',
    "The\r\nplan\n",
    "～ plan",
    "🙂 plan",
]
# Synthetic dump lines that are deliberately malformed or unusual.
_EDGE_CASE_LINES = [
    "",
    " \t",
    "[]",
    "17",
    "null",
    '"text"',
    "<html>",
    '{"id":"cut","retrieved_on":1',
    '{"id":"twice","retrieved_on":1}{"id":"x","retrieved_on":1}',
    '{"id":"tail","retrieved_on":1} tail',
    '[{"id":"wrapped","retrieved_on":1}]',
    "{}",
    '{"ID":"upper","retrieved_on":1}',
    '{"id":null,"retrieved_on":1,"score":"x"}',
    '{"id":"half","retrieved_on":1,"score":2.5}',
    '{"id":"whole","retrieved_on":1,"score":2.0}',
    '{"id":"plus","retrieved_on":"+1"}',
    '{"id":"nested","retrieved_on":1,"score":{"up":3}}',
    ' {"retrieved_on":"007","id":12,"title":[1,"a"],"body":true,"more":{"id":"inner"}}\t',
]


def make_edge_case_tables(seed=1):
    """Generate a few hundred rows of dirty data, with a hot thread key and many duplicates."""
    rng = random.Random(seed)

    def random_timestamp():
        typical = MAY_2017 + rng.randrange(100) * DAY + rng.choice([0, 1, DAY - 1])
        return rng.choice(
            [typical] * 6
            + [MAY_2017 + 5] * 4
            + [None, 0, NEW_YEARS_EVE_2017, MISDATED_TIMESTAMP]
        )

    def random_submission(id, **overrides):
        score = rng.choice([None, -3, 0, 10, 10, 2**40])
        created_utc = rng.choice(
            [None, MAY_2017, MAY_2017 + 5, MAY_2017 + 5 - DAY, MAY_2017 - 9]
        )
        return submission(
            id, rng.choice(_TITLES), score=score, created_utc=created_utc, **overrides
        )

    def random_comment(id, **overrides):
        body = " ".join(rng.choices(_WORDS, k=rng.randrange(12)))
        thread = rng.choice(["s0", f"s{rng.randrange(34)}"])
        parent_ids = [
            f"t3_{thread}",
            f"t1_c{rng.randrange(300)}",
            f"t1_c{int(id[1:]) - 1}",
        ]
        return comment(
            id,
            body if rng.random() < 0.85 else rng.choice(_EDGE_CASE_BODIES),
            link_id=rng.choice(
                [f"t3_{thread}"] * 15 + [None, "t3", f"xyz{thread}", "T3_S0"]
            ),
            parent_id=rng.choice(parent_ids * 6 + [None, "t2_c1", f"t1_{id}", "t1_"]),
            author=rng.choice([None, "[deleted]", "a", "a", "A", "b", "c"]),
            author_flair_text=rng.choice(
                [
                    None,
                    "",
                    "texas",
                    "Ohio ",
                    "Utah",
                    "Utah",
                    "Texas",
                    "District of Columbia",
                ]
            ),
            score=rng.choice([None, -4, 0, 1, 1, 1, 7, 900]),
            created_utc=random_timestamp(),
            **overrides,
        )

    def random_label():
        return rng.choice(
            ["1", "0", "-1"] * 5 + [None, " 1", "+1", "-01\t", "2", "1.0", "n/a"]
        )

    submissions = [random_submission(f"s{n}") for n in range(30)] + [
        random_submission("")
    ]
    submissions += [
        random_submission(f"s{n}", retrieved_on=MISDATED_TIMESTAMP + 9)
        for n in range(4)
    ]
    submissions += [submissions[5]] * 12
    comments = [random_comment(f"c{n}") for n in range(300)]
    comments += [
        random_comment(f"c{n}", retrieved_on=MAY_2017) for n in range(0, 300, 9)
    ]
    comments += [comment("c300", "not so awful plan", "s0")] * 120
    labeled_ids = [f"c{rng.randrange(320)}" for _ in range(200)] + [
        None,
        None,
        "c1 ",
        "comment_id",
    ]

    def make_refetched_rows(make_row, prefix, id_numbers):
        timestamps = [
            MISDATED_TIMESTAMP - 1,
            MISDATED_TIMESTAMP,
            MISDATED_TIMESTAMP + 1,
            str(MISDATED_TIMESTAMP + 20),
        ]
        return [
            make_row(f"{prefix}{n}", retrieved_on=rng.choice(timestamps))
            for n in id_numbers
        ]

    dump_comments = make_refetched_rows(
        random_comment, "c", [rng.randrange(200, 400) for _ in range(300)]
    )
    dump_submissions = make_refetched_rows(
        random_submission, "s", [rng.randrange(33) for _ in range(60)]
    )
    label_lines = [
        f"{row['id']},0,{random_label() or ''},{random_label() or ''}"
        for row in dump_comments[:150]
    ]
    label_lines += [
        "",
        "\t",
        "c1",
        ",",
        '"c2","1, or 0","",-1,"x, y"',
        "c3;1;1;1",
        "# c4, , , 1 ",
    ]
    labels = [
        label(id, random_label(), random_label(), random_label())
        for id in labeled_ids + ["c7"] * 60
    ]
    return {
        "forum_comments": comments,
        "forum_submissions": submissions,
        "comment_labels": labels,
        "label_arrivals": make_arrival_rows(
            (random_timestamp() or 0, row) for row in labels
        ),
        "comment_dump_lines": lines(dump_comments + _EDGE_CASE_LINES * 2),
        "submission_dump_lines": lines(_EDGE_CASE_LINES + dump_submissions),
        "label_file_lines": lines(label_lines),
    }
