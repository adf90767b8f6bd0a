"""Tests for ingesting raw files and writing CSV reports."""

import bz2
import csv
import json

import pytest

from tests.archives import make_dataframe, lines, write_lines
from tests.support import assert_same_rows, settings
from threadtone.operators.versions import latest_versions
from threadtone.plans.charts import build_charts
from threadtone.plans.reports import publish_sentiment_reports
from threadtone.runtime import create_inline_table
from threadtone.sources.json_dumps import (
    infer_field_types,
    parse_valid_rows,
    load_dump,
    parse_lines,
)
from threadtone.sources.label_files import read_labels
from threadtone.sources.line_files import read_lines, write_line_files
from threadtone.sources.report_files import REPORT_KEYS, read_report, write_report
from threadtone.sources.schemas import COMMENTS

_REQUIRED_FIELDS_JSON = '"id":"a","retrieved_on":1'
# Synthetic valid and invalid dump lines, grouped by expected parse status.
LINES_BY_STATUS = {
    "good": [
        f"{{{_REQUIRED_FIELDS_JSON}}}",
        f' \t{{ {_REQUIRED_FIELDS_JSON}, "score": null }} ',
        f'{{{_REQUIRED_FIELDS_JSON},"score":"-007","created_utc":9223372036854775807}}',
        f'{{{_REQUIRED_FIELDS_JSON},"score":-9223372036854775808,"damage":"x","more":[{{"score":0.5}}]}}',
    ],
    "blank": ["", " \t "],
    "malformed": [
        f"{{{_REQUIRED_FIELDS_JSON}",
        f"{{{_REQUIRED_FIELDS_JSON},}}",
        f"{{{_REQUIRED_FIELDS_JSON}}},",
        f"{{{_REQUIRED_FIELDS_JSON}}}]}}",
        f"{{{_REQUIRED_FIELDS_JSON}}},{{{_REQUIRED_FIELDS_JSON}}}",
        f"{{{_REQUIRED_FIELDS_JSON}}} // note",
        f"[{{{_REQUIRED_FIELDS_JSON}}}]",
        f'{{{_REQUIRED_FIELDS_JSON},"more":NaN}}',
        f'{{{_REQUIRED_FIELDS_JSON},"more":01}}',
        f'{{{_REQUIRED_FIELDS_JSON},"more":"\\x"}}',
        f'{{{_REQUIRED_FIELDS_JSON},"more":"raw\ttab"}}',
        "{'id':'a','retrieved_on':1}",
        "null",
        '""',
        "\N{NO-BREAK SPACE}",
    ],
    "missing_key": [
        "{}",
        '{"id":"a","score":"x"}',
        '{"more":{"id":"a"},"retrieved_on":1}',
    ],
    "bad_number": [
        f'{{{_REQUIRED_FIELDS_JSON},"score":{number}}}'
        for number in [
            "1.0",
            "1e2",
            '""',
            '" 1"',
            '"1\\n"',
            "true",
            "[]",
            "9223372036854775808",
        ]
    ],
}
EDGE_CASE_TITLES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "x"',
    '"',
    "end\\",
    '\\"',
    "a\nb",
    "a\r\nb\r",
    "#🙂",
]


def shares(spark, titles):
    rows = [(title, index / 16, 1.0) for index, title in enumerate(titles)]
    return create_inline_table(
        spark, rows, "title string, positive double, negative double"
    )


def test_parse_lines_assigns_expected_status(spark):
    expected = {
        line: status
        for status, raw_lines in LINES_BY_STATUS.items()
        for line in raw_lines
    }
    parsed_df = parse_lines(
        make_dataframe(spark, "comment_dump_lines", lines(expected)), COMMENTS
    )
    assert {
        row.raw_line: row.reason or row.outcome for row in parsed_df.collect()
    } == expected


def test_text_fields_are_decoded_but_otherwise_unchanged(spark):
    fields = {
        "body": " é🙂\n&gt; ",
        "id": 12,
        "author": {"a": [1]},
        "retrieved_on": "5",
    }
    json_line = json.dumps(fields, separators=",:")
    row = parse_valid_rows(
        make_dataframe(spark, "comment_dump_lines", lines([json_line])), COMMENTS
    ).first()
    assert (row.body, row.id, row.author) == (fields["body"], "12", '{"a":[1]}')
    assert row.retrieved_on == 5


@pytest.mark.parametrize("field", ["id", "body"])
def test_numeric_literals_in_text_fields_are_preserved(spark, field):
    values = [
        "1.50",
        "1e3",
        "1e400",
        "-1E+400",
        "-0",
        "0",
        "12345678901234567890.5",
        "-2.5e-07",
    ]
    values += ['[1.50,"2.50",{"a":1e400},-0,10,-3]', "[1e400]", "9" * 1200]
    prefix = (
        '{"author":"say \\"1.50\\", \\\\","link_id":"0","retrieved_on":-0,"more":[2.0],'
    )
    prefix += "" if field == "id" else '"id":"c1",'
    dump_df = make_dataframe(
        spark, "comment_dump_lines", lines(f'{prefix}"{field}": {v} }}' for v in values)
    )
    rows = parse_valid_rows(dump_df, COMMENTS).orderBy("line_id").collect()
    assert [row[field] for row in rows] == values
    assert {(r.author, r.link_id, r.retrieved_on) for r in rows} == {
        ('say "1.50", \\', "0", 0)
    }


def test_deep_nesting_is_rejected_only_in_text_fields(spark):
    nested = "[" * 1200 + "1.0" + "]" * 1200
    raw_lines = [
        f'{{"id":"c1","retrieved_on":1,"{field}":{nested}}}'
        for field in ("more", "body")
    ]
    parsed_df = parse_lines(
        make_dataframe(spark, "comment_dump_lines", lines(raw_lines)), COMMENTS
    )
    assert [row.reason or row.outcome for row in parsed_df.collect()] == [
        "good",
        "malformed",
    ]


def test_type_inference_distinguishes_quoted_and_unquoted_values(spark):
    literals = {
        "string": ['"1"', '""', '"{\\"a\\":\\\\"'],
        "integer": ["-0", "1" * 30],
        "decimal": ["1.0", "1E2"],
        "boolean": ["false"],
        "null": ["null"],
        "array": ['["s"]'],
        "object": ['{"inner":1}'],
    }
    fields = {
        f"{dtype} {n}": value
        for dtype in literals
        for n, value in enumerate(literals[dtype])
    }
    line = "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"
    inferred = infer_field_types(
        make_dataframe(spark, "comment_dump_lines", lines([line, "[]"]))
    ).collect()
    assert [dict(row.fields) for row in inferred] == [
        {name: name.split()[0] for name in fields}
    ]


def test_load_dump_quarantines_invalid_lines_with_source_file_and_text(spark, tmp_path):
    raw_lines = [
        line for status_lines in LINES_BY_STATUS.values() for line in status_lines
    ]
    file = write_lines(tmp_path / "dump.json.bz2", raw_lines)
    loaded = load_dump(
        spark, file, COMMENTS, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert loaded.rows.count() == len(LINES_BY_STATUS["good"])
    reasons = LINES_BY_STATUS.keys() - {"good", "blank"}
    expected = [
        (f"file:{file}", reason, line)
        for reason in reasons
        for line in LINES_BY_STATUS[reason]
    ]
    assert_same_rows(loaded.quarantine.collect(), expected)


def test_bz2_file_splits_across_partitions_and_preserves_line_order(spark, tmp_path):
    versions = [{"id": "a", "retrieved_on": 1, "score": n} for n in range(20_000)]
    file = tmp_path / "dump.json.bz2"
    file.write_bytes(
        bz2.compress("\n".join(map(json.dumps, versions)).encode(), compresslevel=1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        parsed_df = parse_valid_rows(read_lines(spark, str(file)), COMMENTS)
        assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert parsed_df.count() == len(versions)
        assert latest_versions(parsed_df).first().score == versions[-1]["score"]


def test_label_columns_are_parsed_by_position(spark, tmp_path):
    expected = {
        "id,a,b,main": ("id", "a", "b", "main", None),
        "c1,1": ("c1", "1", None, None, None),
        '"c2","1, or 0","", -1 ,extra': ("c2", "1, or 0", None, " -1 ", -1),
        "#c3;1;1;1": ("#c3;1;1;1", None, None, None, None),
    }
    file = write_lines(tmp_path / "labels.csv", [*expected, "", " \t"])
    assert_same_rows(read_labels(spark, file).collect(), expected.values())


def test_write_line_files_preserves_byte_order_mark_on_any_line(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}id"
    lines_df = make_dataframe(
        spark, "label_file_lines", lines([bom_line] * 2)
    ).coalesce(1)
    labels_df = read_labels(spark, write_line_files(lines_df, f"{tmp_path}/files"))
    assert [row.comment_id for row in labels_df.collect()] == [bom_line] * 2


def test_edge_case_titles_round_trip_through_csv(spark, tmp_path):
    report_df = shares(spark, EDGE_CASE_TITLES)
    write_report(report_df, str(tmp_path), "title")
    assert_same_rows(
        read_report(spark, str(tmp_path), "title").collect(), report_df.collect()
    )
    with open(tmp_path / "title/title.csv", newline="") as file:
        titles = [row["title"] for row in csv.DictReader(file)]
    assert sorted(titles) == sorted(title or "" for title in EDGE_CASE_TITLES)


def test_overwrite_replaces_only_report_files(spark, tmp_path):
    output_dir = str(tmp_path)
    write_report(shares(spark, ["old"]), output_dir, "title")
    with pytest.raises(FileExistsError):
        write_report(shares(spark, ["new"]), output_dir, "title")
    write_report(shares(spark, ["a longer one"]), output_dir, "title", overwrite=True)
    assert [row.title for row in read_report(spark, output_dir, "title").collect()] == [
        "a longer one"
    ]

    notes_file = tmp_path / "title/notes.txt"
    notes_file.write_text("kept by hand")
    with pytest.raises(FileExistsError, match="not this report"):
        write_report(shares(spark, ["newer"]), output_dir, "title", overwrite=True)
    assert notes_file.exists()


def test_each_report_is_published_as_a_single_file(spark, awkward_archive, tmp_path):
    output_dir = tmp_path / "reports"
    published = publish_sentiment_reports(
        spark, awkward_archive, str(output_dir)
    ).collect()
    assert sorted(folder.name for folder in output_dir.iterdir()) == sorted(REPORT_KEYS)
    for report, (key, _) in REPORT_KEYS.items():
        (path,) = (output_dir / report).glob("[!._]*")
        with open(path, newline="") as file:
            header, *rows = csv.reader(file)
        rows = [
            (name, float(positive), float(negative))
            for name, positive, negative in rows
        ]
        assert header == [key, "Positive", "Negative"]
        expected = [row for row in published if row.report == report]
        assert_same_rows(
            rows,
            [(row.group_key or "", row.positive, row.negative) for row in expected],
        )
        if report.startswith("top_"):
            sort_values = [
                row[header.index(report.removeprefix("top_").title())] for row in rows
            ]
            assert sort_values == sorted(sort_values, reverse=True)
    with pytest.raises(FileExistsError):
        publish_sentiment_reports(spark, awkward_archive, str(output_dir))


def test_charts_read_all_report_files_regardless_of_name(spark, tmp_path):
    reports = {
        "day/one.csv": [
            "date,Positive,Negative",
            "2017-3-9,0.5,1.0",
            "2018-12-31,1.0,1.0",
        ],
        "day/two.txt": ["date,Positive,Negative", "2017-12-31,0.25,0.0", ",1.0,1.0"],
        "state/x": ["state,Positive,Negative", "Utah,0.25,0.75", "Ohio,1.0,1.0"],
        "comment_score/x": [
            "comment_score,Positive,Negative",
            "-3,0.0,1.0",
            ",1.0,1.0",
        ],
        "submission_score/x": ["submission_score,Positive,Negative"],
    }
    for name, csv_lines in reports.items():
        write_lines(tmp_path / "reports" / name, csv_lines)
    regions = [{"region_name": name} for name in ("Utah", "Maine", "Puerto Rico")]
    shapes_df = make_dataframe(spark, "map_shapes", regions)
    points_df = build_charts(
        spark, f"{tmp_path}/reports", shapes_df, f"{tmp_path}/charts"
    )
    assert_same_rows(
        points_df.where("series != 'Negative'").collect(),
        [
            ("day", "2017-03-09", "Positive", 0.5, None),
            ("day", "2017-12-31", "Positive", 0.25, None),
            ("comment_score", "-3", "Positive", 0.0, None),
            ("state", "Utah", "Positive", 0.25, 0.25),
            ("state", "Utah", "Difference", -0.5, 0.25),
            ("state", "Maine", "Positive", None, None),
            ("state", "Maine", "Difference", None, None),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/charts/states_without_data").collect() == [
        ("Maine",)
    ]
