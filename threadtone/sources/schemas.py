"""Explicit schemas for the input tables, so readers avoid a schema inference pass."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COMMENTS = _build_schema(
    id=_TEXT,
    link_id=_TEXT,
    parent_id=_TEXT,
    author=_TEXT,
    author_flair_text=_TEXT,
    body=_TEXT,
    score=_LONG,
    created_utc=_LONG,
    retrieved_on=_LONG,
)
SUBMISSIONS = _build_schema(
    id=_TEXT,
    title=_TEXT,
    score=_LONG,
    author=_TEXT,
    url=_TEXT,
    created_utc=_LONG,
    retrieved_on=_LONG,
)
LABELS = _build_schema(comment_id=_TEXT, label_a=_TEXT, label_b=_TEXT, label_main=_TEXT)
LINES = _build_schema(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT)
MODEL_TERMS = _build_schema(
    model_id=_LONG, term=_TEXT, pos_weight=_DOUBLE, neg_weight=_DOUBLE
)

TABLES = {
    "forum_comments": COMMENTS,
    "forum_submissions": SUBMISSIONS,
    "comment_labels": LABELS,
    "label_arrivals": StructType(
        [*_build_schema(arrival_id=_LONG, arrived_at=_LONG), *LABELS]
    ),
    "comment_dump_lines": LINES,
    "submission_dump_lines": LINES,
    "label_file_lines": LINES,
    "saved_models": _build_schema(
        model_id=_LONG,
        saved_at=TimestampType(),
        pos_intercept=_DOUBLE,
        neg_intercept=_DOUBLE,
    ),
    "saved_model_terms": MODEL_TERMS,
    "subject_models": _build_schema(
        model_id=_LONG,
        subject=_TEXT,
        saved_at=TimestampType(),
        pos_intercept=_DOUBLE,
        neg_intercept=_DOUBLE,
    ),
    "subject_model_terms": MODEL_TERMS,
    "map_shapes": _build_schema(shape_id=_LONG, region_name=_TEXT),
    "contraction_forms": _build_schema(bare=_TEXT, spelled=_TEXT),
}
