"""Test handling of malformed CSV lines, using synthetic corrupt records."""

from __future__ import annotations

from tests.support import rows
from tidewharf.sources.csv_lines import audit_files, parse_lines, find_rejected_lines
from tidewharf.sources.schemas import ENTITY_COLUMNS


def create_port_lines_df(spark, *records: str):
    lines = enumerate([",".join(ENTITY_COLUMNS["ports"]), *records], start=1)
    data = [("ports.csv", line_no, text) for line_no, text in lines]
    return spark.createDataFrame(data, ["file_name", "line_no", "line_text"]).coalesce(
        1
    )


def test_malformed_records_are_partially_parsed_and_rejected(spark):
    lines = create_port_lines_df(
        spark,
        'p1,,"Pier ""9"", East",,,,-5,,,',
        "  ",
        "p2,,Cut short",
        ",,No id,,,,many,,,",
        "p3,, Padded ,,,,2.5,,,",
        "p4,,Too long,,,,7,,,,extra",
    )
    assert rows(
        parse_lines(lines, "ports"), "port_id", "port_name", "annual_capacity_teu"
    ) == [
        (None, "No id", None),
        ("p1", 'Pier "9", East', -5),
        ("p2", "Cut short", None),
        ("p3", " Padded ", None),
        ("p4", "Too long", 7),
    ]
    rejected = find_rejected_lines(lines, "ports")
    assert rows(rejected, "line_no", "reason") == [
        (4, "wrong_field_count"),
        (5, "missing_id"),
        (6, "bad_number"),
        (7, "wrong_field_count"),
    ]
    assert rows(audit_files(lines, rejected, "ports")) == [
        ("ports.csv", True, 1, 5, 2, 1, 1, 1)
    ]


def test_malformed_record_does_not_affect_next_record(spark):
    lines = create_port_lines_df(
        spark, "p1,a\uffffb,c", "p2,d", 'p3,"never closed', "p4,e"
    )
    assert rows(parse_lines(lines, "ports"), "port_id") == [
        ("p1",),
        ("p2",),
        ("p3",),
        ("p4",),
    ]


def test_parses_very_long_lines_and_rejects_those_with_extra_fields(spark):
    quotes = '"' * 400_000
    lines = create_port_lines_df(
        spark, "p1,,Wide" + ",x" * 100_000, f'p2,,"{quotes}",,,,,,,'
    )
    assert rows(
        parse_lines(lines, "ports"), "port_id", "port_name", "_extracted_at"
    ) == [
        ("p1", "Wide", "x"),
        ("p2", quotes[:200_000], None),
    ]
    assert rows(find_rejected_lines(lines, "ports"), "line_no", "reason") == [
        (2, "wrong_field_count")
    ]


def test_preserves_unicode_noncharacters_and_byte_order_marks(spark):
    parsed = parse_lines(create_port_lines_df(spark, '\ufeffp1,a\uffffb,""'), "ports")
    assert rows(parsed, "port_id", "port_code", "port_name") == [
        ("\ufeffp1", "a\uffffb", None)
    ]
