"""Tests that feed jobs match a sequential reference implementation using a different XML parser."""

import json
import re
from collections import defaultdict
from datetime import datetime
from itertools import groupby, pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tablesync.operators.pre_steps import WATERMARK_STEP, PULL_STEP
from tablesync.plans import ingestion, sourcing
from tablesync.sources import feeds
from tablesync.sources.dataset import AS_OF, IDENTIFIER_COLUMNS
from tablesync.sources.folders import Folder, encode_folder_name
from tablesync.sources.tables import AppendTable
from tablesync.streaming.feeds import stream_merge_feeds
from tests.support import (
    create_df,
    sort_nulls_first,
    read_rows,
    rows,
    ledger_timestamp_at_minute,
)

NUMERIC_COLUMNS = ("item_id", "venue_key", "venue_id", "owner_id")
NULL_VALUES = (None,) * 9
CHANGED_AT_INDEX = IDENTIFIER_COLUMNS.index("changed_at")


def cast_field(name, text):
    if name in NUMERIC_COLUMNS:
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if name == "changed_at":
        return datetime.strptime(
            text if "." in text else f"{text}.0", "%Y-%m-%dT%H:%M:%S.%f"
        )
    return text


def extract_record_values(record):
    raw_fields = {
        child.nodeName: "".join(node.data for node in child.childNodes).strip(" \t\r\n")
        for child in record.childNodes
    }
    try:
        values = tuple(
            cast_field(name, raw_fields[name]) if raw_fields.get(name) else None
            for name in IDENTIFIER_COLUMNS
        )
    except ValueError:
        return NULL_VALUES
    return NULL_VALUES if values[0] is None else values


def parse_feed_file(file):
    """Parse a feed file into a list of ``(record_no, outcome, values)`` tuples."""
    try:
        root = minidom.parseString(file["body"]).documentElement
    except ExpatError:
        return [(0, "bad_file", NULL_VALUES)]
    records = [
        extract_record_values(node)
        for node in root.childNodes
        if node.nodeName == "record"
    ]
    return [
        (record_no, "bad_record" if values == NULL_VALUES else "loaded", values)
        for record_no, values in enumerate(records, 1)
    ]


def iter_valid_records(data_dir):
    for file in read_rows(data_dir, "feed_files"):
        yield from (
            (file, record_no, values)
            for record_no, outcome, values in parse_feed_file(file)
            if outcome == "loaded"
        )


def get_changed_at(values):
    return values[CHANGED_AT_INDEX] or datetime.min


def get_latest_records(data_dir):
    sorted_records = sorted(
        iter_valid_records(data_dir),
        key=lambda record: (get_changed_at(record[2]), record[0]["file_id"], record[1]),
    )
    return {
        values[:3]: (*values, file["file_id"]) for file, _, values in sorted_records
    }


def has_xml_source(config):
    try:
        return json.loads(config["job_param"])["source"]["file_type"] == "XML"
    except (TypeError, KeyError, ValueError):
        return False


def test_ingestion_matches_reference_parser(spark, any_dir):
    xml_job_keys = {
        (c["job_id"], c["job_type"])
        for c in read_rows(any_dir, "job_configs")
        if has_xml_source(c)
    }
    expected = []
    for file in read_rows(any_dir, "feed_files"):
        records = (
            parse_feed_file(file)
            if (file["job_id"], file["job_type"]) in xml_job_keys
            else [(0, "not_configured", NULL_VALUES)]
        )
        expected += [
            (file["file_id"], record_no, outcome, *values)
            for record_no, outcome, values in records
        ]
    assert rows(ingestion.ingest_xml_feeds(spark, any_dir)) == sort_nulls_first(
        expected
    )


def test_merge_upserts_latest_records_idempotently(spark, any_dir, out):
    rows_by_key = defaultdict(list)
    for row in read_rows(any_dir, "alt_ids"):
        rows_by_key[tuple(row.values())[:3]].append((*row.values(), None))
    for key, latest_record in get_latest_records(any_dir).items():
        if all(
            get_changed_at(row) <= get_changed_at(latest_record)
            for row in rows_by_key[key]
        ):
            rows_by_key[key] = [latest_record]

    expected = sort_nulls_first(row for group in rows_by_key.values() for row in group)
    for _ in range(2):
        assert (
            rows(ingestion.merge_feeds_into_silver(spark, any_dir, out.path))
            == expected
        )


def test_streaming_merge_keeps_latest_record_per_key(spark, any_dir):
    assert rows(stream_merge_feeds(spark, any_dir)) == sort_nulls_first(
        get_latest_records(any_dir).values()
    )


def test_landing_files_are_loaded_or_quarantined_exactly_once(spark, tmp_path, out):
    # Two records and two files are deliberately malformed.
    valid_record = "<record><item_id>1</item_id></record>"
    invalid_record = "<record id='9>' ><itemid> é&amp;b</itemid><meta><src>abc</src></meta></record >"
    bodies = {
        1: f"<feed>é{valid_record}{invalid_record}<record/></feed>",
        2: "<feed><record>",
        3: '<feed xmlns="urn:example"><record><item_id>3</item_id></record></feed>',
        4: "",
    }
    landing_dir = tmp_path / "landing" / "job_id=007" / "job_type=sourcing"
    landing_dir.mkdir(parents=True)
    for file_no, body in bodies.items():
        (landing_dir / f"{file_no}.xml").write_text(body, encoding="utf-8")
    job_param = json.dumps(
        {"source": {"file_type": "XML"}, "output": ["lake/a", "../outside"]}
    )
    configs = create_df(
        spark,
        [{"job_id": "007", "job_type": "sourcing", "job_param": job_param}],
        "job_configs",
    )

    for _ in range(2):
        ingestion.ingest_source(
            feeds.read_landing_files(Folder(spark, tmp_path / "landing")), configs, out
        )

    assert rows(AppendTable(out / "tables").read(), "table", "item_id") == [
        ("../outside/007.sourcing", 1),
        ("../outside/007.sourcing", 3),
        ("lake/a/007.sourcing", 1),
        ("lake/a/007.sourcing", 3),
    ]
    assert out.names() == ["quarantine", "tables"]
    assert rows(AppendTable(out / "quarantine").read(), "reason", "raw_text") == [
        ("bad_file", ""),
        ("bad_file", bodies[2]),
        ("bad_record", invalid_record),
        ("bad_record", "<record/>"),
    ]


def test_field_text_split_by_nested_markup_is_concatenated(spark):
    fields_xml = "<item_id>12<n>9</n>34</item_id><alt_id>A<!-- c -->B<note/><![CDATA[<C>]]></alt_id>"
    files = create_df(
        spark, [{"body": f"<feed><record>{fields_xml}</record></feed>"}], "feed_files"
    )
    assert rows(ingestion.parse_identifier_records(files), "item_id", "alt_id") == [
        (1234, "AB<C>")
    ]


def test_scd2_history_is_independent_of_load_count(spark, any_dir, out):
    changes = [(None, None, *row.values()) for row in read_rows(any_dir, "alt_ids")]
    changes += [
        (file["file_id"], record_no, *values)
        for file, record_no, values in iter_valid_records(any_dir)
    ]
    timelines = defaultdict(dict)
    for values in (
        change[2:]
        for change in sort_nulls_first(changes)
        if change[2 + CHANGED_AT_INDEX]
    ):
        timelines[values[:3]][get_changed_at(values)] = (
            values[3:CHANGED_AT_INDEX] + values[CHANGED_AT_INDEX + 1 :]
        )
    expected = []
    for key, timeline in timelines.items():
        version_starts = [
            next(group) for _, group in groupby(sorted(timeline), timeline.get)
        ]
        expected += [
            (*key, valid_from, valid_to, *timeline[valid_from])
            for valid_from, valid_to in pairwise([*version_starts, None])
        ]

    quarantine_counts = []
    for num_loads in (2, 1):
        history = ingestion.build_identifier_history(
            spark, any_dir, out.path, num_loads
        )
        assert rows(history) == sort_nulls_first(expected)
        quarantine_counts.append(AppendTable(out / "quarantine").read().count())
    assert quarantine_counts[0] == quarantine_counts[1]


def test_sourcing_run_is_recorded_once_and_only_after_successful_write(
    spark, tmp_path, out, monkeypatch
):
    steps = [
        {"pre_step_type": WATERMARK_STEP},
        {"pre_step_type": PULL_STEP, "tables": ["quota", "absent"]},
    ]
    xml_config = {
        "job_type": "t",
        "job_param": json.dumps({"source": {"file_type": "XML"}}),
    }
    jobs = [
        {"job_id": "a/é +", "pre_steps": json.dumps(steps)},
        {"job_id": "idle"},
        {"job_id": "off", "enabled": False},
    ]
    configs = create_df(spark, [job | xml_config for job in jobs], "job_configs")
    previous_runs = create_df(
        spark,
        [
            (
                "r",
                ledger_timestamp_at_minute(1),
                "a/é +",
                "t",
                "MANUAL",
                "COMPLETED",
                ledger_timestamp_at_minute(0),
            )
        ],
        "job_runs",
    )
    runs = AppendTable(out / "ledger").starting_with(previous_runs)
    side_tables_dir = out / "side"
    landing_dir = tmp_path / "landing"
    (side_tables_dir / "quota").publish(
        create_df(
            spark, [("a/é +", "t", 5)], "job_id string, job_type string, most int"
        )
    )
    partition_dir = landing_dir / f"job_id={encode_folder_name('a/é +')}" / "job_type=t"
    partition_dir.mkdir(parents=True)
    timestamps = [
        ledger_timestamp_at_minute(0)[:-1],
        ledger_timestamp_at_minute(-1)[:-1],
        "",
        "never",
    ]
    records = "".join(
        f"<record><item_id>1</item_id><changed_at>{changed_at}</changed_at></record>"
        for changed_at in timestamps
    )
    (partition_dir / "1.xml").write_text(f"<feed>{records}</feed>")
    (partition_dir / "2.xml").write_text("")

    def raise_connection_error(*_):
        raise ConnectionError

    args = (configs, runs, side_tables_dir, Folder(spark, landing_dir), AS_OF, out)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(sourcing, "deliver_records", raise_connection_error)
        sourcing.run_sourcing(*args)
    assert runs.read().count() == 1
    for _ in range(2):
        assert rows(sourcing.run_sourcing(*args)) == [
            ("a/é +", "t", 1, ledger_timestamp_at_minute(0), 2, 1, 1, 2, 1),
            ("idle", "t", 0, None, 0, 0, 0, 0, 0),
        ]
    assert rows(runs.read(), "status") == [("COMPLETED",)] * 3
    assert [
        AppendTable(out / name).read().count() for name in ("tables", "quarantine")
    ] == [1, 2]
