"""Tests for strict JSON parsing, the payload store, result paths and typed item exports."""

import json
from decimal import Decimal

import pytest

from tablesync.functions.json import parse_strict
from tablesync.operators import payloads
from tablesync.plans import payloads as jobs
from tablesync.sources import typed_items
from tablesync.sources.tables import SnapshotTable
from tests.support import collect_by_key, create_df, read_rows, rows

DOCUMENT = {"id": 1, "gap": None, "old": {"a": 1}, "flat": "text"}
RESULT = {"ok": True, "note": None}


def test_parse_strict_accepts_only_single_valid_json_value(spark):
    valid_json = ["{}", ' [1, {"a": null}]\n', "null", '"x"', "-0.5e3"]
    # Intentionally malformed.
    malformed_json = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "{}]",
        "{},0]",
        "{'a': 1}",
        "[1,]",
        "01",
        "NaN",
        '"\t"',
        "/**/1",
    ]
    df = create_df(
        spark, [(text,) for text in valid_json + malformed_json], "text string"
    )
    assert {
        text for (text,) in rows(df.filter(parse_strict("text").isNotNull()))
    } == set(valid_json)


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("$.new", {**DOCUMENT, "new": RESULT}),
        ("$.old", {**DOCUMENT, "old": RESULT}),
        ("$.old.b", {**DOCUMENT, "old": {"a": 1, "b": RESULT}}),
        ("$.x.y.z", {**DOCUMENT, "x": {"y": {"z": RESULT}}}),
        ("$.flat.b", None),
        ("$.gap.b", None),
        ("$.old.a.b", None),
        ("$", RESULT),
        (None, DOCUMENT),
    ],
)
def test_attach_result_at_json_path(spark, path, expected):
    df = create_df(
        spark,
        [(json.dumps(DOCUMENT), RESULT)],
        "doc string, result struct<ok: boolean, note: string>",
    )
    [(document, is_placed)] = rows(
        payloads.attach_result(df, "doc", "result", path), "doc", "placed"
    )
    assert (document and json.loads(document), is_placed) == (
        expected,
        expected is not None,
    )


def test_attach_result_preserves_numeric_literals(spark):
    escaped_text = '\\"1, ' * 20_000
    input_json = f'{{"a": {{"n": {"7" * 43}}}, "b": [1e400, 500.0, -0.10], "-1": "{escaped_text}"}}'
    df = create_df(
        spark, [(input_json, {"ref": 1})], "doc string, result struct<ref: int>"
    )
    [(output_json,)] = rows(
        payloads.attach_result(df, "doc", "result", "$.a.out"), "doc"
    )
    before, after = (
        json.loads(text, parse_int=list, parse_float=list)
        for text in (input_json, output_json)
    )
    assert after["a"].pop("out") == {"ref": ["1"]}
    assert after == before


def test_offloading_stores_payloads_and_launches_reference_them_by_key(
    spark, awkward_dir, out
):
    first_run_rows = rows(jobs.offload_payloads(spark, awkward_dir, out.path))
    store_df = jobs.offload_payloads(spark, awkward_dir, out.path)
    launches_df = SnapshotTable(out / "launches").read()

    assert rows(store_df) == first_run_rows
    assert "job_param" not in launches_df.schema.simpleString()
    assert rows(launches_df, "payload_key") == rows(
        store_df.filter("offloaded"), "run_id"
    )


def test_offloading_writes_no_launches_when_store_is_unavailable(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="needs a name"):
        jobs.offload_payloads(spark, awkward_dir, str(tmp_path), store_name="")
    (tmp_path / "blocked").write_text("a file where the store should be")
    with pytest.raises(Exception, match="blocked"):
        jobs.offload_payloads(
            spark, awkward_dir, str(tmp_path), store_name="blocked/store"
        )
    assert not (tmp_path / "launches").exists()


def test_upsert_payloads_is_idempotent_across_batch_counts(spark, awkward_dir, out):
    first_run_rows = rows(jobs.upsert_payloads(spark, awkward_dir, out.path, batches=2))
    assert (
        rows(jobs.upsert_payloads(spark, awkward_dir, out.path, batches=5))
        == first_run_rows
    )


def test_typed_items_round_trip_without_data_loss(spark, any_dir):
    exported_by_id = collect_by_key(
        jobs.export_typed_items(spark, any_dir),
        "put_id",
        "item",
        "attributes",
        "run_id",
        "payload",
        "ttl",
    )
    puts = read_rows(any_dir, "payload_puts")
    assert len(exported_by_id) == len(puts)
    for put in puts:
        item, attribute_count, *values = exported_by_id[put["put_id"]]
        expected_item = {
            name: {"S" if isinstance(value, str) else "N": str(value)}
            for name, value in put.items()
            if value is not None
        }
        assert (json.loads(item), attribute_count) == (
            expected_item,
            len(expected_item),
        )
        assert values == [put["run_id"], put["payload"], put["ttl"]]


def test_explode_attributes_handles_numeric_edge_cases(spark):
    expected = {
        "+0.0000000005": Decimal("1e-9"),
        "-0.00000000049": Decimal(0),
        "1e-999999999": Decimal(0),
        "0e999": Decimal(0),
        "9" * 28 + ".9999999999": Decimal("1e28"),
        **dict.fromkeys(["1e28", "-1e28", "1e999999999", " 1", "1d", "NaN", ""]),
    }
    item = json.dumps({text: {"N": text} for text in expected})
    decoded_df = typed_items.explode_attributes(
        create_df(spark, [(item,)], "item string"), "item"
    )
    assert collect_by_key(decoded_df, "attribute", "number_value") == expected
