"""Test ingestion of landed responses. The bodies are synthetic and many are deliberately malformed."""

import json
import os
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerline import DataQualityError, MissingInputError
from ledgerline.analytics.source_health import field_types
from ledgerline.jobs.ingest import REJECTED_PAYLOADS, ingest_orders, ingest_rates
from ledgerline.schemas import ORDER_PAYLOAD_SCHEMA, RATE_FILE_SCHEMA
from ledgerline.sources.landed_files import read_order_files, read_rate_files
from ledgerline.sources.large_arrays import read_order_exports
from ledgerline.sources.payloads import extract_payload_lines, validate_payloads
from tests.support import count_rows_by_value, make_df, make_payload, make_raw_line, utc


def make_payloads_df(spark, bodies):
    rows = [make_payload(payload_id, body) for payload_id, body in enumerate(bodies)]
    return make_df(spark, rows, ORDER_PAYLOAD_SCHEMA)


def make_rate_files_df(spark, *bodies, status=200):
    rows = [
        (file_id, utc(2024, 3, 5), status, body) for file_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, RATE_FILE_SCHEMA)


def compute_expected_parse_result(body: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    if not body.strip():
        return "empty_body", None
    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(value, list):
        return "not_array", None
    return (
        "ok" if all(isinstance(item, dict) for item in value) else "not_records"
    ), len(value)


def test_payload_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(3)
    seed_bodies = [
        '[{"order_id":"a\\"b","qty":1.50,"to":{"x":[1,2e3]}},{"sku":null, "qty" : -0}]',
        '[{}, [], "x", 1, null, true]',
        '{"orders":[{"qty":1}]}',
        "[[{}]]",
        "[{},{}]",
    ]
    bodies = {"[NaN]", '[{"a":Infinity}]', "[{'a':1}]", '[""]', "[{},]", "[],[]", "[]]"}
    bodies |= {'"', "1", "[01]", "[{1:2}]", '["a\\1]', '"abc', "[true1]", "[1.]", "[-]"}
    bodies |= {
        '[{"sku":"a"}],[{"order_id":"﷐"}]',
        '[{}],[{"|order_id":"end"}]]',
        '1,"end"]',
    }
    for _ in range(3000):
        text = rng.choice(seed_bodies)
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", "", *'[]{}",:\\ \n0.e-'])
            text = (
                text[:position]
                + inserted
                + text[position + rng.choice([0, 1, 1, 99]) :]
            )
        bodies.add(text)
    expected = {
        payload_id: compute_expected_parse_result(body)
        for payload_id, body in enumerate(bodies)
    }
    payloads_df = make_payloads_df(spark, bodies)

    validated_rows = validate_payloads(payloads_df).collect()
    mismatches = [
        row
        for row in validated_rows
        if (row.verdict, row.elements) != expected[row.payload_id]
    ]
    assert not mismatches
    expected_line_counts = Counter(
        {(key,): n for key, (verdict, n) in expected.items() if verdict == "ok"}
    )
    assert (
        count_rows_by_value(extract_payload_lines(payloads_df), "payload_id")
        == expected_line_counts
    )


def test_json_values_preserve_source_representation(spark):
    expected_by_literal = {
        "1.50": "1.50",
        "1E+2": "1E+2",
        "-0": "-0",
        "1709287200.123456789": "1709287200.123456789",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "true": "true",
        "null": None,
        '""': "",
        '" \\u00e9\\n\\"a\\":1.50"': ' é\n"a":1.50',
        '{"net":1.50}': '{"net":1.50}',
        '[1,"a"]': '[1,"a"]',
        "[1.50, 1e2]": "[1.50,1e2]",
        '{"a-":1.50,"|\\"|":["1|","|",""]}': '{"a-":1.50,"|\\"|":["1|","|",""]}',
        '"a﷐12﷐b"': "a﷐12﷐b",
        '"1.50|"': "1.50|",
        '0, "qty"' + " " * 500 + ": 1.50": "1.50",
        "9" * 1100: "9" * 1100,
        '2, "deep": ' + "[" * 1100 + "]" * 1100: "2",
    }
    body = (
        "["
        + ",".join(f'{{"qty" : {literal}}}' for literal in expected_by_literal)
        + "]"
    )
    lines_df = extract_payload_lines(make_payloads_df(spark, [body]))
    assert count_rows_by_value(lines_df, "line_no", "qty") == Counter(
        enumerate(expected_by_literal.values(), start=1)
    )


def test_json_keys_match_exactly_and_duplicate_keys_use_last_value(spark):
    body = (
        '[{"SKU":"a","to":{"sku":"b"}}, {"sku":"a","sku":1.0}, {"sku":"a","sku":null}]'
    )
    payloads_df = make_payloads_df(spark, [body])
    skus = count_rows_by_value(extract_payload_lines(payloads_df), "line_no", "sku")
    assert skus == Counter([(1, None), (2, "1.0"), (3, None)])
    assert count_rows_by_value(
        field_types(payloads_df), "field", "json_type", "records", "declared"
    ) == Counter(
        [
            ("SKU", "string", 1, False),
            ("to", "object", 1, False),
            ("sku", "number", 1, True),
            ("sku", "null", 1, True),
        ]
    )


def test_long_bodies_and_values_are_not_truncated(spark):
    long_name = 'a "quoted" \\ name\n' * 50_000
    payloads_df = make_payloads_df(
        spark, [[make_raw_line()] * 5000 + [make_raw_line(product_name=long_name)]]
    )
    assert count_rows_by_value(extract_payload_lines(payloads_df), "product_name") == {
        ("Item",): 5000,
        (long_name,): 1,
    }
    assert count_rows_by_value(field_types(payloads_df), "json_type", "records") == {
        ("string", 5001): 14
    }


def test_rejected_payloads_are_quarantined_with_reason(spark, warehouse):
    rows = [
        make_payload(1, [make_raw_line()]),
        make_payload(2, "[{"),
        make_payload(3, [make_raw_line()], http_status=None),
    ]
    result = ingest_orders(make_df(spark, rows, ORDER_PAYLOAD_SCHEMA), warehouse)
    assert result.report == {
        "lines": 1,
        "refused_payloads": {"http_error": 1, "malformed": 1},
    }
    quarantine_df = warehouse.read(REJECTED_PAYLOADS)
    assert (2, "[{", "malformed") in count_rows_by_value(
        quarantine_df, "payload_id", "body", "reason"
    )


def test_strict_ingestion_fails_before_any_write(spark, warehouse):
    with pytest.raises(DataQualityError, match="not_array"):
        ingest_orders(
            make_payloads_df(spark, [[make_raw_line()], "{}"]), warehouse, strict=True
        )
    with pytest.raises(DataQualityError, match="failed rate requests"):
        ingest_rates(
            make_rate_files_df(spark, "date,rate\n2024-03-01,0.2", status=502),
            warehouse,
            True,
        )
    with pytest.raises(DataQualityError, match="no rate"):
        ingest_rates(make_rate_files_df(spark, "date,rate\n"), warehouse, strict=True)
    assert not os.path.exists(warehouse.root)


def test_rate_ingestion_resolves_columns_by_header_and_keeps_last_line_per_date(
    spark, warehouse
):
    responses_df = make_rate_files_df(
        spark,
        "date,rate\n2024-03-01,0.1\n2024-03-02,0.1\n2024-03-03,0.1\n2024-02-30,0.1\nend\n",
        'note,"rate",date\r\n"a, ""b""\r\n2024-03-09,",0.123456785,"2024-03-01"\r\n,N/A,2024-03-02',
        "date,rate\n2024-03-03,0.3\n2024-03-03",
        "Date,rate\n2024-03-01,9",
        None,
    )
    result = ingest_rates(responses_df, warehouse)
    assert set(count_rows_by_value(result.rows)) == {
        (date(2024, 3, 1), Decimal("0.12345679"), 1, 2),
        (date(2024, 3, 2), None, 1, 2),
        (date(2024, 3, 3), None, 2, 3),
    }
    assert result.report == {
        "dates": 3,
        "refused_files": {"no_header": 2},
        "skipped_lines": 2,
    }


def test_in_memory_responses_are_ingested_without_record_loss(spark, warehouse):
    responses_df = make_rate_files_df(spark, *["date,rate\n2024-03-01,0.1\nend"] * 3000)
    result = ingest_rates(responses_df, warehouse)
    assert (result.rows.first().versions, result.report["skipped_lines"]) == (
        3000,
        3000,
    )


def test_downloaded_files_are_read_as_responses(spark, tmp_path, warehouse):
    contents = {
        "orders/day=1/a.json": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + json.dumps([make_raw_line()], indent=2),
        "orders/day=2/b.json": json.dumps(make_raw_line()),
        "rates/a.csv": "date,rate\n2024-03-01,0.1\n",
        "rates/b.csv": "date,rate\n2024-03-01,0.2\n",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
        os.utime(tmp_path / name, (0, 0))

    validated_df = validate_payloads(read_order_files(spark, str(tmp_path / "orders")))
    assert set(count_rows_by_value(validated_df, "payload_id", "verdict")) == {
        (1, "ok"),
        (2, "not_array"),
    }
    rates_df = ingest_rates(
        read_rate_files(spark, str(tmp_path / "rates")), warehouse
    ).rows
    assert set(count_rows_by_value(rates_df, "rate")) == {(Decimal("0.2"),)}
    with pytest.raises(MissingInputError):
        read_order_files(spark, str(tmp_path / "absent"))


def test_large_export_is_split_on_record_boundaries_and_corruption_is_detected(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    rng = random.Random(6)
    fragments = ['"', "\\", "}", "{", "},{", "},\n {", "]", "é"]
    lines = [
        {
            "sku": "".join(rng.choices(fragments, k=5)),
            "parts": [{}, {"of": {"n": index}}],
        }
        for index in range(150)
    ]
    compact_json = json.dumps(lines, separators=(",", ":"), ensure_ascii=False)
    valid_files = {
        "com pact": compact_json,
        "indented": "﻿" + json.dumps(lines, indent=1) + "\n",
    }
    corrupt_files = {
        "cut": compact_json[:-1],
        "brace": "[{}]}",
        "comma": ",{}]",
        "object": "{}",
        "void": " ",
    }
    for name, text in (valid_files | corrupt_files).items():
        (tmp_path / name).write_text(text, encoding="utf-8")

    validated_rows = validate_payloads(
        read_order_exports(spark, str(tmp_path), payload_bytes=500)
    ).collect()
    for name in valid_files | corrupt_files:
        file_rows = sorted(
            row for row in validated_rows if row.path.endswith(name.replace(" ", "%20"))
        )
        assert file_rows and all(row.verdict == "ok" for row in file_rows) == (
            name in valid_files
        ), name
        if name in valid_files:
            assert [line for row in file_rows for line in json.loads(row.body)] == lines
            assert max(len(row.body) for row in file_rows) < 700
