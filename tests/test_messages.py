"""Tests for the message wire format. Malformed payloads are synthetic."""

import json
import math
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cardledger.plans.audits import find_schema_drift
from cardledger.plans.steps import encoded_messages
from cardledger.plans.validation import decode_messages
from cardledger.schema import FIELDS, MAX_TEXT_LENGTHS
from tests.support import (
    NOON,
    to_datetime,
    batch_rows,
    make_df,
    messages,
    make_payload,
    collect_rows,
)

NULL_RECORD = dict.fromkeys(FIELDS)

RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "id": st.none() | st.integers(-(2**63), 2**63 - 1),
        "date": st.none()
        | st.datetimes(datetime(1600, 1, 1)).map(lambda t: to_datetime(f"{t:%F %T}")),
        "amount": st.none() | st.floats(allow_nan=False),
        "use_chip": st.none() | st.booleans(),
        **dict.fromkeys(
            MAX_TEXT_LENGTHS, st.none() | st.text('s7 "\\$,{}\n\x00é😀', max_size=4)
        ),
    }
)


def decode(spark, *payloads) -> list[dict]:
    decoded_df = decode_messages(make_df(spark, "topic_messages", messages(payloads)))
    rows = sorted(decoded_df.collect(), key=lambda row: row.offset_no)
    return [{name: row[name] for name in (*FIELDS, "corrupt")} for row in rows]


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(records=st.lists(RECORD_STRATEGY, min_size=50, max_size=50))
def test_encode_decode_round_trip_preserves_records(spark, data_folder, records):
    encoded_df = encoded_messages(spark, data_folder(batch_rows=batch_rows(records)))
    payloads = [payload for _, payload in collect_rows(encoded_df)]
    expected_json = [
        record | {"date": record["date"] and str(record["date"])} for record in records
    ]
    assert [json.loads(payload) for payload in payloads] == expected_json
    assert decode(spark, *map(str.encode, payloads)) == [
        r | {"corrupt": False} for r in records
    ]


def test_decode_tolerates_formatting_extra_fields_and_duplicate_keys(spark):
    fields = json.loads(make_payload(7, merchant_city="Cañon", amount=1.005))
    variants = [
        json.dumps(fields, ensure_ascii=False),
        json.dumps(fields),
        json.dumps(fields, indent=2, sort_keys=True),
        json.dumps(fields | {"ID": 8, "extra": {"id": 9}}),
        json.dumps(fields | {"closed": "no", "items": [], "error": "none"}),
        '{"id": 5, "amount": "NaN", ' + json.dumps(fields)[1:],
        '{"id": "first", ' + json.dumps(fields)[1:],
    ]
    expected = fields | {"date": to_datetime(NOON), "corrupt": False}
    assert decode(spark, *map(str.encode, variants)) == [expected] * len(variants)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_fields = [
        *(("id", value) for value in ("6", 6.0, 2**63, True, [6])),
        *(
            ("date", value)
            for value in ("nan", "2024-01-04", "2023-02-29 00:00:00", 1704369600)
        ),
        *(("amount", value) for value in ("1.5", "NaN", True, {})),
        *(("use_chip", value) for value in ("true", 1)),
    ]
    valid_record = json.loads(make_payload(1))
    payloads = [
        json.dumps(valid_record | {name: value}).encode()
        for name, value in invalid_fields
    ]
    expected = [
        valid_record | {"date": to_datetime(NOON), "corrupt": True} | {name: None}
        for name, _ in invalid_fields
    ]
    assert decode(spark, *payloads) == expected


def test_payload_that_is_not_a_single_json_object_is_corrupt(spark):
    valid = make_payload(1)
    malformed = [
        valid[:-1],
        valid + valid,
        valid + b"," + valid,
        valid + b" x",
        b"[" + valid + b"]",
    ]
    malformed += [
        valid + b"]}",
        valid + b',{"closed":1}]}',
        valid.replace(b"Ames", b"\xff"),
    ]
    malformed += [valid + b'],"items":[' + valid, valid + b',{"\\u0063losed":1}]}']
    malformed += [
        b"not json",
        b"null",
        b"7",
        b'"text"',
        b" ",
        b"{'id': 1}",
        b'{"id": 01}',
    ]
    invalid_numbers = (
        "+INF",
        "-INF",
        "+Infinity",
        "-NaN",
        "+1",
        "1.",
        ".5",
        "1e",
        "1 2",
        "0x1",
    )
    malformed += [
        b"{1: 2}",
        *(f'{{"amount": {text}}}'.encode() for text in invalid_numbers),
    ]
    assert decode(spark, *malformed) == [NULL_RECORD | {"corrupt": True}] * len(
        malformed
    )


def test_empty_payloads_are_not_corrupt(spark):
    assert decode(spark, None, b"", b"{}") == [NULL_RECORD | {"corrupt": False}] * 3


def test_string_fields_decode_other_types_as_json_text(spark):
    values = [
        2134,
        2134.0,
        12345678.0,
        True,
        ["a", 1],
        {"k": 'say "s"'},
        "nan",
        "NaN",
        "",
    ]
    actual = [
        row["zip"]
        for row in decode(spark, *(make_payload(1, zip=value) for value in values))
    ]
    as_json = [json.dumps(value, separators=(",", ":")) for value in values[:6]]
    assert actual == [*as_json, None, "NaN", ""]


def test_string_fields_preserve_numeric_literals_verbatim(spark):
    literals = [
        "2134.50",
        "0.0001",
        "1e400",
        "9999999999999999.0",
        "41111111111111111.0",
        "-0",
    ]
    literals += ["1E+5", "NaN", "-Infinity", '{"7":[1.10,"2.20",null]}']
    payloads = [
        f'{{"note": "1 \\" 2", "card_id": {text}}}'.encode() for text in literals
    ]
    assert decode(spark, *payloads) == [
        NULL_RECORD | {"card_id": t, "corrupt": False} for t in literals
    ]


def test_oversized_number_in_unknown_field_is_ignored(spark):
    payload = (
        f'{{"extra": {"9" * 1_500}, "list": {list(range(50_000))}, "id": 1}}'.encode()
    )
    assert decode(spark, payload) == [NULL_RECORD | {"id": 1, "corrupt": False}]


def test_unquoted_nan_is_null_and_infinity_is_preserved(spark):
    payloads = [
        make_payload(1, amount=amount) for amount in (math.nan, math.inf, -math.inf, 3)
    ]
    actual = [(row["amount"], row["corrupt"]) for row in decode(spark, *payloads)]
    assert actual == [
        (None, False),
        (math.inf, False),
        (-math.inf, False),
        (3.0, False),
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"zip": "1", "zip": 1, "ZIP": {"a": 1}}',
        b'{"zip": NaN, "": null}',
        b"[1]",
        None,
    ]
    drift_df = find_schema_drift(make_df(spark, "topic_messages", messages(payloads)))
    assert collect_rows(
        drift_df, "field_name", "json_type", "expected", "message_count"
    ) == [
        ("", "null", False, 1),
        ("ZIP", "object", False, 1),
        ("zip", "number", True, 2),
    ]
