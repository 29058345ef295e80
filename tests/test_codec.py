"""Test message decoding and encoding. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from tests.odd_tables import INVALID_PAYLOADS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    campaign_file,
    create_df,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)
from viewmill import jobs, schemas
from viewmill.operators.codec import decode_messages, encode_views
from viewmill.plans.quality.messages import count_payload_fields, validate_messages
from viewmill.plans.quality.salvage import recover_malformed_messages
from viewmill.sources.tables import read_view_log

DEFAULT_VIEW = dict(
    zip(schemas.VIEW.names, ("a", timestamp_at(0), timestamp_at(30), 1, 10))
)

# Each case is (field name, JSON value, expected decoded value).
FIELD_CASES = [
    ("view_id", 5, "5"),
    ("view_id", " é ", " é "),
    ("view_id", None, None),
    ("start_timestamp", "xx", None),
    ("start_timestamp", "", None),
    ("start_timestamp", True, None),
    ("start_timestamp", "2025-03-17T00:00:00.900", timestamp_at(0.9)),
    ("start_timestamp", "2025-03-17T00:00:00.1234567", timestamp_at(0.123456)),
    ("start_timestamp", "2025-03-17T00:00:00+02:00", timestamp_at(-7_200)),
    ("end_timestamp", "2025-03-17T00:00:30Z", timestamp_at(30)),
    ("end_timestamp", "2025-03-17", timestamp_at(0)),
    ("end_timestamp", "2025-02-30T00:00:00", None),
    ("end_timestamp", int(timestamp_at(30).timestamp()), timestamp_at(30)),
    ("end_timestamp", "2025-03-17 00:00:30", timestamp_at(30)),
    ("end_timestamp", "2025-03-17T01:30+0130", timestamp_at(0)),
    ("end_timestamp", "00:00:30", None),
    ("end_timestamp", "T00:00:30", None),
    ("end_timestamp", "123456", None),
    ("end_timestamp", "now", None),
    ("end_timestamp", 1_742_169_600_000_000, None),
    ("start_timestamp", -(2**63), None),
    ("start_timestamp", 10**30, None),
    ("view_id", 1_742_169_600_000_000, "1742169600000000"),
    ("view_id", 'end_timestamp": 1742169600000000', 'end_timestamp": 1742169600000000'),
    ("banner_id", -(2**31), -(2**31)),
    ("banner_id", {"campaign_id": 7}, None),
    ("banner_id", [1], None),
    ("campaign_id", "10", None),
    ("campaign_id", 10.5, None),
    ("campaign_id", 2**31, None),
]


def messages(spark, payloads):
    return create_df(
        spark,
        [make_message(offset, 0, payload) for offset, payload in enumerate(payloads)],
        schemas.MESSAGE,
    )


def decode(spark, payloads, time_zone="UTC") -> list[dict]:
    rows = collect_sorted_rows(
        decode_messages(messages(spark, payloads), ["msg_offset"], time_zone)
    )
    return [dict(zip(schemas.VIEW.names, row[1:])) for row in rows]


def payload_with_overrides(**overrides) -> bytes:
    return json.dumps(
        {**json.loads(make_payload("a", 0, 30, 10)), **overrides}
    ).encode()


def test_decodes_fields_independently(spark):
    decoded = decode(
        spark,
        [payload_with_overrides(**{field: value}) for field, value, _ in FIELD_CASES],
    )
    assert decoded == [
        {**DEFAULT_VIEW, field: expected} for field, _, expected in FIELD_CASES
    ]


def test_decoding_ignores_field_order_whitespace_and_unknown_fields(spark):
    fields = json.loads(
        payload_with_overrides(extra={"campaign_id": 1}, VIEW_ID="other")
    )
    assert decode(spark, [json.dumps(fields, indent=2, sort_keys=True).encode()]) == [
        DEFAULT_VIEW
    ]


def test_invalid_payload_decodes_to_null_fields(spark):
    null_row = dict.fromkeys(schemas.VIEW.names)
    expected = [
        (
            null_row | {"end_timestamp": timestamp_at(32_400)}
            if b"T09:00" in (payload or b"")
            else null_row
        )
        for payload in INVALID_PAYLOADS
    ]
    assert decode(spark, INVALID_PAYLOADS) == expected


def test_sender_time_zone_applies_only_to_naive_timestamps(spark):
    end_timestamps = [
        "2025-03-17T05:30:00",
        "2025-03-17T00:00:00Z",
        int(timestamp_at(0).timestamp()),
        "2025-03-17",
    ]
    decoded = decode(
        spark,
        [payload_with_overrides(end_timestamp=end) for end in end_timestamps],
        "Asia/Kolkata",
    )
    assert [view["end_timestamp"] for view in decoded] == [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(-19_800),
    ]


def test_encoding_includes_nulls_and_omits_zero_fractional_seconds(spark):
    views_df = create_df(
        spark, [('"é"\n', timestamp_at(9), timestamp_at(9.25), None, 10)], schemas.VIEW
    )
    ((payload,),) = collect_sorted_rows(encode_views(views_df))
    expected = ['"é"\n', "2025-03-17T00:00:09", "2025-03-17T00:00:09.250000", None, 10]
    assert list(json.loads(payload).items()) == list(zip(schemas.VIEW.names, expected))


def test_published_messages_round_trip_to_archived_views(spark, data_dir):
    published_df = jobs.publish_view_messages(spark, data_dir)
    decoded_df = decode_messages(
        published_df.select(F.col("payload").cast("binary").alias("msg_value"))
    )
    assert_same_rows(decoded_df, read_view_log(spark, data_dir).drop("received_at"))
    for topic, key, payload, *values in collect_sorted_rows(published_df):
        assert (topic, key, list(json.loads(payload).values())) == (
            "view_log",
            None,
            values,
        )


def test_rejects_trailing_content_after_json_object(spark):
    valid_payload = payload_with_overrides()
    suffixes = [
        b" x",
        valid_payload,
        b"," + valid_payload,
        b"] junk",
        b',{"seal": ""}] junk',
    ]
    payloads = [
        valid_payload,
        valid_payload + b" \n",
        payload_with_overrides(end_timestamp="00:00:30"),
        valid_payload[:-1],
        *(valid_payload + suffix for suffix in suffixes),
    ]
    validated_df = validate_messages(
        messages(spark, payloads),
        create_df(spark, [(1, 10, "Spring")], schemas.CAMPAIGN),
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            validated_df.select("msg_offset", "reason")
        )
    ]
    assert reasons == [None, None, "no_end"] + ["not_object"] * 6
    assert count_payload_fields(messages(spark, payloads[3:])).count() == 0


def test_field_counts_deduplicate_keys_and_distinguish_numeric_strings_from_numbers(
    spark,
):
    payloads = [b'{"n": 1, "n": 2, "banner_id": "7"}', b'{"n": -0.5, "\\u006e": 3}']
    field_counts_df = count_payload_fields(messages(spark, payloads)).drop(
        "first_seen", "last_seen"
    )
    assert collect_sorted_rows(field_counts_df) == [
        ("banner_id", "string", 1, True),
        ("n", "number", 2, False),
    ]


def test_recovery_fixes_only_unambiguous_format_errors(spark):
    uppercase_payload = json.dumps(
        {
            name.upper(): value
            for name, value in json.loads(payload_with_overrides()).items()
        }
    ).encode()
    recoverable = [
        payload_with_overrides(campaign_id="10"),
        payload_with_overrides(campaign_id=10.0),
        uppercase_payload,
        b"[{}, " + payload_with_overrides() + b"]",
    ]
    recoverable.append(payload_with_overrides().replace(b'"', b"'"))
    skipped = [
        payload_with_overrides(),
        payload_with_overrides(campaign_id=10.5),
        payload_with_overrides(campaign_id=2**31),
        payload_with_overrides(end_timestamp="soon"),
        b"[1]",
    ]
    actual = collect_sorted_rows(
        recover_malformed_messages(messages(spark, recoverable + skipped)).drop(
            "msg_partition"
        )
    )
    assert actual == [
        (offset, element_no, *DEFAULT_VIEW.values())
        for offset, element_no in enumerate([1, 1, 1, 2, 1])
    ]


def test_recovers_views_from_mixed_type_arrays(spark):
    mixed_array = (
        b'[null, "ping", 5, [1], "{} x", ' + payload_with_overrides() + b", true]"
    )
    assert collect_sorted_rows(
        recover_malformed_messages(
            messages(spark, [mixed_array, mixed_array[:-3]])
        ).drop("msg_partition")
    ) == [(0, 6, *DEFAULT_VIEW.values())]


def test_recovery_report_counts_first_occurrence_of_views_without_valid_messages(
    spark, tmp_path
):
    view_messages = [
        make_message(0, 99, make_payload("proper too", 0, 5, 10)),
        make_message(1, 0, make_payload("quoted", 0, 20, "10")),
    ]
    batch = b"[%b]" % b",".join(
        make_payload(*view, 10)
        for view in [("proper too", 0, 5), ("b", 0, 9), ("b", 0, 61)]
    )
    malformed_messages = [
        make_message(0, 30, make_payload("b", 0, 40, "10"), 7),
        make_message(1, 20, batch, 7),
        make_message(2, 50, batch, 7),
    ]
    campaign_lines = campaign_file(0, "1,10,Spring")
    data_dir = write_tables(
        tmp_path,
        view_messages=view_messages,
        loose_messages=malformed_messages,
        campaign_files=campaign_lines,
    )
    assert collect_sorted_rows(jobs.report_salvaged_views(spark, data_dir)) == [
        (10, 1, "2025-03-17_00-00-00", 14.5, 2)
    ]

    (tmp_path / "loose_messages.parquet").unlink()
    assert collect_sorted_rows(jobs.report_salvaged_views(spark, data_dir)) == [
        (10, 1, "2025-03-17_00-00-00", 20.0, 1)
    ]
