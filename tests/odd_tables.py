"""Synthetic input tables covering the edge cases the library must handle."""

import json
from pathlib import Path
from random import Random

from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    campaign_file,
    make_message,
    make_payload,
    make_archive_record,
    write_tables,
)

DAY = 86_400
EPOCH_OFFSET_SECONDS = -BASE_TIMESTAMP.timestamp()

CAMPAIGN_IDS = [10, 10, 10, 10, 20, 20, 30, 40, 50, 60, 70, 0, -5, 2**31 - 1, None]
BANNER_IDS = [1, 1, 1, 2, 3, 63, 64, 100_000, 100_001, 0, -1, None]
EDGE_CASE_VIEW_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￮",
    "😀",
    "0" * 32,
    "0" * 32 + "\n",
    "x" * 5_000,
]

# Deliberately malformed message payloads.
INVALID_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"ping",
    b"42",
    b"null",
    b'"text"',
    b"[]",
    b"{}",
    b"{",
    b'{"view_id": "cut", "campaign_id": 10, "end_timestamp": "2025-03-17T00:0',
    b'{"view_id": "cut", "campaign_id": 10',
    b'[{"view_id": "listed", "campaign_id": 10}]',
    b'{"VIEW_ID": "upper", "CAMPAIGN_ID": 10}',
    b'{"view_id": "bytes \xff\xfe", "campaign_id": 10}',
    b"\x1f\x8b\x08\xff",
    b'{"view_id": null, "end_timestamp": "2025-03-17T09:00:00"}',
    b'{"": 1.5e3, "a\\u00e9\\"": "\\\\", "list": [1, "]"], "nested": {"view_id": "x", "n": 1, "n": 2}, "on": false}',
]

CAMPAIGNS = [
    (1, 10, "Spring"),
    (1, 10, "Spring"),
    (2, 20, "Summer, late"),
    (1, 20, None),
    (None, 20, "summer"),
    (None, 30, " padded "),
    (-3, 40, 'The "best"'),
    (3, 0, "Zero"),
    (3, -5, "é"),
    (3, -5, "z"),
    (4, 80, "Never shown"),
    (4, 90, None),
    (5, None, "No id"),
    (None, None, None),
]


def _generate_campaign_files() -> list[tuple]:
    base_lines = ['1,10,"Spring"', "2,20,Summer", ",30,", "3,0,Zero"]
    return [
        *campaign_file(-9 * DAY, *base_lines),
        *campaign_file(-8 * DAY + 0.000001, *base_lines, "2,10,Spring"),
        *campaign_file(-7 * DAY),
        *campaign_file(-7 * DAY + 60, *base_lines),
        *campaign_file(-3 * DAY, *base_lines, "1,40,Late"),
        *campaign_file(
            1_200,
            *base_lines[1:],
            *(f"7,{campaign_id},Filler" for campaign_id in range(100, 300)),
            "6,10,Moved",
        ),
        *campaign_file(1_900),
        *campaign_file(2_500, *base_lines)[1:],
        *campaign_file(
            4_300,
            '1,10,"Spring"',
            '1,10,"Spring"',
            '2,20,"Summer, late"',
            "",
            "   ",
            '1,20,"The \\"best\\" 春"',
            ',30," padded "',
            "-3,40",
            "n/a,50,Words",
            "3,0,Zero,and,more",
            "3,99999999999,Too large",
            '"4","90",""',
            "1.5,2147483647,Fraction",
            ",,",
            "#1,60,Hash",
        ),
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    """Generate messages for seven time slots, one empty and one with no valid views. Duplicate views have identical payloads."""
    arrivals = []
    for i in range(700):
        arrival = rng.choice([0, 1, 2, 3, 5, 7]) * 600 + rng.choice(
            [0, 599.999, rng.randrange(0, 600, 10)]
        )
        end = round(arrival, -1) - rng.choice(
            [0, 0, 10, 20, 60, 70, 600, 1_210, 1_800, -40, 0.25]
        )
        start = end - rng.choice([0, 1, 1, 2, 7, 30, 30.5, 1_800, -3])
        view_id = (
            EDGE_CASE_VIEW_IDS[i] if 0 < i < len(EDGE_CASE_VIEW_IDS) else f"view-{i}"
        )
        fields = json.loads(
            make_payload(
                view_id, start, end, rng.choice(CAMPAIGN_IDS), rng.choice(BANNER_IDS)
            )
        )
        field_overrides = [
            {"start_timestamp": None},
            {"end_timestamp": "unknown"},
            {"end_timestamp": int(timestamp_at(end).timestamp())},
            {"end_timestamp": timestamp_at(end).isoformat()},
            {"start_timestamp": "2025-03-17"},
            {"campaign_id": "10"},
            {"campaign_id": 10.5},
            {"banner_id": 2**31},
            {"view_id": 10**10 + i},
            {"extra": {"campaign_id": 1, "brace": "}"}},
        ]
        fields.update(rng.choice(field_overrides + [{}] * 30))
        payload = json.dumps(
            fields, indent=rng.choice([None, None, 2]), ensure_ascii=i % 2
        ).encode()
        arrivals.append((arrival, payload))
        if i % 9 == 0:
            arrivals.append((rng.choice([arrival, 4_500]), payload))
    arrivals += [
        (rng.randrange(2_400), make_payload("stuck", 0, 20, 10)) for _ in range(300)
    ]
    arrivals += [
        (arrival, payload) for payload in INVALID_PAYLOADS for arrival in (5, 3_700)
    ]
    for i, event_time in enumerate([0, 60, 60, 120.001, 300.001, 480.002, 700]):
        arrivals.append(
            (event_time, make_payload(f"sparse-{i}", 0, event_time, 99, banner_id=9))
        )

    rng.shuffle(arrivals)
    offsets = {0: -1, 1: 2**16 - 100, 7: 2**32 - 50}
    messages = [make_message(5, 30, make_payload("alone", 1, 2, 20), partition=3)]
    for arrival, payload in arrivals:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 40 + [2, 3, 200_000])
        messages.append(make_message(offsets[partition], arrival, payload, partition))
    return messages


def _generate_view_log(rng: Random) -> list[tuple]:
    """Generate ten days of view records around a DST transition, including one day with nothing received."""
    rows = []
    for i in range(1_500):
        day = rng.choice([-10, -9, -8, -8, -7, -6, -4, -3, -2, -1])
        end = (
            day * DAY
            + rng.choice([0, 0, 2, 7, 10, 23]) * 3_600
            + rng.choice([0, 1, 2, 4, 59, 60, 3_599])
        )
        end += rng.choice([0, 0, 0, 0.000001, 0.5])
        start = end - rng.choice(
            [0, 1, 2, 3, 5, 29, 30, 30.9, 61, 1_800, 1_801, -4, DAY]
        )
        start = rng.choice(
            [start] * 30 + [None, EPOCH_OFFSET_SECONDS, EPOCH_OFFSET_SECONDS - 0.5]
        )
        received = end + rng.choice([0, 0, 1, 10, 11, 70, 600, -5, 0.001])
        end = rng.choice(
            [end] * 60 + [None, None, EPOCH_OFFSET_SECONDS - 30.5, 400 * DAY]
        )
        view_id = rng.choice(EDGE_CASE_VIEW_IDS) if i % 25 == 0 else f"view-{i + 600}"
        rows.append(
            make_archive_record(
                view_id,
                start,
                end,
                rng.choice(CAMPAIGN_IDS),
                rng.choice(BANNER_IDS),
                received,
            )
        )
        for _ in range(rng.choice([0] * 12 + [1, 1, 3])):
            duplicate = list(rows[-1])
            duplicate[5] = timestamp_at(
                received + rng.choice([0, 0, 10, 60, 3_600, DAY])
            )
            duplicate[rng.randint(1, 4)] = None
            rows.append(rng.choice([tuple(duplicate), (*rows[-1][:5], duplicate[5])]))
    rows += [
        make_archive_record(f"burst-{i}", -DAY + 500, -DAY + 520 + i % 7, 20, 5)
        for i in range(80)
    ]
    for day in (-11, -10, -9, -8, -7, -6, -4, -2, -1):
        noon = day * DAY + 43_200
        rows += [
            make_archive_record(f"steady{day}-{i}", noon, noon + 9 * i, 30, 7)
            for i in range(25)
        ]
    for link in range(40):
        rows += [
            make_archive_record(
                f"chain-{link}-{side}", -900, -800, 500 - link - side, 900 + link
            )
            for side in (0, 1)
        ]
    rows += [
        make_archive_record(None, -DAY - 20, -12 * DAY, 10, received=-12 * DAY),
        make_archive_record("placeholder", -9, -5, 777, 0),
    ]
    rows += [make_archive_record(None, None, None, None, None, received=-DAY)] * 5
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    return write_tables(
        folder,
        view_messages=_generate_messages(rng),
        view_log=_generate_view_log(rng),
        campaigns=CAMPAIGNS,
        campaign_files=_generate_campaign_files(),
    )
