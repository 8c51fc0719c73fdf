"""Small input tables that cover each edge case the jobs must handle.

All data is synthetic, including the intentionally malformed JSON and error pages.
"""

from __future__ import annotations

import json

from tests.building import (
    make_response_row,
    make_session_document,
    make_snapshot_row,
    make_image_row,
    make_line_row,
    make_page_row,
    make_image_record,
    make_session_row,
)

make_url = "https://example.invalid/{}.jpg".format
SPECIAL_CHARS_TEXT = 'say "hi"\n\t\\   é 📷'

SESSIONS = [
    make_session_row(
        "full",
        "AAA111",
        payment={"paid": True, "amount": 30000, "discount": 5000, "expiryTime": "soon"},
        progress={
            "appStartTime": "2024-11-08T09:59:00+00:00",
            "startTime": "2024-11-08T10:00:00.1234567Z",
            "endTime": "2024-11-08T17:02:30.5+07:00",
            "error": "x",
            "camera_error": None,
            "printError": None,
            "ERROR_CODE": "7",
        },
        options={
            "lang": SPECIAL_CHARS_TEXT,
            "filterFn": "",
            "useRetryMode": True,
            "retryCount": 2,
        },
        result={
            "uploadedImageUrls": [
                make_url("a1"),
                make_url("a1"),
                None,
                make_url("lost"),
                make_url("b1"),
            ]
        },
    ),
    *[
        make_session_row(
            "copied", "BBB222", "2024-11-08T23:59:59", "2024-11-09T00:01:00"
        )
    ]
    * 3,
    make_session_row(
        "shares-code", "BBB222", "2024-11-09T01:00:00+07:00", "2024-11-08T17:00:00Z"
    ),
    make_session_row(
        "shares-code-later", "BBB222", "2024-11-10T08:00:00Z", amount=-500
    ),
    make_session_row("refunded", "CCC333", landed="2024-11-08T13:00:00"),
    make_session_row("refunded", "CCC333", paid=False, landed="2024-11-25T00:00:00"),
    make_session_row(
        "moved", "DDD444", "2024-11-04T00:00:00Z", landed="2024-11-04T01:00:00"
    ),
    make_session_row(
        "moved", "DDD445", "2024-11-17T23:59:59.999999Z", landed="2024-11-27T00:00:00"
    ),
    make_session_row(
        "under-way", "EEE555", page="Payment", paid=None, landed="2024-11-08T10:01:00"
    ),
    make_session_row("under-way", None, amount=None, landed="2024-11-18T00:00:00"),
    make_session_row("just-in-time", "", landed="2024-11-17T23:59:59.999999"),
    make_session_row(
        "just-before",
        "FFF666",
        "2024-11-04T06:59:59+07:00",
        landed="2024-11-01T00:00:00",
    ),
    make_session_row(
        "just-after",
        "FFF667",
        "2024-11-17T23:00:00-01:00",
        landed="2024-11-19T00:00:00",
    ),
    make_session_row(
        "only-nulls",
        "GGG777",
        "2024-11-12T10:00:00Z",
        amount=None,
        options={"lang": "en"},
    ),
    make_session_row(
        "gap",
        "GGG778",
        "2024-11-13T10:00:00Z",
        options={"lang": "en", "filterFn": "bw"},
    ),
    make_session_row(
        "dotted", "HH.888", "2024-11-14T10:00:00Z", options={"retryCount": 4}
    ),
    make_session_row(
        "short", "JJ", "2024-11-15T10:00:00Z", options={"useRetryMode": True}
    ),
    make_session_row(
        "long", "AAA111_2", "2024-11-16T10:00:00Z", "2024-11-16T10:00:01.005Z"
    ),
    make_session_row("long-unmatched", "AAA111_9", "2024-11-16T11:00:00Z"),
    make_session_row("emoji", "📷é📷é📷é", "2024-10-01T10:00:00Z"),
    make_session_row(
        "before-1970", "KKK999", "1969-12-31T23:59:59.5Z", "1970-01-01T00:00:00Z"
    ),
    make_session_row("no-sections", "LLL000", progress=None, options=None, result=None),
    make_session_row("no-payment", "MMM111", payment=None),
    make_session_row("lower-page", "MMM222", page="result"),
    make_session_row("no-page", "DEMO00", page=None),
    make_session_row("demo", "DEMO00", paid=False),
    *[
        make_session_row(f"unreadable-{index}", "NNN333", raw_timestamp, raw_timestamp)
        for index, raw_timestamp in enumerate(
            [
                None,
                "",
                "NaN",
                "2024-11-08",
                "2024-11-08 10:00:00",
                "2024-11-08T10:00Z",
                "2024-11-31T10:00:00Z",
                "2024-11-08T24:00:00Z",
                " 2024-11-08T10:00:00Z",
                "2024-11-08T10:00:00Z\n",
            ]
        )
    ],
]

IMAGES = [
    *[make_image_row("a1", "AAA111_1")] * 2,
    make_image_row("a2", "AAA111_2", 300, "2024-11-09T00:00:00Z", pixels=None),
    make_image_row("a3", "AAA111_3", None, "2024-11-09T06:00:00+07:00", width=None),
    make_image_row(
        "a3", "AAA111_3", 900, "2024-11-09T06:00:00+07:00", landed="2024-11-20T00:00:00"
    ),
    make_image_row("b1", "x/BBB222_BBB222", 500),
    make_image_row("b2", "BBB222+AAA111", 0, "2024-11-10T09:00:00Z", pixels=0),
    make_image_row("b3", "bbb222_1", 50, resource_type=None),
    make_image_row("b4", "BBB222", 70, "yesterday", secure_url=None),
    make_image_row("renamed", "CCC333_1", 11, landed="2024-11-02T00:00:00"),
    make_image_row("renamed", "DDD445_1", 12, landed="2024-11-26T00:00:00"),
    make_image_row("unnamed", "FFF666_1", 13, "2024-11-03T23:59:59Z"),
    make_image_row("unnamed", None, 13, None, landed="2024-11-26T00:00:00"),
    make_image_row("sizeless", "GGG777_1", None, "2024-11-12T10:01:00Z", pixels=None),
    make_image_row("not-a-dot", "HHx888_1"),
    make_image_row("a-dot", "HH.888_1", 21, "2024-11-18T00:00:00Z"),
    make_image_row("short", "JJ", 31),
    make_image_row("overlapping", "JJJJ_1", 32),
    make_image_row("empty", "", 33),
    make_image_row("emoji", "📷é📷é📷é📷é", 41),
    make_image_row("long", "z" * 240 + "KKK999", 51, "1969-12-31T23:59:59Z"),
    make_image_row("undated-owner", "NNN333_1", 61),
    *[make_image_row(f"demo{index}", "DEMO00_preview", index) for index in range(5)],
]

_DOCUMENTS = [
    {name: row[name] for name in row if name != "fetched_at"} for row in SESSIONS
]
_RECORDS = [{name: row[name] for name in row if name != "fetched_at"} for row in IMAGES]
_SINGLE_SESSION_BODY = {"appStates": [make_session_document("one", "AAA111")]}

RESPONSES = [
    make_response_row(
        1, 1, {"appStates": [make_session_document("superseded", "AAA111")]}
    ),
    make_response_row(
        2,
        1,
        json.dumps({"count": {"a": [{"b": [1]}]}, "appStates": _DOCUMENTS}, indent=2),
    ),
    make_response_row(3, 1, "<html>Bad Gateway</html>", status=502),
    make_response_row(
        4, 2, {"appStates": [None, {}, make_session_document("other-pull", "AAA111")]}
    ),
    make_response_row(5, 3, _SINGLE_SESSION_BODY, days=14),
    make_response_row(6, 4, {"message": "nothing here"}),
    make_response_row(
        7, 5, {"appStates": [make_session_document("bad", "AAA111", amount="free")]}
    ),
    make_response_row(8, 5, json.dumps(_SINGLE_SESSION_BODY)[:-9]),
    make_response_row(9, 5, None),
    make_response_row(10, 5, _SINGLE_SESSION_BODY, status=500),
    *[
        make_response_row(10 + pull_id, pull_id, _SINGLE_SESSION_BODY)
        for pull_id in (6, 7, 8, 9)
    ],
]

PAGES = [
    make_page_row(1, 1, None, "abandoned", [make_image_record("old", "AAA111_old")]),
    make_page_row(
        2, 1, "abandoned", None, [make_image_record("older", "AAA111_older")]
    ),
    make_page_row(3, 1, None, "b", _RECORDS[:10]),
    make_page_row(4, 1, "b", "c", status_code=429),
    make_page_row(5, 1, "b", "c", body='{"next_cursor": "c"}'),
    make_page_row(6, 1, "c", "", _RECORDS[9:]),
    make_page_row(7, 1, "", None, [make_image_record("unasked", "AAA111_x")]),
    make_page_row(8, 2, None, None, [None, make_image_record("two", "AAA111_1", 7)]),
    make_page_row(9, 3, None, None, _RECORDS),
    make_page_row(10, 4, None, None, body="{}"),
    make_page_row(11, 5, None, None),
    make_page_row(12, 6, None, "b", _RECORDS[:2]),
    make_page_row(13, 6, "b", None, [make_image_record("bad", "AAA111_1", "large")]),
    make_page_row(14, 7, None, "b", _RECORDS[:1]),
    make_page_row(15, 7, "b", "c", _RECORDS[:3]),
    make_page_row(16, 7, "c", "b"),
    make_page_row(17, 8, None, "b", body=None),
    make_page_row(18, 8, "b", None, _RECORDS[:1]),
    make_page_row(19, 10, None, None, _RECORDS[:1]),
]

_FEEDS = {"mongodb_data": {"appStates": _DOCUMENTS}, "cloudinary_data": _RECORDS}
_TWO_WEEK_RANGE = {"start": "2024-11-04", "end": "2024-11-17"}

SNAPSHOTS = [
    make_snapshot_row(1, {**_FEEDS, "date": "2024-11-08"}, "2024-11-18T00:00:00"),
    make_snapshot_row(2, {**_FEEDS, "date": "2024-11-08"}, "2024-11-25T00:00:00"),
    make_snapshot_row(3, {**_FEEDS, "date_range": _TWO_WEEK_RANGE}),
    make_snapshot_row(
        4,
        {
            "mongodb_data": _SINGLE_SESSION_BODY,
            "date": "2024-11-09",
            "date_range": _TWO_WEEK_RANGE,
        },
    ),
    make_snapshot_row(
        5,
        {
            "mongodb_data": _SINGLE_SESSION_BODY,
            "cloudinary_data": None,
            "date_range": {},
        },
    ),
    make_snapshot_row(
        6, {"mongodb_data": {"error": {"code": 7}}, "date": "2024-11-08"}
    ),
    make_snapshot_row(7, _FEEDS),
    make_snapshot_row(8, {**_FEEDS, "date": "2024-11-31"}),
    make_snapshot_row(9, {**_FEEDS, "cloudinary_data": {}, "date": "2024-11-08"}),
    make_snapshot_row(10, json.dumps({**_FEEDS, "date": "2024-11-08"})[:500]),
]

_VALID_LINE = {
    "id": "s1",
    "session_id": "AAA111",
    "start_time": "2024-09-01T17:00:00.000001+07:00",
    "lang": SPECIAL_CHARS_TEXT,
    "transaction_amount": 35000.0,
    "use_retry": False,
    "uploaded_images": '["a", "b"]',
    "total_bytes": 12,
    "avg_bytes": 0.1,
}

LINES = [
    make_line_row(1, 1, _VALID_LINE),
    make_line_row(2, 1, " \t"),
    make_line_row(3, 1, ""),
    make_line_row(4, 1, {"id": None, "copies": 2**63 - 1}),
    make_line_row(5, 1, {}),
    make_line_row(
        6, 2, {**_VALID_LINE, "lang": None, "total_images": 2.0}, "2024-11-09T00:00:00"
    ),
    make_line_row(7, 3, {**_VALID_LINE, "discount": 1}),
    make_line_row(8, 3, {"id": "S1"}),
    make_line_row(9, 3, {"id": "S1", "copies": 2}),
    make_line_row(10, 4, {**_VALID_LINE, "discount": 2}, "2024-11-20T00:00:00"),
    make_line_row(11, 4, {**_VALID_LINE, "transaction_amount": 27500.5}),
    make_line_row(12, 4, " "),
    make_line_row(13, 5, {**_VALID_LINE, "ID": "x", "copies": "two"}),
    make_line_row(14, 6, [_VALID_LINE]),
    make_line_row(15, 7, json.dumps(_VALID_LINE)[:-1]),
    make_line_row(16, 8, json.dumps(_VALID_LINE) * 2),
    make_line_row(17, 9, {"start_time": "2024-09-01"}),
    make_line_row(18, 10, {"use_retry": "true"}),
    make_line_row(19, 11, {"lang": 5}),
]

TABLES = {
    "app_states": SESSIONS,
    "image_assets": IMAGES,
    "session_responses": RESPONSES,
    "image_pages": PAGES,
    "feed_snapshots": SNAPSHOTS,
    "load_lines": LINES,
}
