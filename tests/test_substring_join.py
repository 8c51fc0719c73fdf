"""Tests that the anchored equi-join matches a brute-force substring search of names for codes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from kiosklens.operators.star import build_fact_sessions
from kiosklens.operators.substring_join import match_images, filter_referenced_images
from kiosklens.periods import DayRange
from kiosklens.plans.star import build_star_schema
from tests.building import make_df, make_image_row, make_session_row
from tests.comparing import index_by_key, rows_of


@pytest.mark.parametrize("alphabet", ["ab", "aA.% 📷"])
def test_substring_join_matches_brute_force(spark, alphabet):
    rng = random.Random(alphabet)
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 16))) for _ in range(120)]
    codes = [name[rng.randint(0, 4) :][: rng.randint(0, 11)] for name in names[:40]]
    codes += [code + "b" for code in codes[:20]]
    sessions = [
        make_session_row(f"s{i}", code) for i, code in enumerate([*codes, None])
    ]
    images = [make_image_row(f"i{i}", name, i) for i, name in enumerate([*names, None])]
    sessions, images = sessions + sessions[:5], images + images[:5]
    feeds = make_df(spark, "app_states", sessions), make_df(
        spark, "image_assets", images
    )

    def find_matching_images(row):
        return [
            image
            for image in images
            if row["id"] and row["id"] in (image["public_id"] or "")
        ]

    expected_pairs = [
        (row["_id"], image["asset_id"])
        for row in sessions
        for image in find_matching_images(row)
    ]
    unmatched = [
        (row["_id"], None) for row in sessions if not find_matching_images(row)
    ]
    joined_rows = rows_of(match_images(*feeds))
    assert Counter((row["id"], row["asset_id"]) for row in joined_rows) == Counter(
        expected_pairs + unmatched
    )

    referenced_ids = {asset_id for _, asset_id in expected_pairs}
    assert Counter(
        row["asset_id"] for row in rows_of(filter_referenced_images(*feeds))
    ) == Counter(row["asset_id"] for row in images if row["asset_id"] in referenced_ids)

    facts = rows_of(build_fact_sessions(*feeds))
    assert Counter((row["session_id"], row["total_bytes"]) for row in facts) == Counter(
        (row["id"], sum(image["bytes"] for image in find_matching_images(row)))
        for row in sessions
    )


def test_high_fanout_codes_preserve_all_matches(spark, tmp_path):
    previews = [make_image_row(f"p{n}", "DEMO00_preview", 1) for n in range(3000)]
    photos = [make_image_row(f"i{n}", f"{n:06}_1_", 1) for n in range(6000)]
    expected = {"DEMO00": 3000, "_": 9000, "000007": 1}
    sessions = make_df(
        spark, "app_states", [make_session_row(code, code) for code in expected]
    )
    date_range = DayRange(date(2024, 11, 8), date(2024, 11, 8))
    images = make_df(spark, "image_assets", previews + photos)
    star_schema = build_star_schema(sessions, images, date_range, str(tmp_path))

    link_counts = (
        spark.read.parquet(f"{tmp_path}/image_links").groupBy("session_id").count()
    )
    count_dfs = [
        link_counts.selectExpr("session_id", "count AS n"),
        star_schema.facts.selectExpr("session_id", "total_bytes AS n"),
        star_schema.dimension.selectExpr("session_id", "size(uploaded_images) AS n"),
    ]
    for df in count_dfs:
        assert {
            code: row["n"] for code, row in index_by_key(df, "session_id").items()
        } == expected
