"""Match sessions to the images whose name contains their code anywhere.

Written as ``contains``, this join compares every name with every code. Here it is two equi-joins.
A code's *anchor* is its first six characters, or all of a shorter code. Names are cut into the
pieces that could be an anchor, and a piece that is one tells how long the codes starting with it
are. The text of that length at that place is then looked up among the codes.

A name gives at most six pieces per character, and a piece meets one row per code length, however
many codes share its anchor. Matching is literal and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kiosklens import schemas
from kiosklens.functions.text import session_key
from kiosklens.operators.prefix_join import IMAGE_AGGREGATES
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.operators.sessions import paid_sessions
from kiosklens.runtime import checkpoint

# The hashed end of an anchor. It has at most 2**20 values, so their set can always be broadcast.
_ANCHOR_SUFFIX_HASH = f"pmod(hash(right(_anchor, 3)), {2**20})"


def get_paid_codes(sessions: DataFrame) -> DataFrame:
    """The distinct non-empty codes of paid sessions, as ``session_id``, stored for a search."""
    codes = paid_sessions(sessions).where("id <> ''").selectExpr("id AS session_id")
    return checkpoint(codes.distinct())


def generate_candidate_codes(named: DataFrame, codes: DataFrame) -> DataFrame:
    """Each row once per distinct part of its ``public_id`` that may be a code (``session_id``).

    Every code that the name contains is a candidate; one longer than its anchor may not be real.
    """
    anchors = codes.selectExpr(
        f"{session_key('session_id')} AS _anchor", "length(session_id) AS _length"
    )
    widths = anchors.selectExpr("collect_set(length(_anchor))").scalar()
    pieces = (
        named.withColumn("_widths", widths)
        .selectExpr("* EXCEPT (_widths)", "explode(_widths) AS _width")
        .where("length(public_id) >= _width")
        .selectExpr("*", "explode(sequence(1, length(public_id) - _width + 1)) AS _at")
        .selectExpr("* EXCEPT (_width)", "substring(public_id, _at, _width) AS _anchor")
    )
    # Most pieces end as no anchor does, and are dropped here instead of being shuffled.
    endings = anchors.selectExpr(f"{_ANCHOR_SUFFIX_HASH} AS _ending").distinct()
    likely = pieces.join(
        broadcast(endings), expr(f"{_ANCHOR_SUFFIX_HASH} = _ending"), "left_semi"
    )
    return (
        skew_safe_join(likely, anchors.distinct(), ["_anchor"], "inner")
        .selectExpr("*", "substring(public_id, _at, _length) AS session_id")
        .where("length(session_id) = _length AND instr(public_id, session_id) = _at")
        .drop("_anchor", "_length", "_at")
    )


def match_names_to_codes(images: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct ``public_id`` with every code that it contains. A name is searched once."""
    candidates = generate_candidate_codes(images.select("public_id").distinct(), codes)
    return skew_safe_join(candidates, codes, ["session_id"], "left_semi")


def match_images_to_codes(images: DataFrame, codes: DataFrame) -> DataFrame:
    """Each image row once per code that its name contains."""
    return skew_safe_join(
        images, match_names_to_codes(images, codes), ["public_id"], "inner"
    )


def aggregate_matched_image_stats(images: DataFrame, codes: DataFrame) -> DataFrame:
    """Count and size the images that contain each code.

    Meant to be looked up by code: it may hold further rows, for candidates that are no code.
    """
    sizes = images.selectExpr("public_id", "bytes", "pixels")
    return aggregate(
        generate_candidate_codes(sizes, codes), ["session_id"], *IMAGE_AGGREGATES
    )


def match_images(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """One row per paid session row and matching image row; a session without any appears once.

    Spark cannot split a hot key on the optional side of an outer join, so the pairs come from an
    inner join and the unmatched sessions from an anti join.
    """
    owners = paid_sessions(sessions).selectExpr("_id AS id", "id AS session_id")
    sizes = images.selectExpr("asset_id", "public_id", "bytes", "pixels")
    links = checkpoint(match_names_to_codes(images, get_paid_codes(sessions)))
    linked = skew_safe_join(sizes, links, ["public_id"], "inner")
    pairs = skew_safe_join(owners, linked, ["session_id"], "inner")
    found = links.select("session_id").distinct()
    unmatched = skew_safe_join(owners, found, ["session_id"], "left_anti")
    return pairs.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        *owners.columns, *sizes.columns
    )


def filter_referenced_images(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """The image records that at least one paid session claims, each as often as it is stored."""
    claimed = match_names_to_codes(images, get_paid_codes(sessions))
    kept = skew_safe_join(images, claimed, ["public_id"], "left_semi")
    return kept.selectExpr(*schemas.IMAGE_RECORD.names)
