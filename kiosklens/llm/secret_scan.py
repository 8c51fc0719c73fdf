"""Detect credentials in text using only SQL functions.

Three regex patterns match secrets with a recognisable format. Any other long token is treated as a
random key unless the randomness tests reject that hypothesis. Testing so many tokens would reject
real keys by chance, and short tokens give weaker evidence than long ones. Rejection thresholds are
therefore set by the Benjamini-Hochberg procedure over the whole corpus, stratified by encoding and
length bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kiosklens.functions.text import literal
from kiosklens.llm.frames import materialize
from kiosklens.llm.randomness import randomness_tests, language_test
from kiosklens.llm.spans import let, prefix_sums
from kiosklens.operators.relational import aggregate

# Secret kind -> (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "random")

# Single-case or capitalised letters, optionally joined by separators, count as word-like.
_NON_WORD_PATTERN = "[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]"
# P-values are bucketed on a log scale to keep the corpus-wide histogram small.
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_token_length: int = 20
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for each input row.

    Spans are sorted by start and cover the whole regex match. Offsets are zero-based code points,
    end-exclusive. Matches of ``PATTERNS`` are always reported. A token that overlaps none of them
    is reported as ``random`` unless the tests reject it, and at most ``false_discovery_rate`` of
    the rejected tokens are expected to be truly random. Null and empty texts have no secrets, texts
    are never truncated, null ids and duplicate rows are preserved, and other columns are ignored.
    An empty input gives an empty result.
    """
    if min_token_length < 2:
        raise ValueError("min_token_length must be at least 2")
    matches = ", ".join(_find_pattern_spans(kind) for kind in PATTERNS)
    candidates = docs.selectExpr(
        "doc_id",
        f"concat({matches}) AS matched",
        f"{_score_tokens(min_token_length)} AS tokens",
    )
    candidates = materialize(candidates, "secret-candidates")
    thresholds = _compute_fdr_thresholds(candidates, false_discovery_rate)

    not_rejected = f"coalesce(t.level < try_element_at({thresholds}, t.stratum), true)"
    random_spans = f"transform(filter(tokens, t -> {not_rejected}), t -> {_build_secret_struct('random', 't')})"
    kinds = f"array({', '.join(map(literal, KINDS))})"
    secret_struct = (
        f"named_struct('kind', {kinds}[s.kind], 'start', s.start, 'end', s.end)"
    )
    spans = _drop_overlapping_tokens(f"sort_array(concat(matched, {random_spans}))")
    return candidates.selectExpr(
        "doc_id", f"transform({spans}, s -> {secret_struct}) AS secrets"
    )


def _find_matches(pattern: str) -> str:
    """Build an array of ``(value, start, end)`` for leftmost matches of ``pattern`` in ``text``.

    Offsets are derived from the gaps between matches, obtained by splitting on the pattern.
    """
    gaps = f"slice(split(text, {literal(pattern)}), 1, size(_found))"
    ends = prefix_sums(f"zip_with({gaps}, _found, (gap, v) -> length(gap) + length(v))")
    match_struct = "named_struct('value', v, 'start', e - length(v), 'end', e)"
    return let(
        f"if(size(_found) = 0, array(), zip_with(_found, {ends}, (v, e) -> {match_struct}))",
        _found=f"regexp_extract_all(coalesce(text, ''), {literal(pattern)}, 0)",
    )


def _build_secret_struct(kind: str, match: str) -> str:
    return f"named_struct('start', {match}.start, 'kind', {KINDS.index(kind)}, 'end', {match}.end)"


def _find_pattern_spans(kind: str) -> str:
    pattern, group, min_length = PATTERNS[kind]
    length_check = (
        f"length(regexp_extract(m.value, {literal(pattern)}, {group})) >= {min_length}"
    )
    return f"transform(filter({_find_matches(pattern)}, m -> {length_check}), m -> {_build_secret_struct(kind, 'm')})"


def _score_tokens(min_length: int) -> str:
    """Build an array of long tokens with their ``stratum`` and ``level`` (bucketed -log p-value).

    Word-like tokens are tested on their lowercased letters and also get the language test. One that
    reaches ``min_length`` only with its separators would have to be base64, so its shape gives the
    p-value: at most 4 in 2^n random tokens of n characters are word-like.
    """
    tokens = _find_matches(f"[A-Za-z0-9+/_-]{{{min_length},}}")
    scored_token = let(
        f"""named_struct(
            'start', m.start, 'end', m.end,
            'stratum', concat(_shape, ':', _test.encoding, ':', floor(2 * log2(m.end - m.start))),
            'level', int(-{_LEVELS_PER_DECADE} * log10(greatest(_p_value, {_MIN_P_VALUE}))))""",
        _letters="lower(translate(m.value, '+/_-', ''))",
        _shape=f"""CASE WHEN m.value RLIKE '{_NON_WORD_PATTERN}' THEN 'mixed'
            WHEN length(_letters) >= {min_length} THEN 'letters' ELSE 'signs' END""",
        # Normalise tokens that mix base64 and base64url symbols to standard base64.
        _test=randomness_tests(
            """CASE WHEN _shape = 'letters' THEN _letters
            WHEN m.value RLIKE '[+/]' THEN translate(m.value, '-_', '+/') ELSE m.value END"""
        ),
        _p_value=f"""CASE _shape WHEN 'mixed' THEN _test.p_value
            WHEN 'letters' THEN least(1D, 2 * least(_test.p_value, {language_test('_letters')}))
            ELSE pow(2, 2 - length(m.value)) END""",
    )
    return f"transform({tokens}, m -> {scored_token})"


def _compute_fdr_thresholds(candidates: DataFrame, fdr: float) -> str:
    """Return a SQL map from each stratum to the lowest level rejected by Benjamini-Hochberg.

    Rounding p-values up to their bucket preserves the FDR guarantee. There are at most 62 length
    buckets per shape and encoding.
    """
    tokens = candidates.selectExpr("inline(tokens)")
    histogram = aggregate(tokens, ["stratum", "level"], "count(*) AS tokens")
    ranked = histogram.selectExpr(
        "stratum",
        "level",
        f"pow(10, -level / {_LEVELS_PER_DECADE}) AS p_value",
        "sum(tokens) OVER (PARTITION BY stratum ORDER BY level DESC) AS dismissed",
        "sum(tokens) OVER (PARTITION BY stratum) AS tested",
    )
    significant = ranked.where(col("p_value") <= fdr * col("dismissed") / col("tested"))
    thresholds = aggregate(significant, ["stratum"], "min(level)").collect()
    entries = ", ".join(f"{literal(stratum)}, {level}" for stratum, level in thresholds)
    return f"cast(map({entries}) AS map<string, int>)"


def _drop_overlapping_tokens(spans: str) -> str:
    """Remove random tokens that overlap a pattern match from the sorted ``spans``.

    Tokens never overlap each other, so a token is kept if all preceding spans end by its start and
    the next span starts at or after its end.
    """
    no_overlap = """coalesce(get(_ends, i - 1) <= s.start, true)
        AND coalesce(get(_sorted, i + 1).start >= s.end, true)"""
    return let(
        f"filter(_sorted, (s, i) -> s.kind != {KINDS.index('random')} OR ({no_overlap}))",
        _sorted=spans,
        _ends="sort_array(_sorted.end)",
    )
