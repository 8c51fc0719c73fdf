"""Recognise licence notices sentence by sentence, with SQL functions only.

A text is split into sentences. Those with a telling word are normalised and mapped to identifiers
of known licence sentences. The sequence of identifiers is then matched against ordered rules, so
the wording decides what a sentence says and the order decides which licence it is. Every document
is judged on its own, in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kiosklens.functions.text import literal
from kiosklens.llm.frames import expand_struct
from kiosklens.llm.license_rules import (
    FAMILIES,
    LEGAL_STEMS,
    PLAIN_STEMS,
    RULES,
    SENTENCES,
    SPELLING_REPLACEMENTS,
    Rule,
)
from kiosklens.llm.spans import let

UNKNOWN = "unknown"

# A sentence ends at a stop before white space, unless it abbreviates, or at a line without words.
_SENTENCE_END = r"[.!?]\s(?<!\b(?:v|co|inc|ltd|corp)\.\s)|\n[ \t\r*#/;-]*+\n"
# Stands for a sentence of ordinary prose, which no rule may reach across.
_PROSE_MARKER = "~"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    legal_stems: str = LEGAL_STEMS,
    plain_stems: str = PLAIN_STEMS,
) -> DataFrame:
    """Add what each whole text says about its licence.

    ``license_sentences``  identifiers of its legal sentences, in order; ``unknown`` for one that
                           speaks of a licence or copyright in other words
    ``licenses``           the distinct licences that the rules find, in the order of their sentences
    ``license``            the first of them in the most restrictive family, or null; a bare
                           reservation of rights counts only where no licence is granted
    ``license_family``     that licence's family, or null

    Each of ``sentences`` must hold one of ``legal_stems`` or ``plain_stems``; with empty
    ``plain_stems`` every sentence is read. Rules reach across a sentence without an identifier
    only if it has a legal stem or no words.

    Null and empty texts give empty lists. Ids play no part, so null ids and repeated rows stay as
    they are. An empty input gives an empty result.
    """
    any_stem = literal(f"{legal_stems}|{plain_stems}")
    prose = f"if(sentence RLIKE '[a-z]{{2}}', array('{_PROSE_MARKER}'), array())"
    read = let(
        f"if(size(_known) > 0 OR sentence RLIKE {literal(legal_stems)}, _known, {prose})",
        _known=_match_sentence_ids("sentence", sentences),
    )
    identifiers = f"if(sentence RLIKE {any_stem}, {read}, {prose})"
    split = f"split(_text, {literal(_SENTENCE_END)})"
    ranks = {rule.license: FAMILIES.index(rule.family) for rule in rules}
    rank_of = (
        "map("
        + ", ".join(f"{literal(name)}, {rank}" for name, rank in ranks.items())
        + ")"
    )
    result = let(
        f"""named_struct(
            'license_sentences', array_remove(_sequence, '{_PROSE_MARKER}'),
            'licenses', _licenses,
            'license', _main.name,
            'license_family', get(array({', '.join(map(literal, FAMILIES))}), _main.rank))""",
        _text="lower(coalesce(text, ''))",
        _sequence=f"""if(_text RLIKE {any_stem},
            flatten(transform({split}, sentence -> {identifiers})), array())""",
        _licenses=f"if(size(_sequence) = 0, array(), {_apply_rules('_sequence', rules)})",
        _main=f"""array_min(transform(_licenses,
            (name, i) -> named_struct('rank', {rank_of}[name], 'place', i, 'name', name)))""",
    )
    return expand_struct(docs, expr(result))


def _normalize_sentence(sentence: str) -> str:
    """A lower-case sentence as words between single spaces, in the standard spellings."""
    without_stops = rf"regexp_replace({sentence}, r'(?<!\d)\.|\.(?!\d)', ' ')"
    words = f"trim(regexp_replace({without_stops}, '[^a-z0-9.]+', ' '))"
    for variant, standard in SPELLING_REPLACEMENTS:
        words = f"regexp_replace({words}, {literal(variant)}, {literal(standard)})"
    return words


def _match_sentence_ids(sentence: str, known: Mapping[str, str]) -> str:
    """The known sentences in ``sentence``, in order. Notices without stops hold several."""
    places = ", ".join(
        f"(regexp_instr(_words, {literal(rf'\b(?:{wording})\b')}) AS at, {literal(name)} AS id)"
        for name, wording in known.items()
    )
    return let(
        f"if(size(_ids) = 0 AND _words RLIKE 'licens|copyright', array('{UNKNOWN}'), _ids)",
        _words=_normalize_sentence(sentence),
        _ids=f"sort_array(filter(array({places}), place -> place.at > 0)).id",
    )


def _apply_rules(sequence: str, rules: Sequence[Rule]) -> str:
    """Rewrite ``<sentence><sentence>`` to ``[licence]`` rule by rule, and list the licences."""
    text = f"concat('<', array_join({sequence}, '><'), '>')"
    for rule in rules:
        pattern = "".join(
            rf"(?:<\Q{name.removesuffix('?')}\E>)" + "?" * name.endswith("?")
            for name in rule.sentences.split()
        )
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(f'[{rule.license}]')})"
    return rf"array_distinct(regexp_extract_all({text}, r'\[(.+?)\]', 1))"
