"""Spark SQL expressions that extract candidate PII spans with their format and context features.

The generators favour recall: spans may overlap, and many are false positives such as order numbers, versions
or times. The patterns never backtrack over a run of characters, so matching is linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

from leadline.functions.sql import literal


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that matches candidates for one kind of PII.

    ``certain`` is a SQL predicate over ``value``, ``digits`` and ``luhn``. Matches that satisfy it are
    selected regardless of the model's score.
    """

    kind: str
    pattern: str
    certain: str = "false"


_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"value RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'",
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "luhn"),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) >= 9 AND length(digits) <= 15",
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "phone", r"(?<![0-9+])\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9])"
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Every candidate contains one of these characters. The minimum length only applies to candidates that are not certain.
_PREFILTER_PATTERN = r"[0-9@:\[(]"
_MIN_CANDIDATE_LENGTH = 7
_CONTEXT_CHARACTERS = 24

# Context keywords that precede PII and non-PII numbers respectively, in English, German, French and Spanish.
_PERSONAL_CUES = (
    "account address appel call card carte cell client contact cuenta fax from handy host iban ip karte konto llama "
    "login mail mastercard mobil movil paid pay phone reach security ssn tarjeta tel transfer visa"
).split()
_TECHNICAL_CUES = (
    "artikel barcode bestell build code commande ean factur firmware invoice isbn item mac model order part pedido "
    "rechnung ref release section serial sku ticket time total tracking version"
).split()


def _ends_with_cue_sql(cues: list[str]) -> str:
    """Build a SQL predicate that checks for a cue in the three words before a candidate.

    Only long cues may have a suffix, since short ones would produce too many false matches.
    """
    cue_pattern = "|".join(rf"{cue}\w{{0,6}}" if len(cue) > 4 else cue for cue in cues)
    return "before RLIKE " + literal(
        rf"(?i)\b(?:{cue_pattern})\b\W*(?:\pL+\W+){{0,2}}$"
    )


_FEATURES = {
    "generator": "generator",
    "certain": "certain",
    "characters": "least(length(value), 64)",
    "digits": "least(length(digits), 64)",
    "leading_digits": "least(length(regexp_extract(value, '^[0-9]*', 0)), 64)",
    "dots": "least(regexp_count(value, '[.]'), 8)",
    "colons": "regexp_count(value, ':') + 8 * int(contains(value, '::'))",
    "spaces": "least(regexp_count(value, ' '), 8)",
    "hyphens": "least(regexp_count(value, '-'), 8)",
    "brackets": "contains(value, '(')",
    "personal_cue": _ends_with_cue_sql(_PERSONAL_CUES),
    "technical_cue": _ends_with_cue_sql(_TECHNICAL_CUES),
    "continues_before": "before RLIKE " + literal(r"(?:[\w+(]|[0-9)][ .:/-])\z"),
    "continues_after": "after RLIKE " + literal(r"^(?:[\w@)]|[ .:/-][0-9(])"),
}


def candidates_sql(text_expr: str) -> str:
    """Build SQL for a candidate array sorted by ``start``, ``rank`` (of the kind), ``end``, ``kind`` and ``features``."""
    matches_sql = ", ".join(
        _generator_matches_sql(text_expr, index, generator)
        for index, generator in enumerate(GENERATORS)
    )
    return f"IF({text_expr} RLIKE {literal(_PREFILTER_PATTERN)}, sort_array(concat({matches_sql})), array())"


def let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, however often later bindings and ``body`` reference it."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def running(array_name: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan over a named array, in O(log n) passes.

    ``combine_template`` is a format string for two operands; the second is null before the start of the array.
    """
    step_sql = combine_template.format("own", "get(totals, at - shiftleft(1, pass))")
    passes_sql = f"sequence(0, int(log2(greatest(size({array_name}), 1))))"
    return f"aggregate({passes_sql}, {array_name}, (totals, pass) -> transform(totals, (own, at) -> {step_sql}))"


def _generator_matches_sql(
    text_expr: str, generator_index: int, generator: CandidateGenerator
) -> str:
    """Build SQL that extracts one generator's candidates with their offsets and features.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the matches
    and the text between them.
    """
    features_sql = ", ".join(f"'{name}', int({sql})" for name, sql in _FEATURES.items())
    span_sql = let(
        f"""named_struct('start', ends[n] - length(value), 'rank', {KINDS.index(generator.kind)}, 'end', ends[n],
                         'kind', '{generator.kind}', 'features', named_struct({features_sql}))""",
        generator=str(generator_index),
        before=f"right(parts[n], {_CONTEXT_CHARACTERS})",
        after="left(parts[n + 1], 2)",
        digits="regexp_replace(value, '[^0-9]+', '')",
        luhn=_is_card_number_sql("digits"),
        certain=generator.certain,
    )
    pattern = literal(generator.pattern)
    length_filter = (
        "true"
        if generator.certain == "true"
        else f"length(value) >= {_MIN_CANDIDATE_LENGTH}"
    )
    span_array_sql = let(
        f"array_compact(transform(matches, (value, n) -> IF({length_filter}, {span_sql}, NULL)))",
        parts=f"split({text_expr}, {pattern})",
        strides="transform(matches, (value, n) -> length(parts[n]) + length(value))",
        ends=running("strides", "{} + coalesce({}, 0)"),
    )
    return let(
        f"IF(size(matches) > 0, {span_array_sql}, array())",
        matches=f"regexp_extract_all({text_expr}, {pattern}, 0)",
    )


def _is_card_number_sql(digits: str) -> str:
    """Build a SQL predicate that checks for 12 to 19 digits with a valid Luhn checksum."""
    digit = f"int(substr({digits}, -place, 1))"
    weighted = (
        f"IF(place % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}], {digit})"
    )
    checksum = f"aggregate(sequence(1, length({digits})), 0, (total, place) -> total + {weighted})"
    return f"IF(length({digits}) >= 12 AND length({digits}) <= 19, {checksum} % 10 = 0, false)"
