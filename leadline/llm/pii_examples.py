"""Synthetic labelled sentences for training a baseline PII model when no labelled data is available.

Each sentence contains one generated value. Some formats are PII unless the preceding context indicates
otherwise, some are PII only if the context indicates it, and some never are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import literal

# Format templates by PII kind. Placeholders: '#' is a digit, '?' a letter and '*' a hexadecimal digit.
_LIKELY_PII_FORMATS = {
    "email": [
        "?????.????@?????.com",
        "????##@????.??.org",
        "????? [at] ???? [dot] com",
        "???.???(at)?????.de",
    ],
    "ip": [
        "1##.##.1##.#",
        "##.1##.#.##",
        "2001:db8:****:****:****:****:****:****",
        "fe80::****:****",
        "2a0*:***::*",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "NL## ABCD #### #### ##",
    ],
}
_CONTEXT_DEPENDENT_PII_FORMATS = {
    "card": ["###############"],
    "phone": ["### ### ####", "####/###-###"],
    "ssn": ["### ## ####"],
}
_NON_PII_FORMATS = [
    "20##-0#-1#",
    "1#-0#-19##",
    "20##-0#-2# 1#:3#:0#",
    "1#:4#:2#",
    "19##-20##",
    "# ### ###",
    "## ### ###",
    "### ### ###",
    "#######",
    "##########",
    "#############",
    "######################",
    "978-#-####-####-#",
    "## ## ## ## ## ## ##",
    "#.#.9###.###",
    "1#.0.19###.#",
    "#####.####",
    "+#.####",
    "+## - ###",
    "**:**:**:**:**:**",
    "AB##########",
]
_PERSONAL_PREFIXES = [
    "Call me on ",
    "Tel: ",
    "You can reach her at ",
    "Paid by card ",
    "SSN ",
    "Login from ",
    "Konto ",
]
_TECHNICAL_PREFIXES = [
    "Order no. ",
    "Tracking number: ",
    "See invoice ",
    "Serial ",
    "Version ",
    "Part ",
    "Pedido ",
]
_NEUTRAL_PREFIXES = [
    "",
    "It was ",
    "and then, ",
    "The list ends.\n",
    "wie immer ",
    "voici ",
    "see also: ",
]
_SUFFIXES = ["", ".", " and so on.", ", she said.", "\nNext line"]


def generate_synthetic_examples(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate a deterministic set of sentences (``text``) labelled with their PII spans (``personal``)."""
    cases_sql = ", ".join(
        f"struct({literal(template)}, {context}, {literal(kind)})"
        for template, context, kind in _build_example_cases()
    )
    prefixes_sql = ", ".join(
        map(
            _choose_by_hash_sql,
            (_PERSONAL_PREFIXES, _NEUTRAL_PREFIXES, _TECHNICAL_PREFIXES),
        )
    )
    value_chars_sql = """transform(split(format, ''), (sign, n) -> CASE sign
        WHEN '#' THEN string(pmod(xxhash64(id, n), 10))
        WHEN '?' THEN char(97 + pmod(xxhash64(id, n), 26))
        WHEN '*' THEN lower(hex(pmod(xxhash64(id, n), 16)))
        ELSE sign END)"""
    return (
        spark.range(n_rows)
        .selectExpr(
            "id",
            f"inline(array(array({cases_sql})[int(id % {len(_build_example_cases())})])) AS (format, mood, kind)",
        )
        .selectExpr(
            "kind",
            f"array({prefixes_sql})[mood] AS opening",
            f"array_join({value_chars_sql}, '') AS value",
            f"{_choose_by_hash_sql(_SUFFIXES)} AS closing",
        )
        .selectExpr(
            "concat(opening, value, closing) AS text",
            """IF(kind = '', array(),
                  array(struct(kind, length(opening) AS start, length(opening || value) AS end))) AS personal""",
        )
    )


def _build_example_cases() -> list[tuple[str, int, str]]:
    """Return ``(template, context, kind)`` for each template in a personal (0), neutral (1) and technical (2) context.

    ``kind`` is empty if the value is not PII in that context.
    """
    template_groups = [
        (2, _LIKELY_PII_FORMATS),
        (1, _CONTEXT_DEPENDENT_PII_FORMATS),
        (0, {"": _NON_PII_FORMATS}),
    ]
    return [
        (template, context, kind if context < n_pii_contexts or kind == "email" else "")
        for n_pii_contexts, templates_by_kind in template_groups
        for kind, templates in templates_by_kind.items()
        for template in templates
        for context in range(3)
    ]


def _choose_by_hash_sql(texts: list[str]) -> str:
    return f"array({', '.join(map(literal, texts))})[int(pmod(xxhash64(id, -{len(texts)}), {len(texts)}))]"
