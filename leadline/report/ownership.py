"""Select the blocker that explains each line's status and assign an owner to resolve it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import literal, select_by_index
from leadline.operators.lookups import Lookup, join_lookups
from leadline.operators.luggage import packed, unpacked
from leadline.report.attributes import VENDOR_MANAGERS
from leadline.report.sub_status import SUB_STATUS
from leadline.report.topics import ReportInputs, ColumnGroup, enrich_lines
from leadline.trackers.mappings import get_first_per_key

NO_BLOCKER = "No L2 Status"

# Default owners, used when the mapping sheets do not specify one.
UNMAPPED_BLOCKER_OWNER = "Unassigned"
INVENTORY_CONTACT = "IM Desk"
FALLBACK_TEAM = "Central Team"
# Owner names up to this length, such as SM or FFW, are roles and are also used as the team name.
MAX_ROLE_LENGTH = 3
# Input columns required by ``with_owners``.
_OWNERSHIP_INPUT_COLUMNS = (
    *LINE_KEY,
    "status_code",
    "sub_code",
    "blocker",
    "batch_submission",
    "cm",
    "sm",
)


class BlockerRule(NamedTuple):
    """A rule that selects a note column for lines matching a listed status or sub-status code and an optional condition."""

    codes: str
    note: str
    condition: str | None = None


# In priority order; the first matching rule is used.
BLOCKER_RULES = (
    BlockerRule("D", "md_blocker"),
    BlockerRule("B 11a", "l2_compliance"),
    BlockerRule("03 04", "l2_pi"),
    BlockerRule("08", "l2_prd"),
    BlockerRule("10a", "l2_cprd"),
    BlockerRule("12", "l2_g2"),
    BlockerRule("14a 14b", "l2_g4"),
    BlockerRule("17 20a", "l2_qc"),
    BlockerRule("19b 19d", "l2_spd"),
    BlockerRule(
        "20 21 22", "production_status", "production_status = 'Cargo Picked(SM)'"
    ),
    BlockerRule("14c 18 20b 22 23 24", "l2_pickup"),
    BlockerRule("28a 28b 28d 28e", "l2_telex_supplier"),
    BlockerRule("28c 28f", "l2_telex_ffw"),
)


def _build_blocker_expr() -> str:
    """Build the blocker SQL, looking up status and sub-status codes in a constant map to find the first matching rule."""
    index_by_code, candidate_exprs = {}, [str(len(BLOCKER_RULES))]
    for index, (codes, _, condition) in enumerate(BLOCKER_RULES):
        code_literals = list(map(literal, codes.split()))
        if condition:
            matches_code = f"status_code IN ({', '.join(code_literals)}) OR sub_code IN ({', '.join(code_literals)})"
            candidate_exprs.append(
                f"IF(({matches_code}) AND {condition}, {index}, NULL)"
            )
        else:
            index_by_code = dict.fromkeys(code_literals, index) | index_by_code
    map_expr = (
        f"map({', '.join(f'{code}, {index}' for code, index in index_by_code.items())})"
    )
    first_match_expr = f"least({map_expr}[status_code], {map_expr}[sub_code], {', '.join(candidate_exprs)})"
    return select_by_index(
        first_match_expr, [*(rule.note for rule in BLOCKER_RULES), literal(NO_BLOCKER)]
    )


FINAL_BLOCKER = ColumnGroup(
    needs=[SUB_STATUS], rules={"blocker": _build_blocker_expr()}
)


def build_lines_with_owners(
    inputs: ReportInputs, *extra_groups: ColumnGroup, read_whole: bool = False
) -> DataFrame:
    """Return open lines with status, blocker, labels and owners, plus the columns of any ``extra_groups``.

    Set ``read_whole`` when every column will be read. Column pruning cannot narrow the rows in that case,
    so pass-through columns are ``packed`` for the final joins.
    """
    lines = enrich_lines(inputs, FINAL_BLOCKER, VENDOR_MANAGERS, *extra_groups)
    if not read_whole:
        return with_owners(lines, inputs.mappings)
    lines_with_owners = unpacked(
        with_owners(packed(lines, but=_OWNERSHIP_INPUT_COLUMNS), inputs.mappings)
    )
    return lines_with_owners.selectExpr(
        *dict.fromkeys([*lines.columns, *lines_with_owners.columns])
    )


def with_owners(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add status labels and the responsible role, contact and team. The blocker's owner takes precedence."""
    statuses = get_first_per_key(
        mappings,
        "status",
        sub_status="main_cell",
        accountable="accountable",
        responsible="responsible",
    )
    mappings_by_code = mappings.withColumn(
        "code", F.expr("explode(array(left(key_cell, 1), left(key_cell, 2)))")
    )
    reporting_statuses = get_first_per_key(
        mappings_by_code, "status", "code", reporting_status="reporting_status"
    )
    owners = get_first_per_key(
        mappings,
        "blockers",
        F.trim("key_cell"),
        blocker_owner="coalesce(trim(main_cell), 'NA')",
    )
    teams = get_first_per_key(mappings, "teams", owner_team="main_cell")

    labelled_lines = join_lookups(
        lines,
        Lookup(["sub_code"], statuses, {"accountable": "NA", "responsible": "NA"}),
        Lookup(["status_code"], reporting_statuses, {"reporting_status": ""}),
        Lookup(["trim(blocker)"], owners, {"blocker_owner": UNMAPPED_BLOCKER_OWNER}),
        spread_by=LINE_KEY,
    ).selectExpr(
        "*",
        f"""CASE WHEN blocker <> '{NO_BLOCKER}' THEN blocker_owner
                 WHEN status_code = '25' AND batch_submission = 'Submitted' THEN 'NA'
                 ELSE responsible END AS responsibility""",
    )
    lines_with_teams = join_lookups(
        labelled_lines,
        Lookup(["responsibility"], teams, {"owner_team": FALLBACK_TEAM}),
        spread_by=LINE_KEY,
    )
    return lines_with_teams.selectExpr(
        "*",
        f"""CASE responsibility WHEN 'CM' THEN cm WHEN 'SM' THEN sm WHEN 'IM' THEN '{INVENTORY_CONTACT}'
                 ELSE responsibility END AS contact""",
        f"IF(length(trim(responsibility)) <= {MAX_ROLE_LENGTH}, responsibility, owner_team) AS final_team",
    )
