"""Read user-maintained JSON rules with strict key validation.

Spark's JSON reader treats a misspelled key as missing and returns null, so a rule could lose its conditions and
match every line. To prevent this, the keys of each rule and condition are validated against the expected set.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.sql import array_of, case_when, literal
from leadline.sources.files import Folder
from leadline.sources.schemas import SCHEMAS
from leadline.sources.scratch import materialize
from leadline.sources.tables import SourceError

CONDITION_KEYS = ("col", "op", "val")

_RULES_WRAPPER_PATTERN = r'(?s)\A\ufeff?\s*(?:\{\s*"rules"\s*:(.*)\}\s*\z)?'


def read_rule_file(
    spark: SparkSession, path: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per rule with ``place`` (a file-order sort key), the ``field_types`` columns and ``conditions``.

    ``path`` is a file containing a rule list, optionally wrapped as ``{"rules": [...]}``, or a folder of JSON Lines
    files. Each rule must have exactly the keys of ``field_types`` plus ``conditions``, and each condition exactly the
    ``CONDITION_KEYS``. String fields and the condition list may be null. Invalid input raises ``SourceError`` with
    the path and the first invalid rule.
    """
    source = Folder(spark, path)
    if not source.exists():
        raise SourceError(f"{path} does not exist")
    raw_df = _lines(spark, path) if source.is_folder() else _read_rule_list(spark, path)
    parsed_df = raw_df.selectExpr(
        "*", "from_json(entry, 'map<string, string>') AS fields"
    )
    parsed_df = parsed_df.selectExpr(
        "*", "from_json(fields.conditions, 'array<string>') AS tests"
    )
    non_string_keys = [
        key for key, sql_type in field_types.items() if sql_type != "string"
    ]
    rule_checks = [
        *_build_key_checks("entry", [*field_types, "conditions"]),
        (
            "fields.conditions IS NOT NULL AND tests IS NULL",
            "'has conditions that are no list'",
        ),
        *(
            (
                f"try_cast(fields.{key} AS {field_types[key]}) IS NULL",
                f"'has no readable {key}'",
            )
            for key in non_string_keys
        ),
    ]
    condition_error = case_when(
        [("test IS NULL", "NULL"), *_build_key_checks("test", CONDITION_KEYS)], "NULL"
    )
    first_condition_error = f"'has a condition that ' || get(array_compact(transform(tests, test -> {condition_error})), 0)"
    rules_df = parsed_df.selectExpr(
        "place",
        *(
            f"try_cast(fields.{key} AS {sql_type}) AS {key}"
            for key, sql_type in field_types.items()
        ),
        f"from_json(fields.conditions, '{SCHEMAS['mapping_rows']['conditions']}') AS conditions",
        f"concat(name, ' ', {case_when(rule_checks, first_condition_error)}) AS fault",
    )
    rules_df = materialize(rules_df, "rules")
    if (
        first_error := rules_df.where("fault IS NOT NULL")
        .agg(F.min_by("fault", "place"))
        .first()[0]
    ):
        raise SourceError(f"{path}: {first_error}")
    return rules_df.drop("fault")


def _read_rule_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON rule list. A trailing sentinel verifies that the parser did not stop before an appended rule."""
    content_expr = f"regexp_replace(value, {literal(_RULES_WRAPPER_PATTERN)}, '$1')"
    parsed_df = spark.read.text(path, wholetext=True).selectExpr(
        f"""from_json(concat('[', {content_expr}, ', ["end"]]'), 'array<array<string>>') AS lists"""
    )
    valid_df = parsed_df.where(
        "size(lists) = 2 AND get(lists, 0) IS NOT NULL AND get(lists, 1) = array('end')"
    )
    if valid_df.isEmpty():
        raise SourceError(f"{path} is not a list of rules in JSON")
    return valid_df.selectExpr("posexplode(lists[0]) AS (number, entry)").selectExpr(
        "struct('' AS file, 0L AS split, bigint(number) AS number) AS place",
        "'rule ' || (number + 1) AS name",
        "entry",
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    position_fields = "_metadata.file_path AS file, _metadata.file_block_start AS split, monotonically_increasing_id() AS number"
    lines = spark.read.text(folder).selectExpr(
        f"struct({position_fields}) AS place",
        "left(value, 200) AS name",
        "value AS entry",
    )
    return lines.where("trim(entry) <> ''")


def _build_key_checks(json_expr: str, keys: Iterable[str]) -> list[tuple[str, str]]:
    actual = f"json_object_keys({json_expr})"
    expected = array_of(map(literal, keys))
    unknown = f"array_except({actual}, {expected})"
    missing = f"array_except({expected}, {actual})"
    return [
        (f"{actual} IS NULL", "'is no JSON object'"),
        (
            f"size({unknown}) > 0",
            f"'has the unknown key ' || array_join({unknown}, ', ')",
        ),
        (f"size({missing}) > 0", f"'lacks the key ' || array_join({missing}, ', ')"),
        (f"size({actual}) > size({expected})", "'has a key twice'"),
    ]
