"""DuckDB reference queries for validating the Spark jobs on data that fits on one machine.

Each package stores them in its sql folder, one file per result. They are written for clarity, not speed, and
share no logic with the jobs. A query may reference any other by name, and may call the SQL macros
below as {macro argument}. The raw tables must be registered as views under their own names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from forecourt.vocabulary import MISSING_TOKENS

_SQL_MACROS = {
    "present": "CASE WHEN $ IN ("
    + ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    + ") THEN NULL ELSE $ END",
    "trim": r"regexp_replace($, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')",
    "fold": (
        "{trim upper(replace(replace(replace(replace(translate(lower(strip_accents($)), "
        "'ºª–‘’“”' || chr(160), 'oa-''''\"\" '), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), '—', '--'))}"
    ),
    "digits": "regexp_replace($, '[^0-9]', '', 'g')",
    "cnpj": (
        "CASE WHEN length({digits $}) BETWEEN 1 AND 14 "
        "AND len(list_distinct(string_split(lpad({digits $}, 14, '0'), ''))) > 1 THEN lpad({digits $}, 14, '0') END"
    ),
    "padded": "repeat('0', greatest(8 - length($), 0)) || $",
    "cep": "{padded nullif({digits $}, '')}",
    "uf": "upper({trim $})",
    "bad_uf": "($ IS NOT NULL AND {uf $} NOT IN (SELECT uf FROM state_list))",
    "day": r"CASE WHEN regexp_full_match($, '\d\d?/\d\d?/\d\d\d\d') AND $ NOT LIKE '%0000' "
    "THEN try_strptime($, '%d/%m/%Y')::DATE END",
    "iso": r"CASE WHEN regexp_full_match($, '\d\d\d\d-\d\d-\d\d') AND $ NOT LIKE '0000%' THEN try_cast($ AS DATE) END",
    "number": r"CASE WHEN regexp_full_match({trim $}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    "AND isfinite(try_cast({trim $} AS DOUBLE)) THEN try_cast({trim $} AS DOUBLE) + 0.0 END",
    "coordinate": "{number replace($, ',', '.')}",
    "exact": "try_cast(($)::VARCHAR AS DECIMAL(38, 12))",
    "km": (
        "2 * 6371 * asin(least(1, sqrt(pow(sin(radians(($.lat - here.lat)::DOUBLE) / 2), 2) "
        "+ cos(radians(here.lat)) * cos(radians($.lat)) * pow(sin(radians(($.lon - here.lon)::DOUBLE) / 2), 2))))"
    ),
}
_MACRO_CALL_PATTERN = re.compile(r"\{(\w+) ([^{}]+)\}")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def stated_results() -> dict[str, Path]:
    """Map the name of each result that has a reference query to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


@cache
def _expand_macros(name: str) -> str:
    sql = stated_results()[name].read_text(encoding="utf-8")
    num_replacements = 1
    while num_replacements:
        sql, num_replacements = _MACRO_CALL_PATTERN.subn(
            lambda match: _SQL_MACROS[match[1]].replace("$", match[2]), sql
        )
    return sql


def build_query(name: str) -> str:
    """Build a single SELECT for the named result, with its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        query_name = pending.pop()
        dependencies[query_name] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(_expand_macros(query_name)))
            & set(stated_results())
        )
        pending += [
            dependency
            for dependency in dependencies[query_name]
            if dependency not in dependencies
        ]
    ctes = (
        f"{query_name} AS MATERIALIZED (\n{_expand_macros(query_name)})"
        for query_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
