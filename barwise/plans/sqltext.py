"""Small builders for the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL over the input
tables (registered as views under their names), so tests can compare the
Spark job with an independent engine.
"""

from __future__ import annotations

from barwise.functions import parsing as P


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, {lit(P.OUTER_SPACE)}, '', 'g')"


def header_name(expr: str) -> str:
    flat = f"CASE WHEN regexp_full_match({expr}, {lit(P.TWO_LEVEL_HEADER)}) THEN regexp_extract({expr}, {lit(P.TWO_LEVEL_HEADER)}, 1) ELSE {expr} END"
    return f"replace(lower({strip(flat)}), ' ', '_')"


def number(expr: str) -> str:
    t = strip(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, {lit(P.DECIMAL_LITERAL)}) THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), {lit(P.POS_INFINITY)}) THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), {lit(P.NEG_INFINITY)}) THEN '-inf'::DOUBLE END"
    )


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {lit(P.DATE_TEXT)}) THEN try_strptime(substr({expr}, 1, 10), '%Y-%m-%d')::DATE END"


def round4(expr: str, precision: int = 38) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,10)) AS DECIMAL({precision},4))"


def with_ctes(ctes: dict[str, str], body: str) -> str:
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
