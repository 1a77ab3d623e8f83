"""Helpers that spell the library's rules as plain SQL text (DuckDB dialect).

The SQL versions of the jobs are written independently of the DataFrame code
and serve as its test: the same tables registered as views under their names,
the same rules, and the results compared row by row.
"""

from __future__ import annotations

# Stand-in for a missing row number (sorts after all others), as in the jobs.
SQL_LAST_SEQ = "2147483647"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), … final``."""
    body = ",\n".join(f"{name} as (\n{sql.strip()}\n)" for name, sql in ctes)
    return f"with {body}\n{final.strip()}"


def sql_trim(expr: str) -> str:
    """Remove U+0020 at both ends only."""
    return f"trim({expr}, ' ')"


def sql_shipment_list(expr: str) -> str:
    return f"replace(replace(trim({expr}, ' '), ' ', ','), '，', ',')"


def sql_plain_decimal(expr: str) -> str:
    return f"case when regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?') then try_cast({expr} as double) end"


def sql_strict_date(expr: str, seps: str) -> str:
    parts = [f"case when regexp_full_match({expr}, '[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}}') "
             f"then try_strptime({expr}, '%Y{sep}%m{sep}%d')::date end" for sep in seps]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def sql_seq(expr: str) -> str:
    return f"coalesce({expr}, {SQL_LAST_SEQ})"


def sql_first(value: str, order: str) -> str:
    """First non-null value in ``order`` (ties broken by the smaller value)."""
    return f"first({value} order by {order}, {value}) filter (where {value} is not null)"
