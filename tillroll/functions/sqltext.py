"""SQL text shared by the reference SQL of the jobs (DuckDB dialect).

The jobs carry reference SQL that states their results over the raw tables;
tests run it in DuckDB and compare.  These helpers spell out, in SQL, the
same rules the Spark expressions implement.
"""

from __future__ import annotations

from tillroll.functions.parsing import DATE_SHAPES, EDGE_WHITE_SPACE


def normalized_code(c: str) -> str:
    return f"upper(regexp_replace({c}, '{EDGE_WHITE_SPACE}', '', 'g'))"


def parsed_int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def parsed_price(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]{{0,4}})?|\\.[0-9]{{1,4}})\\s*') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,4)) END")


def parsed_timestamp(c: str) -> str:
    iso, us = (s.strip("^$") for s in DATE_SHAPES)
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '{iso}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({c}, '{us}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END)")


def ratio(num: str, den: str, places: int = 2, factor: int = 100, out: str = "DECIMAL(20,2)") -> str:
    """num / den x factor rounded half away from zero, exactly, in integers."""
    n = f"(CAST(({num}) * 10000 AS HUGEINT) * {factor * 10 ** places})"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    q = f"({sign} * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** places} AS {out}) END)"
