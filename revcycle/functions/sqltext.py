"""DuckDB spellings of the shared expressions, used to state operators' results as plain SQL for testing."""

from __future__ import annotations

from revcycle import rules

CURRENT_CLAIMS = (
    "(SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY CreatedAt DESC) = 1)"
)


def once(table: str, key: str) -> str:
    """A fact table once per key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"


def u(salt: str, key: str) -> str:
    """u(salt, key): the first 13 hex digits of md5('42|salt|key') as an integer over 2^52."""
    return (f"(('0x' || substr(md5('{rules.SEED}|{salt}|' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")


def r2(expr: str) -> str:
    """Cents with ties to even, in doubles."""
    return f"(round_even(({expr})::DOUBLE * 100, 0) / 100)"


def keydate(key: str) -> str:
    """A yyyyMMdd integer key as a date."""
    return f"strptime(CAST({key} AS VARCHAR), '%Y%m%d')::DATE"


def datekey(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


def pick(values: list[str], salt: str, key: str) -> str:
    """One of ``values`` chosen uniformly by u(salt, key)."""
    arr = "[" + ", ".join(f"'{v}'" for v in values) + "]"
    return f"{arr}[CAST(floor({u(salt, key)} * {len(values)}) AS INTEGER) + 1]"


def weighted(uexpr: str, labels: list, weights: list[int]) -> str:
    """The label whose interval of consecutive normalized weights holds the uniform."""
    total = float(sum(weights))
    parts, running = [], 0
    for label, w in zip(labels[:-1], weights[:-1]):
        running += w
        lit = f"'{label}'" if isinstance(label, str) else str(label)
        parts.append(f"WHEN {uexpr} < {running / total!r} THEN {lit}")
    last = labels[-1]
    lit = f"'{last}'" if isinstance(last, str) else str(last)
    return "CASE " + " ".join(parts) + f" ELSE {lit} END"
