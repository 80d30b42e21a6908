"""Plain-Python statements of sequential jobs, run row by row on small tables.

They follow the job descriptions literally (one date or one day after
another) and serve as independent checks of the set-based Spark versions.
"""

from __future__ import annotations

import pandas as pd


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and pd.isna(a)):
        return b is None or (isinstance(b, float) and pd.isna(b))
    return a == b


def merge_snapshots_stepwise(versions: pd.DataFrame, snaps: pd.DataFrame) -> list[tuple]:
    """Apply each snapshot date in order to the versioned table, one merge at a time."""
    rows = [dict(r) for r in versions.to_dict("records")]
    for r in rows:
        for c in ("expiry_date", "is_current", "city", "segment"):
            if pd.isna(r[c]) if not isinstance(r[c], str) else False:
                r[c] = None
    by_cust: dict[str, list[dict]] = {}
    for r in rows:
        by_cust.setdefault(r["customer_id"], []).append(r)
    corrupt = {c for c, rs in by_cust.items()
               if any(r["is_current"] is None for r in rs) or sum(1 for r in rs if r["is_current"] is True) >= 2}
    next_key = max(r["customer_key"] for r in rows)
    for day in sorted(snaps["snapshot_date"].unique()):
        today = snaps[snaps["snapshot_date"] == day].sort_values("customer_id")
        for rec in today.to_dict("records"):
            cust = rec["customer_id"]
            if cust in corrupt:
                continue
            city = None if not isinstance(rec["city"], str) else rec["city"]
            current = [r for r in by_cust.get(cust, []) if r["is_current"] is True]
            if current and _same(current[0]["city"], city):
                continue
            if current:
                current[0]["expiry_date"] = day
                current[0]["is_current"] = False
            next_key += 1
            new = {"customer_key": next_key, "customer_id": cust, "city": city,
                   "segment": rec["segment"], "effective_date": day, "expiry_date": None, "is_current": True}
            rows.append(new)
            by_cust.setdefault(cust, []).append(new)
    cols = ["customer_key", "customer_id", "city", "segment", "effective_date", "expiry_date", "is_current"]
    return [tuple(r[c] for c in cols) for r in rows]


def split_csv(text: str) -> list[str]:
    """Split at commas outside double quotes; quote state toggles at every quote."""
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _field(raw: str) -> tuple[bool, str | None]:
    import re

    if raw.startswith('"'):
        if not re.fullmatch(r'"(?:[^"]|"")*"', raw, flags=re.S):
            return False, None
        value = raw[1:-1].replace('""', '"')
    else:
        if '"' in raw:
            return False, None
        value = raw
    return True, (value if value != "" else None)


def _int(v: str, bits: int):
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _date(v: str):
    import datetime as dt
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def _money(v: str):
    import decimal
    import re

    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v):
        return None
    d = decimal.Decimal(v)
    return d if abs(d) < decimal.Decimal(10) ** 10 else None


def parse_csv_line(line: str, header: str, kinds: list[str]):
    """None for skipped lines, else (values or None, malformed)."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or (text[1:] if text.startswith("﻿") else text) == header:
        return None
    raw = split_csv(text)
    ok = len(raw) == len(kinds)
    values = []
    for r, kind in zip(raw, kinds):
        well, v = _field(r)
        ok = ok and well
        if v is not None and kind != "text":
            parsed = {"bigint": lambda x: _int(x, 64), "int": lambda x: _int(x, 32), "date": _date,
                      "money": _money}[kind](v)
            ok = ok and parsed is not None
            v = parsed
        values.append(v)
    return (values if ok else [None] * len(kinds)), not ok
