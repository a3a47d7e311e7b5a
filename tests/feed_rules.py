"""A plain-Python statement of the delivery rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

LAYOUTS = {
    "orders.csv": [
        ("id", "int", True), ("external_id", "text", True), ("date", "ts", True), ("channel", "text", True),
        ("seller_id", "int", False), ("status", "text", True), ("updated_at", "ts", True),
        ("delivered_at", "ts", False),
    ],
    "order_items.csv": [
        ("order_id", "int", True), ("sku", "text", True), ("qty", "int", True), ("revenue", "money", True),
        ("cost", "money", True),
    ],
}


def split_line(text: str):
    """Fields of one CSV line, or None when it is not well-formed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def convert(value: str, kind: str):
    if value == "":
        return None
    if kind == "text":
        return value
    if kind == "int":
        if re.fullmatch(r"-?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
            return int(value)
        return None
    if kind == "money":
        if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value) and len(value.lstrip("-").split(".")[0]) <= 16:
            return Decimal(value).quantize(Decimal("0.01"))
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", value):
        try:
            return dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    return None


def judge(rows):
    """rows: (batch_id, file_name, line_no, line). Returns (violations Counter, parsed, verdicts)."""
    files = defaultdict(list)
    batches = set()
    for b, f, n, line in rows:
        batches.add(b)
        if f in LAYOUTS:
            files[(b, f)].append((n, line))
    viol = Counter()
    parsed = {}
    counts = Counter()
    for (b, f), lines in files.items():
        layout = LAYOUTS[f]
        clean = {}
        for n, line in lines:
            t = line[:-1] if line.endswith("\r") else line
            if n == 1 and t.startswith("\ufeff"):
                t = t[1:]
            if t != "":
                clean[n] = t
        counts[(b, f)] = sum(1 for n in clean if n > 1)
        header = split_line(clean.get(1, "")) or []
        if 1 not in clean or sorted(header) != sorted(c for c, _, _ in layout):
            viol[(b, f, "bad_header")] += 1
            continue
        ids = Counter()
        for n, t in sorted(clean.items()):
            if n == 1:
                continue
            fields = split_line(t)
            row = {c: None for c, _, _ in layout}
            if fields is None or len(fields) != len(header):
                viol[(b, f, "ragged_row")] += 1
                parsed[(b, f, n)] = (row, False)
                continue
            raw = dict(zip(header, fields))
            blank = any(raw[c] == "" for c, _, req in layout if req)
            bad = any(raw[c] != "" and convert(raw[c], k) is None for c, k, _ in layout)
            row = {c: convert(raw[c], k) for c, k, _ in layout}
            viol[(b, f, "blank_required")] += blank
            viol[(b, f, "bad_value")] += bad
            parsed[(b, f, n)] = (row, not (blank or bad))
            if f == "orders.csv" and row["id"] is not None:
                ids[row["id"]] += 1
        if f == "orders.csv":
            for (bb, ff, n), (row, _) in parsed.items():
                if bb == b and ff == f and row["id"] is not None and ids[row["id"]] > 1:
                    viol[(b, f, "duplicate_id")] += 1
    viol = Counter({k: v for k, v in viol.items() if v})
    verdicts = {}
    for b in batches:
        total = sum(v for (bb, _, _), v in viol.items() if bb == b)
        verdicts[b] = (total == 0, counts[(b, "orders.csv")], counts[(b, "order_items.csv")], total)
    return viol, parsed, verdicts
