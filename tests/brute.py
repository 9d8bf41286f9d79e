"""Plain-Python versions of the job definitions, used as test oracles."""

from __future__ import annotations

import csv
import datetime
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

AIRPORT = re.compile(r"[A-Z0-9]{3}")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_code(text) -> bool:
    return text is not None and AIRPORT.fullmatch(text) is not None


def to_date(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def to_number(text):
    if text is None or text == "":
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return None if math.isnan(value) else value


def parse_csv(line: str):
    if line == "":
        return [""]
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    return rows[0] if len(rows) == 1 else None


def classify(line: str):
    """(reason, flight) for one raw line; reason None when kept."""
    f = parse_csv(line)
    if f is None or len(f) < 37:
        return "malformed", None
    if f[0] == "Year":
        return "header", None
    if not (is_code(f[11]) and is_code(f[17])):
        return "bad_airport", None
    date = to_date(f[5])
    if date is None:
        return "bad_date", None

    def text(i):
        return f[i] if f[i] != "" else None

    return None, (text(11), text(17), date, text(8), text(10), text(23), text(24),
                  to_number(f[25]), to_number(f[36]))


def flights(lines):
    return [fl for reason, fl in map(classify, lines) if reason is None]


def rejects(lines):
    return Counter(reason for reason, _ in map(classify, lines) if reason is not None)


def rounded_mean(values):
    """Exact mean rounded to two decimals, halves away from zero."""
    total = sum(Fraction(round(v * 100)) for v in values)
    n = len(values)
    q = math.floor(abs(total) / n + Fraction(1, 2))
    return (q if total >= 0 else -q) / 100.0


def means(rows, key, metric_index, rounded=True):
    groups = defaultdict(list)
    for r in rows:
        if r[metric_index] is not None:
            groups[key(r)].append(r[metric_index])
    if rounded:
        return {k: rounded_mean(v) for k, v in groups.items()}
    return {k: sum(v) / len(v) for k, v in groups.items()}


def best_flights(rows, year=None):
    best = {}
    for o, d, date, carrier, num, sched, _, _, arr in rows:
        if arr is None or sched is None or not re.fullmatch(r"[0-9]{4}", sched):
            continue
        if year is not None and date.year != year:
            continue
        slot = "AM" if int(sched[:2]) < 12 else "PM"
        key = (o, d, date, slot)
        cand = (arr, carrier is None, carrier or "", num is None, num or "",
                sched[:2] + ":" + sched[2:])
        if key not in best or cand < best[key]:
            best[key] = cand
    return {k: (v[2] if not v[1] else None, v[4] if not v[3] else None, v[5], v[0])
            for k, v in best.items()}


def two_leg_trips(best, gap=2):
    out = set()
    am = [(k, v) for k, v in best.items() if k[3] == "AM"]
    pm = defaultdict(list)
    for k, v in best.items():
        if k[3] == "PM":
            pm[(k[0], k[2])].append((k, v))
    for (o, via, d, _), a in am:
        for (_, dest, d2, _), b in pm.get((via, d + datetime.timedelta(days=gap)), []):
            out.add((o, via, dest, d, *a, d2, *b, a[3] + b[3]))
    return out
