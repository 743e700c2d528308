"""Plain-Python versions of the decoding and model rules, used as test oracles.

They run row by row on small tables, independently of Spark.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from decimal import Decimal
from datetime import datetime

INT_MIN, INT_MAX = -2**31, 2**31 - 1
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$", re.ASCII)


def _whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v.strip())
        except ValueError:
            return None
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f) or math.isinf(f) or f != math.floor(f) or not (INT_MIN <= f <= INT_MAX):
            return None
        return int(f)
    return None


def _text(v):
    return v if isinstance(v, str) else None


def _time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return datetime.fromisoformat(v)
    except ValueError:
        return None


def decode(value: bytes | None) -> dict:
    """Decode one message value into fields and a reason."""
    out = {"entity": None, "code": None, "year": None, "reported_deaths": None, "sent_at": None}
    if value is None:
        return {**out, "reason": "malformed"}
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return {**out, "reason": "malformed"}
    if not isinstance(obj, dict):
        return {**out, "reason": "malformed"}
    out["entity"] = _text(obj.get("Entity"))
    out["code"] = _text(obj.get("Code"))
    out["year"] = _whole(obj.get("Year"))
    out["reported_deaths"] = _whole(obj.get("Reported cholera deaths"))
    out["sent_at"] = _time(obj.get("timestamp"))
    reason = None
    if out["entity"] is None or len(out["entity"]) > 100:
        reason = "entity"
    elif out["code"] is None or len(out["code"]) > 10:
        reason = "code"
    elif out["year"] is None:
        reason = "year"
    elif out["reported_deaths"] is None:
        reason = "count"
    return {**out, "reason": reason}


def is_train(entity: str, year: int, seed: int = 42, share: int = 80) -> bool:
    digest = hashlib.md5(f"{seed}|{entity}|{year}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16) % 100 < share


def fit(xs: list[float], ys: list[float], reg: float = 0.1, l1: float = 0.8):
    """(slope, intercept) of the closed-form elastic-net trend, or None."""
    n = len(xs)
    if n == 0:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
    if sx == 0 or sy == 0:
        return 0.0, my
    cxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / n
    z = cxy / sx
    slope = math.copysign(max(abs(z) - reg * l1, 0.0), z) / (sx * (1 + reg * (1 - l1) / sy))
    return slope, my - slope * mx


def metrics(ys: list[float], ps: list[float]):
    """(rmse, r2) under the hold-out rules."""
    n = len(ys)
    if n == 0:
        return None, None
    sse = sum((y - p) ** 2 for y, p in zip(ys, ps))
    my = sum(ys) / n
    sst = sum((y - my) ** 2 for y in ys)
    r2 = 1 - sse / sst if n >= 2 and sst > 0 else None
    return math.sqrt(sse / n), r2


def score(rows: list[dict]) -> dict:
    """msg_id -> (predicted, rmse, r2, method) for one batch."""
    train = [r for r in rows if r["is_train"]]
    test = [r for r in rows if not r["is_train"]]
    if not train or not test:
        return {r["msg_id"]: (1.05 * r["reported_deaths"], None, None, "fallback") for r in rows}
    slope, intercept = fit([r["year"] for r in train], [r["reported_deaths"] for r in train])

    def pred(r):
        p = intercept + slope * r["year"]
        return 0.0 if p < 0 else p

    rmse, r2 = metrics([r["reported_deaths"] for r in test], [pred(r) for r in test])
    return {r["msg_id"]: (pred(r), rmse, r2, "model") for r in rows}


CELL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def cell_int(text):
    """A landed CSV cell as an int under the snapshot rules, else None."""
    if text is None:
        return None
    t = text.strip()
    if not CELL.match(t):
        return None
    v = Decimal(t)
    return int(v) if v == int(v) and INT_MIN <= v <= INT_MAX else None


def landed_valid(row) -> bool:
    e, c = row["entity"], row["code"]
    return (e is not None and len(e) <= 100 and c is not None and len(c) <= 10
            and cell_int(row["year"]) is not None and cell_int(row["reported_deaths"]) is not None)
