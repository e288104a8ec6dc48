"""A slow, row-by-row restatement of the feed rules in plain Python.

The tests run it over whole landed-response tables and compare its output
with the Spark jobs as bags.  It reads the tables with DuckDB and never uses
Spark, so the two share no code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

STOOQ_TOKENS = {"", "N/A", "NA", "null", "NULL", "NaN", "nan", "None"}
FRAME_TOKENS = {"", "nan", "NaN"}
ALIASES = {"Open": "open", "open": "open", "High": "high", "high": "high", "Low": "low", "low": "low",
           "Close": "close", "close": "close", "Adj Close": "adj_close", "AdjClose": "adj_close",
           "adj close": "adj_close", "adj_close": "adj_close", "Volume": "volume", "volume": "volume"}
TARGETS = ("open", "high", "low", "close", "adj_close", "volume")
AV_FIELDS = (("open", "1. open", None), ("high", "2. high", None), ("low", "3. low", None),
             ("close", "4. close", None), ("adj_close", "5. adjusted close", None),
             ("volume", "6. volume", 0.0), ("dividend", "7. dividend amount", 0.0),
             ("split_coeff", "8. split coefficient", 1.0))


def load(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = "response_id, load_id, source, feed, vendor_symbol, attempt, status_code, received_at, body"
    landed = [dict(zip(cols.split(", "), r)) for r in
              con.execute(f"SELECT {cols} FROM read_parquet('{root}/landed_responses.parquet')").fetchall()]
    master = con.execute(f"SELECT * FROM read_parquet('{root}/instrument_master.parquet')").fetchall()
    return landed, master


def symbol_map(master):
    out = set()
    for iid, yahoo, stooq, av in master:
        for src, sym in (("yahoo", yahoo), ("stooq", stooq), ("alphavantage", av)):
            if sym is not None and sym != "":
                out.add((iid, src, sym))
    return out


def ids_for(smap, source, symbol):
    return sorted({i for i, s, v in smap if s == source and v == symbol}, key=lambda x: (x is None, x))


def fetch_key(r):
    return (r["load_id"], r["source"], r["feed"], r["vendor_symbol"], r["attempt"])


def representatives(rows):
    best = {}
    for r in rows:
        k = fetch_key(r)
        rank = (r["received_at"] is not None, r["received_at"] or dt.datetime.min.replace(tzinfo=dt.timezone.utc),
                r["response_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def lines_of(body):
    lines = re.split(r"\r?\n", body or "")
    return lines[0].split(","), [ln for ln in lines[1:] if ln != ""]


def position(header, name):
    return header.index(name) + 1 if name in header else 0


def pick(fields, pos):
    return fields[pos - 1] if 0 < pos <= len(fields) else None


def number(text, tokens):
    """(value, bad) for a numeric text field."""
    if text is None or text.strip() in tokens:
        return None, False
    try:
        v = float(text.strip())
    except ValueError:
        return None, True
    if math.isnan(v) or math.isinf(v):
        return None, True
    return v, False


def strict_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def head_date(text):
    return strict_date(text[:10]) if text is not None else None


def round_even(v):
    return None if v is None else int(round(v))


# ------------------------------------------------------------------ stooq
def stooq_gate(r):
    _, data = lines_of(r["body"])
    if r["status_code"] != 200:
        return "skip", "status"
    if "Date,Open,High,Low,Close,Volume" not in (r["body"] or ""):
        return "skip", "header"
    if not data:
        return "skip", "no_rows"
    return "pass", None


def stooq_parse(body):
    header, data = lines_of(body)
    pos = {c: position(header, n) for c, n in (("trade_date", "Date"), ("open", "Open"), ("high", "High"),
                                                ("low", "Low"), ("close", "Close"), ("volume", "Volume"))}
    rows, bad = [], False
    for line in data:
        f = line.split(",")
        d = pick(f, pos["trade_date"])
        d = strict_date(d.strip()) if d is not None else None
        vals = {}
        for c in ("open", "high", "low", "close", "volume"):
            v, b = number(pick(f, pos[c]), STOOQ_TOKENS)
            vals[c], bad = v, bad or b
        if d is None:
            bad = True
        rows.append((d, vals["open"], vals["high"], vals["low"], vals["close"], round_even(vals["volume"])))
    return (None if bad else rows), bad


# ------------------------------------------------------------------ yahoo
def conform(body):
    header, data = lines_of(body)
    date_pos = next((position(header, n) for n in ("trade_date", "Date", "date", "index") if n in header), 1)
    targets = []
    for i, name in enumerate(header, start=1):
        t = None if i == date_pos else ALIASES.get(name, ALIASES.get(name.lower()))
        targets.append(t)
    if any(targets.count(t) > 1 for t in TARGETS):
        return None, True
    pos = {t: (targets.index(t) + 1 if t in targets else 0) for t in TARGETS}
    rows, bad = [], False
    for n, line in enumerate(data, start=1):
        f = line.split(",")
        d = head_date(pick(f, date_pos))
        vals = {}
        for t in TARGETS:
            v, b = number(pick(f, pos[t]), FRAME_TOKENS)
            vals[t], bad = v, bad or b
        bad = bad or d is None
        rows.append((n, d, vals["open"], vals["high"], vals["low"], vals["close"], vals["adj_close"],
                     round_even(vals["volume"])))
    return (None if bad else rows), bad


def actions_parse(body):
    header, data = lines_of(body)
    dp, sp = position(header, "Dividends"), position(header, "Stock Splits")
    if not (dp and sp):
        return None, False, False
    rows, bad = [], False
    for line in data:
        f = line.split(",")
        d = head_date(f[0])
        dv, b1 = number(pick(f, dp), FRAME_TOKENS)
        sv, b2 = number(pick(f, sp), FRAME_TOKENS)
        bad = bad or b1 or b2 or d is None
        rows.append((d, dv, sv))
    return (None if bad else rows), bad, True


# ------------------------------------------------------------- alpha vantage
class Obj(list):
    """A JSON object kept as its list of (key, value) pairs, repeats included."""


def parse_json(body):
    try:
        return json.loads(body, object_pairs_hook=Obj)
    except (TypeError, ValueError):
        return None


def obj_get(o, key):
    """Last value of ``key`` in a pairs object (None if absent)."""
    found = [v for k, v in o if k == key]
    return found[-1] if found else None


def triage(body):
    j = parse_json(body)
    if not isinstance(j, Obj):
        return "not_json", False
    keys = {k for k, _ in j}
    daily, digital = obj_get(j, "Time Series (Daily)"), obj_get(j, "Time Series (Digital Currency Daily)")
    has = (isinstance(daily, Obj) and len(daily) > 0) or (isinstance(digital, Obj) and len(digital) > 0)
    if "Error Message" in keys:
        return "error", has
    if "Note" in keys or "Information" in keys:
        return "throttled", has
    return ("series" if has else "no_series"), has


def av_rows(body):
    j = parse_json(body)
    daily = obj_get(j, "Time Series (Daily)")
    series = daily if isinstance(daily, Obj) and len(daily) > 0 else obj_get(j, "Time Series (Digital Currency Daily)")
    if not isinstance(series, Obj):
        return None, True
    last = {}
    for k, v in series:
        last[k] = v
    rows, bad = [], False
    for k, day in last.items():
        d = strict_date(k)
        if d is None or not isinstance(day, Obj):
            bad = True
            continue
        present = {kk: vv for kk, vv in day}
        vals = {}
        for out, key, default in AV_FIELDS:
            if key in present:
                v = present[key]
                if v is None or isinstance(v, (Obj, list, bool)):
                    bad = True
                    vals[out] = None
                    continue
                num, b = number(str(v), set())
                bad = bad or b or num is None
                vals[out] = num
            else:
                vals[out] = default
        vol = vals["volume"]
        rows.append((d, vals["open"], vals["high"], vals["low"], vals["close"], vals["adj_close"],
                     None if vol is None else int(vol), vals["dividend"], vals["split_coeff"]))
    return (None if bad else rows), bad


def av_selection(landed):
    reps = representatives([r for r in landed if r["source"] == "alphavantage"])
    groups = {}
    for r in reps.values():
        groups.setdefault((r["load_id"], r["vendor_symbol"]), {})[r["attempt"]] = r
    out = {}
    for g, attempts in groups.items():
        a1, a2 = attempts.get(1), attempts.get(2)
        if a1 is None:
            out[g] = ("skip", None)
            continue
        t1, _ = triage(a1["body"])
        if t1 == "throttled":
            if a2 is None:
                out[g] = ("retry", None)
            else:
                t2, has2 = triage(a2["body"])
                out[g] = ("used", a2["response_id"]) if (t2 == "series" or has2) else ("skip", None)
        else:
            out[g] = ("used", a1["response_id"]) if t1 == "series" else ("skip", None)
    return out


# ------------------------------------------------------------------- feeds
def ingest(landed, master):
    """Rows per raw table from the whole landed table, as the ingest jobs define them."""
    smap = symbol_map(master)
    by_id = {r["response_id"]: r for r in landed}
    out = {"raw_yf_prices": [], "raw_stooq_prices": [], "raw_av_adjusted": [], "raw_yf_actions": []}
    for r in representatives([r for r in landed if r["source"] == "yahoo" and r["feed"] == "prices"]).values():
        if r["status_code"] != 200:
            continue
        rows, _ = conform(r["body"])
        d = dt.datetime.strptime(str(r["load_id"])[:8], "%Y%m%d").date()
        for iid in ids_for(smap, "yahoo", r["vendor_symbol"]):
            for row in rows or []:
                if row[1] is not None and d - dt.timedelta(days=740) <= row[1] < d:
                    out["raw_yf_prices"].append(("yahoo", iid, r["vendor_symbol"], *row[1:], None, r["load_id"]))
    for r in representatives([r for r in landed if r["source"] == "stooq" and r["feed"] == "daily_csv"]).values():
        if stooq_gate(r)[0] != "pass":
            continue
        rows, _ = stooq_parse(r["body"])
        for iid in ids_for(smap, "stooq", r["vendor_symbol"]):
            for row in rows or []:
                out["raw_stooq_prices"].append(("stooq", iid, r["vendor_symbol"], *row, r["load_id"]))
    for (load_id, sym), (outcome, rid) in av_selection(landed).items():
        if outcome != "used":
            continue
        rows, _ = av_rows(by_id[rid]["body"])
        for iid in ids_for(smap, "alphavantage", sym):
            for row in rows or []:
                out["raw_av_adjusted"].append(("alphavantage", iid, sym, *row, load_id))
    for r in representatives([r for r in landed if r["source"] == "yahoo" and r["feed"] == "actions"]).values():
        if r["status_code"] != 200:
            continue
        rows, _, _ = actions_parse(r["body"])
        for iid in ids_for(smap, "yahoo", r["vendor_symbol"]):
            for row in rows or []:
                out["raw_yf_actions"].append(("yahoo", iid, r["vendor_symbol"], *row, r["load_id"]))
    return out


def rejected_ids(landed):
    """response_ids of every copy of a fetch whose standing copy is rejected."""
    bad_reps = set()
    for r in representatives([r for r in landed if r["source"] == "stooq" and r["feed"] == "daily_csv"]).values():
        if stooq_gate(r)[0] == "pass" and stooq_parse(r["body"])[1]:
            bad_reps.add(r["response_id"])
    for r in representatives([r for r in landed if r["source"] == "yahoo" and r["feed"] == "prices"]).values():
        if r["status_code"] == 200 and conform(r["body"])[1]:
            bad_reps.add(r["response_id"])
    for r in representatives([r for r in landed if r["source"] == "yahoo" and r["feed"] == "actions"]).values():
        if r["status_code"] == 200:
            _, bad, has = actions_parse(r["body"])
            if has and bad:
                bad_reps.add(r["response_id"])
    by_id = {r["response_id"]: r for r in landed}
    for outcome, rid in av_selection(landed).values():
        if outcome == "used" and av_rows(by_id[rid]["body"])[1]:
            bad_reps.add(rid)
    reps = {}
    for src_feed in {(r["source"], r["feed"]) for r in landed}:
        for k, rep in representatives([r for r in landed if (r["source"], r["feed"]) == src_feed]).items():
            reps[k] = rep["response_id"]
    return {r["response_id"] for r in landed if reps[fetch_key(r)] in bad_reps}


def local_dates_rows(landed):
    out = []
    for r in landed:
        if r["source"] == "yahoo" and r["feed"] == "actions":
            _, data = lines_of(r["body"])
            for n, line in enumerate(data, start=1):
                text = line.split(",")[0]
                out.append((r["response_id"], n, text, head_date(text)))
    return out


def payload_outcomes(landed, master):
    smap = symbol_map(master)
    reps = {}
    for src_feed in {(r["source"], r["feed"]) for r in landed}:
        reps.update(representatives([r for r in landed if (r["source"], r["feed"]) == src_feed]))
    standing = {r["response_id"] for r in reps.values()}
    groups = av_selection(landed)
    rejected = rejected_ids(landed)
    out = []
    for r in landed:
        src, rid = r["source"], r["response_id"]
        group = groups.get((r["load_id"], r["vendor_symbol"])) if src == "alphavantage" else None
        _, data = lines_of(r["body"])
        header = lines_of(r["body"])[0]
        if rid not in standing:
            o = "duplicate"
        elif not ids_for(smap, src, r["vendor_symbol"]):
            o = "unresolved"
        elif group and group[1] is not None and group[1] != rid:
            o = "superseded"
        elif group and group[0] == "retry":
            o = "retry" if r["attempt"] == 1 else "superseded"
        elif src not in ("yahoo", "stooq", "alphavantage"):
            o = "skipped"
        elif src == "stooq" and stooq_gate(r)[0] != "pass":
            o = "skipped"
        elif src == "yahoo" and (r["status_code"] != 200 or not data or (
                r["feed"] == "actions" and not ("Dividends" in header and "Stock Splits" in header))):
            o = "skipped"
        elif group and group[0] == "skip":
            o = "skipped"
        elif rid in rejected:
            o = "rejected"
        else:
            o = "accepted"
        out.append((rid, src, r["feed"], r["load_id"], o))
    return out
