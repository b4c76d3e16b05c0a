"""Landing-file parsing agrees with a line-by-line Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

WHOLE = re.compile(r"^[+-]?[0-9]+(\.0+)?$")
POINT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
POINT_OR_COMMA = re.compile(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$")


def split(line: str, delim: str) -> list[str]:
    """Field splitter written as a character loop, for comparison."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == delim):
                fields.append(line[i:j + 1])
                i = j + 1
            else:
                k = line.find(delim, i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(delim, i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def unquote(raw: str):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        raw = raw[1:-1].replace('""', '"')
    return None if raw == "" else raw


def parse_by_hand(path: str):
    rows = pq.read_table(path).to_pylist()
    lines = {(r["file_name"], r["line_no"]): r["line"]
             for r in sorted(rows, key=lambda r: r["landed_at"], reverse=True)}
    headers = {}
    for (f, no), text in lines.items():
        if no == 1:
            text = text.lstrip("﻿") if text.startswith("﻿") else text
            delim = ";" if ";" in text else ","
            headers[f] = (delim, [(unquote(h) or "").strip().lower() for h in split(text, delim)])
    loaded, quarantined = [], []
    for (f, no), text in lines.items():
        if no == 1 or f not in headers or text.strip() == "":
            continue
        delim, names = headers[f]
        fields = split(text, delim)
        if len(fields) != len(names):
            quarantined.append((f, no, text, "field_count"))
            continue
        vals = {n: unquote(v) for n, v in zip(names, fields)}
        out, bad = {}, False
        for key in ("id", "order_id", "quantity"):
            t = vals.get(key)
            out[key] = None
            if t is not None:
                if WHOLE.match(t) and -2**63 <= int(t.split(".")[0]) < 2**63:
                    out[key] = int(t.split(".")[0])
                else:
                    bad = True
        t = vals.get("price")
        out["price"] = None
        if t is not None:
            ok = (POINT_OR_COMMA if delim == ";" else POINT).match(t)
            if ok:
                out["price"] = decimal.Decimal(t.replace(",", ".")).quantize(
                    decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            else:
                bad = True
        t = vals.get("gift_card")
        out["gift_card"] = None
        if t is not None:
            if t.lower() in ("true", "false"):
                out["gift_card"] = t.lower() == "true"
            else:
                bad = True
        if bad:
            quarantined.append((f, no, text, "bad_value"))
            continue
        loaded.append((f, no, out["id"], out["order_id"], vals.get("name"), vals.get("sku"),
                       out["price"], out["quantity"], out["gift_card"]))
    return loaded, quarantined


def test_split_quoted_delimiters():
    # Made-up lines exercising quotes, doubled quotes and empty trailing fields.
    assert split('1,"a, b",c', ",") == ["1", '"a, b"', "c"]
    assert split('1;"x"" y";', ";") == ["1", '"x"" y"', ""]
    assert split("", ",") == [""]
