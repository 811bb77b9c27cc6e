"""A plain-Python reading of upload lines, written independently of the Spark parser.

Used only to check the Spark jobs line by line on small inputs.
"""

import math
import re
from collections import defaultdict

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MISSING = {"", "NaN", "nan", "NA", "N/A", "n/a", "null", "NULL"}


def clean(field):
    field = field.strip(" \t\r")
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        field = field[1:-1]
    return field


def split(line):
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return [clean(f) for f in fields]


def is_int(f):
    return INT.fullmatch(f) is not None and -(2**63) <= int(f) < 2**63


def is_dec(f):
    return DEC.fullmatch(f) is not None and math.isfinite(float(f))


def kind_of(name):
    if name.endswith("_descriptors.csv"):
        return "descriptors"
    if name.endswith("_compositions.csv"):
        return "compositions"
    return None


def classify(rows):
    """rows: dicts with file_name, line_no, sent_at, received_at, line. Returns one dict per unique row."""
    unique = {}
    for r in rows:
        unique.setdefault((r["file_name"], r["line_no"], r["received_at"]), r)
    headers = {(r["file_name"], r["received_at"]): r["line"] for r in unique.values() if r["line_no"] == 1}
    out = []
    for key, r in unique.items():
        res = dict(r, kind=kind_of(r["file_name"]), reason=None, fields=None, header=None)
        header_line = headers.get((r["file_name"], r["received_at"]))
        text = r["line"].strip(" \t\r")
        if r["line_no"] == 1:
            res["status"] = "header"
        elif text == "" or (header_line is not None and text == header_line.strip(" \t\r")):
            res["status"] = "skipped"
        elif header_line is None:
            res["status"], res["reason"] = "bad", "field_count"
        else:
            fields, header = split(r["line"]), split(header_line)
            res["fields"], res["header"] = fields, header
            if len(fields) != len(header):
                res["status"], res["reason"] = "bad", "field_count"
            elif "sample_id" not in header or not is_int(fields[header.index("sample_id")]):
                res["status"], res["reason"] = "bad", "bad_id"
            elif not all(
                h in ("material", "sample_id")
                or (is_int(f) if h == "number_of_elements" else (f == "" or is_dec(f)))
                for h, f in zip(header, fields)
            ):
                res["status"], res["reason"] = "bad", "bad_value"
            else:
                res["status"] = "valid"
        out.append(res)
    return out


def value(res, name):
    f = res["fields"][res["header"].index(name)] if name in res["header"] else ""
    return None if f == "" else float(f)


def sample_versions(classified):
    groups = defaultdict(list)
    for r in classified:
        if r["status"] == "valid":
            sid = int(r["fields"][r["header"].index("sample_id")])
            groups[(r["kind"], sid)].append(r)
    out = {}
    for key, rs in groups.items():
        temps = [t for t in (value(r, "critical_temp") for r in rs) if t is not None]
        out[key] = (
            len({r["file_name"] for r in rs}),
            min(r["sent_at"] for r in rs),
            max(r["sent_at"] for r in rs),
            min(temps) if temps else None,
            max(temps) if temps else None,
        )
    return out


def current_versions(classified):
    best = {}
    for r in classified:
        if r["status"] != "valid":
            continue
        key = (r["kind"], int(r["fields"][r["header"].index("sample_id")]))
        order = (r["sent_at"], r["received_at"], r["file_name"], r["line_no"])
        if key not in best or order > best[key][0]:
            best[key] = (order, value(r, "critical_temp"))
    return {k: (v[0][2], v[0][3], v[0][0], v[1]) for k, v in best.items()}
