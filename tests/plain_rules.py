"""A plain-Python reading of the received-CSV rules, used to check the Spark jobs.

It walks every line character by character (quote state toggles on each double quote,
commas outside quotes separate fields), which is independent of the regular
expressions the Spark code uses.
"""

import re

DECLARED = [
    ("Item_Identifier", "string"),
    ("Item_Weight", "double"),
    ("Item_Fat_Content", "string"),
    ("Item_Visibility", "double"),
    ("Item_Type", "string"),
    ("Item_MRP", "double"),
    ("Outlet_Identifier", "string"),
    ("Outlet_Establishment_Year", "int"),
    ("Outlet_Size", "string"),
    ("Outlet_Location_Type", "string"),
    ("Outlet_Type", "string"),
    ("Item_Outlet_Sales", "double"),
]
HEADER = ",".join(n for n, _ in DECLARED)
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in out]


def is_int32(v):
    return bool(INTEGER.match(v)) and -(2**31) <= int(v) <= 2**31 - 1


def typed(v, kind):
    if v is None or v == "":
        return None
    if kind == "double":
        return float(v) if NUMBER.match(v) else None
    if kind == "int":
        return int(v) if is_int32(v) else None
    return v


def is_good(fs):
    if len(fs) != len(DECLARED):
        return False
    for v, (_, kind) in zip(fs, DECLARED):
        if v == "":
            continue
        if kind == "double" and not NUMBER.match(v):
            return False
        if kind == "int" and not is_int32(v):
            return False
    return True


def data_lines(rows):
    """(file_id, line_no, line, fields) of non-empty data lines."""
    for file_id, line_no, line in rows:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        yield file_id, line_no, line, fields(line)


def typed_rows(rows):
    out = []
    for file_id, line_no, _, fs in data_lines(rows):
        vals = [typed(fs[i] if i < len(fs) else None, kind) for i, (_, kind) in enumerate(DECLARED)]
        out.append((file_id, line_no, *vals))
    return out


def bad_lines(rows):
    return [(f, n, line) for f, n, line, fs in data_lines(rows) if not is_good(fs)]


def file_report(rows):
    files = {}
    for file_id, file_name, line_no, line in rows:
        r = files.setdefault(file_id, {"name": file_name, "empty": 0, "good": 0, "bad": 0, "header": False, "n": 0})
        r["n"] += 1
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1:
            r["header"] = text == HEADER
        elif text == "":
            r["empty"] += 1
        elif is_good(fields(line)):
            r["good"] += 1
        else:
            r["bad"] += 1
    return [(k, v["name"], v["empty"], v["good"], v["bad"], v["header"]) for k, v in files.items()]


def kind_of(v):
    if is_int32(v):
        return 0
    if NUMBER.match(v):
        return 1
    return 2


def schema_check(rows):
    headers, kinds = {}, {}
    for file_id, line_no, line in rows:
        if line_no == 1:
            headers[file_id] = fields(line)
    for file_id, _, _, fs in data_lines(rows):
        for pos, v in enumerate(fs):
            if v != "":
                key = (file_id, pos)
                kinds[key] = max(kinds.get(key, 0), kind_of(v))
    declared = dict(DECLARED)
    out = []
    for file_id in {r[0] for r in rows}:
        names = headers.get(file_id, [])
        first = {}
        for pos, name in enumerate(names):
            first.setdefault(name, pos)
        for name in list(declared) + [n for n in first if n not in declared]:
            expected = declared.get(name)
            if name in first:
                k = kinds.get((file_id, first[name]))
                actual = ["int", "double", "string"][k] if k is not None else "string"
            else:
                actual = None
            if actual is None:
                status = "missing"
            elif expected is None:
                status = "unexpected"
            elif expected != actual:
                status = "type_mismatch"
            else:
                status = "ok"
            out.append((file_id, name, expected, actual, status))
    return out
