"""A plain-Python, file-at-a-time statement of the loader's rules, used as a test oracle.

It reads the inbox listing with pyarrow and applies files strictly one after another, exactly
as the rules are worded, sharing no code with the Spark implementation. Only for small inputs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pyarrow.parquet as pq

KNOWN = {"SMALLINT", "INT", "INTEGER", "BIGINT", "TINYINT", "DECIMAL", "NUMERIC", "FLOAT", "REAL", "DOUBLE",
         "BOOLEAN", "CHAR", "VARCHAR", "NCHAR", "NVARCHAR", "TEXT", "CLOB", "LONGTEXT", "MEDIUMTEXT", "STRING",
         "DATE", "DATETIME", "TIMESTAMP", "TIME", "BINARY", "VARBINARY", "BLOB", "JSON"}
INT_RANGE = {"TINYINT": 7, "SMALLINT": 15, "INT": 31, "INTEGER": 31, "BIGINT": 63}
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?")
LABELS = {1: "primarykey", 2: "dbtypes", 3: "exportmode"}


def parse_type(t: str):
    base = t.split("(", 1)[0].upper()
    arg = t[t.index("(") + 1:t.rindex(")")] if "(" in t and t.endswith(")") else None
    length = int(arg) if base in ("CHAR", "VARCHAR", "NCHAR", "NVARCHAR", "VARBINARY") and arg and arg.strip().isdigit() else None
    p = s = None
    if base in ("DECIMAL", "NUMERIC"):
        if arg is None:
            p, s = 10, 0
        else:
            parts = [x.strip() for x in arg.split(",")]
            p = int(parts[0])
            s = int(parts[1]) if len(parts) > 1 else 0
    return base, length, p, s


def to_timestamp(v: str):
    m = TS.fullmatch(v)
    if not m:
        return None
    try:
        frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
        return dt.datetime(*(int(m.group(i)) for i in range(1, 7)), int(frac))
    except ValueError:
        return None


def to_date(v: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


def bad_value(v: str, t: str) -> bool:
    base, length, p, s = parse_type(t)
    if base in INT_RANGE:
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return True
        bits = INT_RANGE[base]
        return not (-(2 ** bits) <= int(v) < 2 ** bits)
    if base in ("DECIMAL", "NUMERIC"):
        m = re.fullmatch(r"[+-]?([0-9]*)(?:\.([0-9]*))?", v)
        if not m:
            return True
        i, f = m.group(1), m.group(2) or ""
        return not (i + f) or len(i) > p - s or len(f) > s
    if base in ("FLOAT", "REAL", "DOUBLE"):
        return not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
    if base == "BOOLEAN":
        return v.lower() not in ("1", "0", "true", "false")
    if base == "DATE":
        return to_date(v) is None
    if base in ("DATETIME", "TIMESTAMP"):
        return to_timestamp(v) is None
    if base in ("CHAR", "VARCHAR", "NCHAR", "NVARCHAR"):
        return length is not None and len(v) > length
    return False


def typed(v, spark_type: str):
    if v is None:
        return None
    if spark_type in ("tinyint", "smallint", "int", "bigint"):
        return int(v)
    if spark_type.startswith("decimal"):
        scale = int(spark_type.split(",")[1].rstrip(")"))
        return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-scale))
    if spark_type in ("float", "double"):
        return float(v)
    if spark_type == "boolean":
        return v.lower() in ("1", "true")
    if spark_type == "date":
        return to_date(v)
    if spark_type == "timestamp":
        return to_timestamp(v)
    return v


def spark_type(t: str) -> str:
    base, _, p, s = parse_type(t)
    return {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "INTEGER": "int", "BIGINT": "bigint",
            "FLOAT": "float", "REAL": "double", "DOUBLE": "double", "BOOLEAN": "boolean", "DATE": "date",
            "DATETIME": "timestamp", "TIMESTAMP": "timestamp"}.get(
        base, f"decimal({p},{s})" if base in ("DECIMAL", "NUMERIC") else "string")


def frame(text: str, delim: str) -> list[str]:
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    pieces = [p[1:] if p.startswith("\n") else p for p in text.split(delim)]
    if pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def read_header(lines: list[str], cc: str, fd: str):
    errors = set()
    if len(lines) < 4:
        errors.add("short_header")
    if any(not ln.startswith(cc) for ln in lines):
        errors.add("missing_comment_prefix")
    columns = lines[0].strip(cc).split(fd) if lines else None
    values = {}
    for i in (1, 2, 3):
        if i < len(lines):
            parts = lines[i].split(":")
            if len(parts) != 2 or LABELS[i] not in parts[0].lower():
                errors.add("bad_label")
            values[i] = parts[1] if len(parts) == 2 else None
        else:
            values[i] = None
    keys = values[1].split(fd) if values[1] is not None else None
    types = values[2].split(fd) if values[2] is not None else None
    mode = values[3].upper() if values[3] is not None else None
    if columns is not None and types is not None and len(columns) != len(types):
        errors.add("type_count_mismatch")
    if types is not None and any(t.split("(", 1)[0].upper() not in KNOWN for t in types):
        errors.add("unknown_type")
    if keys is None or any(k == "" for k in keys) or any(k not in (columns or []) for k in keys):
        errors.add("bad_primary_key")
    if columns is not None and len(set(columns)) != len(columns):
        errors.add("duplicate_column")
    return columns, keys, types, mode, sorted(errors)


def is_blank(text: str) -> bool:
    return text.strip() == ""


def load(folder: str, as_of: dt.datetime | None = None):
    """Return (tables, ledger): tables as name -> (columns, rows), ledger as dict rows.

    With ``as_of``, files stamped later are left out.
    """
    files = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
    settings = pq.read_table(f"{folder}/inbox_settings.parquet").to_pylist()
    tables = {}
    for name in ("artist", "genre", "genre_artist", "album"):
        t = pq.read_table(f"{folder}/{name}.parquet")
        tables[name] = {"columns": t.column_names, "rows": t.to_pylist(),
                        "types": [str(f.type) for f in t.schema]}
    keys = {"artist": ["artist_id"], "genre": ["genre_id"], "genre_artist": ["genre_id", "artist_id"],
            "album": ["album_id"]}
    listed = [f for f in files if not f["path"].rsplit("/", 1)[1].startswith((".", "_"))]
    listed = [f for f in listed if as_of is None or f["modification_time"].replace(tzinfo=None) <= as_of]
    listed.sort(key=lambda f: (f["modification_time"], f["path"].encode()))
    ledger = []
    for f in listed:
        name = f["path"].rsplit("/", 1)[1]
        row = {"path": f["path"], "length": f["length"], "modification_time": f["modification_time"],
               "table_name": name, "export_mode": None, "status": "failed", "reason": None,
               "staged": 0, "inserted": 0, "matched": 0}
        ledger.append(row)
        try:
            text = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            row["reason"] = "invalid_utf8"
            continue
        rules = max((s for s in settings if f["path"].startswith(s["inbox"])), key=lambda s: len(s["inbox"]))
        cc, fd = rules["comment_char"], rules["field_delimiter"]
        pieces = frame(text, rules["record_delimiter"])
        columns, fkeys, types, mode, errors = read_header(pieces[:4], cc, fd)
        row["export_mode"] = mode
        if errors:
            row["reason"] = errors[0]
            continue
        staged = []
        for rec in pieces[4:]:
            if rec.startswith(cc):
                continue
            if rules["inline_comments"]:
                rec = rec.split(cc, 1)[0]
            if is_blank(rec):
                continue
            fields = rec.split(fd)
            if len(fields) > len(columns):
                continue
            vals = [fields[i] if i < len(fields) else None for i in range(len(columns))]
            staged.append([None if v is not None and v in rules["null_tokens"] else v for v in vals])
        row["staged"] = len(staged)
        if any(v is not None and bad_value(v, t) for r in staged for v, t in zip(r, types)):
            row["reason"] = "cast_violation"
            continue
        kidx = [columns.index(k) for k in fkeys]
        seen = set()
        bad_key = False
        for r in staged:
            if any(r[i] is None for i in kidx):
                bad_key = True
                break
            k = tuple(typed(r[i], spark_type(types[i])) for i in kidx)
            if k in seen:
                bad_key = True
                break
            seen.add(k)
        if bad_key:
            row["reason"] = "key_violation"
            continue
        if not staged:
            row["reason"] = "no_records"
            continue
        if mode != "FULL":
            if name not in tables:
                row["reason"] = "missing_table"
                continue
            if any(c not in tables[name]["columns"] for c in columns):
                row["reason"] = "unknown_column"
                continue
        row["status"] = "finished"
        if mode == "FULL":
            stypes = [spark_type(t) for t in types]
            tables[name] = {"columns": columns, "types": stypes,
                            "rows": [{c: typed(v, st) for c, v, st in zip(columns, r, stypes)} for r in staged]}
            keys[name] = fkeys
            row["inserted"] = len(staged)
            continue
        table = tables[name]
        ttypes = dict(zip(table["columns"], table["types"]))
        tkeys = keys[name]
        index = {}
        for r in table["rows"]:
            index.setdefault(tuple(r[k] for k in tkeys), []).append(r)
        for r in staged:
            vals = {c: typed(v, _spark_of(ttypes[c])) for c, v in zip(columns, r)}
            k = tuple(vals[c] for c in tkeys)
            if k in index:
                row["matched"] += 1
                if rules["on_match"] == "update":
                    for existing in index[k]:
                        for c in columns:
                            existing[c] = vals[c]
            else:
                row["inserted"] += 1
                new = {c: vals.get(c) for c in table["columns"]}
                table["rows"].append(new)
                index[k] = [new]
    return tables, ledger


def _spark_of(arrow_or_spark: str) -> str:
    t = arrow_or_spark.lower()
    return {"int64": "bigint", "int32": "int", "int16": "smallint", "int8": "tinyint", "bool": "boolean",
            "string": "string", "large_string": "string", "double": "double", "float": "float"}.get(
        t, "timestamp" if t.startswith("timestamp") else t.replace("decimal128", "decimal").replace(", ", ","))
