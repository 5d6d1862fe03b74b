"""The Spark CSV line parser against a plain Python parser of the same rules."""

import datetime as dt

from conftest import sf
from shiftlens.sources.csv_lines import parse_return_lines
from shiftlens.sources.tables import read_return_lines

NINE = ["year", "state", "state_po", "county_name", "candidate", "party", "mode", "candidatevotes", "totalvotes"]
LIMITS = {"year": 2**31, "candidatevotes": 2**63, "totalvotes": 2**63}


def fields(line: str):
    """Split one line by the stated rules, character by character."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == ","):
                out.append(("q", "".join(buf)))
                i = j + 1
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                out.append(("u", line[i:k]))
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(("u", line[i:k]))
            i = k
        if i >= n:
            break
        i += 1  # skip the comma
        if i == n:
            out.append(("u", ""))
            break
    return [None if kind == "u" and v == "NA" else v for kind, v in out]


def number_ok(text, col):
    if text is None:
        return True
    body = text[1:] if text.startswith("-") else text
    if not body or not all("0" <= c <= "9" for c in body):
        return False
    return -LIMITS[col] <= int(text) < LIMITS[col]


def brute(lines):
    files = {}
    for f, no, line in lines:
        files.setdefault(f, {})[no] = line
    parsed, bad = {}, {}
    for f, ls in files.items():
        if 1 not in ls:
            continue
        header = fields(ls[1])
        for no, line in ls.items():
            if no == 1:
                continue
            vals = fields(line)
            if len(vals) != len(header):
                bad[(f, no)] = (line, "FIELD_COUNT")
                continue
            row = {c: (vals[header.index(c)] if c in header else None) for c in NINE}
            if not all(number_ok(row[c], c) for c in LIMITS):
                bad[(f, no)] = (line, "BAD_NUMBER")
                continue
            for c in LIMITS:
                row[c] = None if row[c] is None else int(row[c])
            parsed[(f, no)] = tuple(row[c] for c in NINE)
    return parsed, bad


# Made-up lines for the test: quoting, NA, carriage returns, wrong counts, bad numbers.
CRAFTED = [
    ("a.csv", 1, "county_name,year,state,state_po,candidate,party,mode,candidatevotes,totalvotes,office"),
    ("a.csv", 2, '"O\'BRIEN, EAST",2016,IOWA,IA,"SMITH ""JR""",DEMOCRAT,TOTAL,10,20,X'),
    ("a.csv", 3, "NA,2016,IOWA,IA,B,NA,TOTAL,5,20,X\r"),
    ("a.csv", 4, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL,5,20"),
    ("a.csv", 5, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL,5,20,X,extra"),
    ("a.csv", 6, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL,five,20,X"),
    ("a.csv", 7, ""),
    ("a.csv", 8, 'C,2016,IOWA,IA,"NA",REPUBLICAN,TOTAL,-3,20,X'),
    ("a.csv", 9, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL,99999999999999999999,20,X"),
    ("a.csv", 10, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL, 5,20,X"),
    ("a.csv", 11, "C,2016,IOWA,IA,B,REPUBLICAN,TOTAL,NA,NA,X\r\r"),
    ("a.csv", 12, ',,,,,,,,,'),
    ("b.csv", 1, "totalvotes,candidatevotes,mode,party,candidate,county_name,state_po,state,year\r"),
    ("b.csv", 2, "100,40,Total,Democrat ,D,DOÑA ANA,NM,NEW MEXICO ,2020\r"),
    ("b.csv", 3, '100,40,TOTAL,DEMOCRAT,"A ""B"" C",X,NM,NEW MEXICO,2020'),
    ("b.csv", 4, '100,40,TOTAL,DEMOCRAT,"unclosed,X,NM,NEW MEXICO,2020'),
]


def run(spark, lines):
    df = spark.createDataFrame(
        [(f, n, l, dt.datetime(2021, 1, 1)) for f, n, l in lines], "file_name string, line_no int, line string, received_at timestamp"
    )
    parsed, bad = parse_return_lines(df)
    got_p = {(r.file_name, r.line_no): tuple(r[c] for c in NINE) for r in parsed.collect()}
    got_b = {(r.file_name, r.line_no): (r.line, r.reason) for r in bad.collect()}
    return got_p, got_b


def test_crafted_lines(spark):
    got_p, got_b = run(spark, CRAFTED)
    want_p, want_b = brute(CRAFTED)
    assert got_p == want_p
    assert got_b == want_b
    assert got_p[("a.csv", 2)][3] == "O'BRIEN, EAST" and got_p[("a.csv", 2)][4] == 'SMITH "JR"'
    assert got_p[("a.csv", 8)][4] == "NA"
    assert got_b[("a.csv", 7)][1] == "FIELD_COUNT"
    assert got_b[("a.csv", 9)][1] == "BAD_NUMBER"


def test_return_files_table(spark):
    lines = read_return_lines(spark, f"{sf('0.001')}/return_files.parquet").select("file_name", "line_no", "line")
    rows = [tuple(r) for r in lines.collect()]
    got_p, got_b = run(spark, rows)
    want_p, want_b = brute(rows)
    assert got_p == want_p
    assert got_b == want_b
    assert len(got_b) > 0
