"""Parsing of the code-description file into lookup tables."""

from __future__ import annotations

import os

from starmart.sources.files import scan_text_lines
from starmart.sources.labels import decode_label_lists, port_labels


def write_label_file(folder, port_lines, filler=302):
    # Made-up code-description file: filler lines, then port entries.
    lines = [f"/* filler {i} */" for i in range(1, filler + 1)]
    lines += port_lines
    path = os.path.join(folder, "labels.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_port_range_repeats_quotes_and_blank_lines(spark, scratch):
    body = ["\t'AAA'\t=\t'FIRST, XX   '"]  # line 303
    body += ["   'BBB' = 'D''TWO, YY  '", "", "not an entry", "\t'AAA'  =  'REVISED, XX '"]
    body += [f"\t'F{i:02d}' = 'FILL {i}, ZZ'" for i in range(961 - 303 - len(body))]
    body += ["\t'LST' = 'LAST, ZZ'", "\t'OUT' = 'AFTER, ZZ'"]  # lines 961 and 962
    path = write_label_file(scratch, body)
    lines = scan_text_lines(spark, path)
    ports = {r.code: (r.label, r.line_no) for r in port_labels(lines).collect()}
    assert ports["AAA"] == ("REVISED, XX", 307)
    assert ports["BBB"][0] == "D'TWO, YY"
    assert "LST" in ports and "OUT" not in ports
    assert all(code.strip() for code in ports)


def test_line_before_the_range_is_not_read(spark, scratch):
    path = write_label_file(scratch, ["\t'ZZZ' = 'IN RANGE, ZZ'"], filler=301)
    lines = scan_text_lines(spark, path)
    # The entry sits on line 302, just before the port range.
    assert port_labels(lines).count() == 0


def test_decode_lists(spark):
    rows = [
        (1, "/* value labels in a comment */"),
        (2, "  value $port_l"),
        (3, "\t'AB' = 'ONE, XX'"),
        (4, ";"),
        (5, "  value mode_l"),
        (6, "\t1 = 'Air'"),
        (7, "\t9 = 'Unknown' ;"),
        (8, "  value visa_l"),
        (9, "   1 = 'Business'"),
        (10, "   1 = 'Business travel'"),
        (11, "garbage = 'x'"),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {(r.list_name, r.code): (r.label, r.line_no) for r in decode_label_lists(lines).collect()}
    assert got == {
        ("port_l", "AB"): ("ONE, XX", 3),
        ("mode_l", "1"): ("Air", 6),
        ("mode_l", "9"): ("Unknown", 7),
        ("visa_l", "1"): ("Business travel", 10),
    }
