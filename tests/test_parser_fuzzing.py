"""Fuzz the JSON and CSV readers with mutated synthetic input and compare with Python parsers."""

import json
import math
import random
import re
from datetime import datetime, timedelta

from barsieve.sources.crypto_json import (
    MAX_EPOCH_SECONDS,
    audit_payloads,
    parse_history_bars,
)
from barsieve.sources.equity_csv import parse_and_validate_lines
from barsieve.sources.inputs import SCHEMAS
from tests.build import CSV_HEADER, day, make_df, make_payload
from tests.compare import collect_rows

JSON_FRAGMENTS = [
    *'{}[],:"-+.eE0 19\\/\t\n\x00é',
    *(
        "-0",
        "null",
        "true",
        "NaN",
        "1e400",
        "9" * 25,
        '"time":7,',
        '"close":2.50,',
        '"Data":',
    ),
    *("\\u0065", "\\ud83d", "/**/", " ", "﻿", "0.1234567890123456789", "1e-400"),
]
CSV_FRAGMENTS = [*',\n\r-.019 e"', "null", "\r\n", "Date", "٣", "\x85", " "]


def generate_mutations(text, fragments, count):
    rng = random.Random(11)
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice((1, 1, 2))):
            i = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:i]
                + rng.choice(["", *fragments])
                + mutated[i + rng.choice((0, 0, 1, 2)) :]
            )
        yield mutated


class RawJsonInt(str):
    """A JSON integer literal preserved as its source text."""


def parse_strictly(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_int=RawJsonInt, parse_constant=reject_constant)


def extract_closes_by_time(document):
    for _ in range(2):
        document = document.get("Data") if isinstance(document, dict) else None
    closes = {}
    for record in document if isinstance(document, list) else []:
        time = record.get("time") if isinstance(record, dict) else None
        if (
            isinstance(time, RawJsonInt)
            and time.isdigit()
            and int(time) <= MAX_EPOCH_SECONDS
        ):
            close = record.get("close")
            is_valid = isinstance(close, RawJsonInt | float) and math.isfinite(
                float(close)
            )
            closes[int(time)] = float(close) if is_valid else None
    return closes


def test_json_parser_matches_reference_on_fuzzed_payloads(spark):
    valid_json = '{"Data":{"Data":[{"time":0,"close":1.5},{"close":10,"time":60}]}}'
    texts = list(generate_mutations(valid_json, JSON_FRAGMENTS, 20_000))
    expected_malformed, expected_bars = [], []
    for idx, text in enumerate(texts):
        try:
            closes = extract_closes_by_time(parse_strictly(text))
        except ValueError:
            expected_malformed.append((idx,))
        else:
            for time, close in sorted(closes.items()):
                expected_bars.append(
                    (idx, datetime(1970, 1, 1) + timedelta(seconds=time), close)
                )
    rows = [make_payload(idx, f"C{idx}", text) for idx, text in enumerate(texts)]
    payloads = make_df(spark, rows, SCHEMAS["crypto_payloads"]).repartition(8)
    malformed_df = (
        audit_payloads(payloads).filter("status = 'malformed'").select("request_id")
    )
    assert collect_rows(malformed_df) == expected_malformed
    assert (
        collect_rows(parse_history_bars(payloads).select("request_id", "ts", "close"))
        == expected_bars
    )
    assert len(expected_bars) > 1000


def expected_reject_reason(header, line):
    fields = line.split(",")
    if len(fields) != len(header):
        return "field_count"
    date_str, *numbers = (
        fields[header.index(column)] for column in CSV_HEADER.split(",")
    )
    try:
        if datetime.fromisoformat(date_str).date().isoformat() != date_str:
            return "bad_date"
    except ValueError:
        return "bad_date"
    is_valid = (
        n in ("", "null") or re.fullmatch(r"-?\d+(\.\d+)?", n, re.ASCII)
        for n in numbers
    )
    return None if all(is_valid) else "bad_number"


def test_csv_parser_matches_reference_on_fuzzed_files(spark):
    valid_csv = (
        f"{CSV_HEADER}\r\n2020-02-29,1.5,,null,-2,10,300\n1582-10-10,1,1,1,1,1,1\n"
    )
    bodies = list(generate_mutations(valid_csv, CSV_FRAGMENTS, 10_000))
    expected = []
    for idx, body in enumerate(bodies):
        header_line, *lines = re.split("\r?\n", body)
        header = header_line.split(",")
        if any(header.count(column) != 1 for column in CSV_HEADER.split(",")):
            expected.append((idx, 1, "bad_header"))
        else:
            expected += [
                (idx, n, expected_reject_reason(header, x))
                for n, x in enumerate(lines, 2)
                if x
            ]
    rows = [(idx, "A", day(0), body) for idx, body in enumerate(bodies)]
    lines = parse_and_validate_lines(
        make_df(spark, rows, SCHEMAS["equity_downloads"]).repartition(8)
    )
    assert collect_rows(lines.select("download_id", "line_no", "reason")) == expected
