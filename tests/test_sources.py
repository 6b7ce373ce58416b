"""Tests for reading and validating inputs. The malformed files and payloads are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from barsieve.sources.crypto_json import (
    audit_payloads,
    parse_and_validate_payloads,
    parse_history_bars,
    get_rejected_payloads,
)
from barsieve.sources.equity_csv import (
    parse_and_validate_lines,
    get_valid_bars,
    get_rejected_lines,
)
from barsieve.sources.inputs import SCHEMAS, InputError, read_input
from barsieve.sources.universe import watchlist_sectors, watchlist_symbols
from tests.build import (
    CSV_HEADER,
    make_arrow_table,
    bars,
    day,
    to_epoch_seconds,
    make_df,
    make_payload,
)
from tests.compare import collect_column, collect_rows


def build_crypto_payloads(spark, bodies):
    rows = [make_payload(n, f"C{n}", body) for n, body in enumerate(bodies)]
    return make_df(spark, rows, SCHEMAS["crypto_payloads"])


def wrap_in_envelope(records):
    return '{"Data":{"Data":[' + records + "]}}"


def test_reads_watchlist_from_text_file(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_bytes("﻿Q Quern\r\n\n \tAB.C Ünï\nq\rrest\nQ again\n \r\nZ".encode())
    lines_df = read_input(spark, {"watchlist_lines": path}, "watchlist_lines")
    assert collect_rows(watchlist_symbols(lines_df), "pos") == [
        ("Q", 1, 2),
        ("AB.C", 3, 1),
        ("q", 4, 1),
        ("Z", 7, 1),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    path = tmp_path / "list.txt"
    path.write_text("\n".join(f"S{n}" for n in range(1, 5001)))
    lines_df = read_input(spark, {"watchlist_lines": path}, "watchlist_lines")
    assert collect_rows(lines_df) == [(n, f"S{n}") for n in range(1, 5001)]


def test_sector_matching_prefers_earliest_then_longest_match(spark):
    lines = ["A Mills Makers", "B x Tin, Mills", "C none", "A Tin", "D mills"]
    lines_df = make_df(spark, list(enumerate(lines)), SCHEMAS["watchlist_lines"])
    sectors_df = make_df(
        spark, [("Mills",), ("Mills Makers",), ("Tin",)], SCHEMAS["sector_names"]
    )
    expected = [("A", "Mills Makers"), ("B", "Tin"), ("C", ""), ("D", "")]
    assert collect_rows(watchlist_sectors(lines_df, sectors_df)) == expected


def test_missing_column_error_includes_column_name(spark, tmp_path):
    table = make_arrow_table(bars("A", [1.0]), SCHEMAS["equity_bars"]).drop_columns(
        "adj_close"
    )
    pq.write_table(table, tmp_path / "equity_bars.parquet")
    with pytest.raises(InputError, match="lacks the required columns: adj_close"):
        read_input(spark, str(tmp_path), "equity_bars")


def test_reads_bars_from_csv_and_orc_files(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "Volume,Note,Date,Open,High,Low,Close,Adj Close,Symbol,fetched_at\n"
        "6,x,2024-01-01,1,2,3,4,5,A,2024-01-02T10:00:00\n"
    )
    expected = [("A", day(0), 1, 2, 3, 4, 5, 6, day(1, hours=10))]
    csv_df = read_input(spark, {"equity_bars": tmp_path / "bars.csv"}, "equity_bars")
    csv_df.write.orc(str(tmp_path / "bars.orc"))
    orc_df = read_input(spark, {"equity_bars": tmp_path / "bars.orc"}, "equity_bars")
    assert collect_rows(csv_df) == collect_rows(orc_df) == expected


def test_reads_downloads_from_directory(spark, tmp_path):
    bodies = {
        "^A+B.C": f"{CSV_HEADER}\r\n2024-01-01,1,2,3,4,null,6\r\n\r\n2024-02-30,1,1,1,1,1,1\r\n",
        "BUSY": "<html>try later</html>",
    }
    for symbol, body in bodies.items():
        (tmp_path / f"{symbol}.csv").write_bytes(body.encode())
        os.utime(
            tmp_path / f"{symbol}.csv",
            (to_epoch_seconds(day(3)), to_epoch_seconds(day(3))),
        )
    downloads_df = read_input(
        spark, {"equity_downloads": tmp_path / "*.csv"}, "equity_downloads"
    )
    lines_df = parse_and_validate_lines(downloads_df)
    assert collect_rows(get_valid_bars(lines_df).drop("download_id")) == [
        ("^A+B.C", day(0), 1, 2, 3, 4, None, 6, day(3))
    ]
    assert collect_rows(
        get_rejected_lines(lines_df).select("line_no", "symbol", "reason")
    ) == [
        (1, "BUSY", "bad_header"),
        (4, "^A+B.C", "bad_date"),
    ]


def test_payload_validation_requires_strict_json(spark):
    valid_json = wrap_in_envelope('{"time":60,"close":5}')
    statuses = {
        None: "missing",
        "": "missing",
        " ": "malformed",
        f" {valid_json}\n": "ok",
        valid_json[:-1]: "malformed",
        valid_json + "}": "malformed",
        valid_json + ",0]": "malformed",
        valid_json.replace('"', "'"): "malformed",
        valid_json.replace("5", "NaN"): "malformed",
        valid_json.replace("5", "05"): "malformed",
        valid_json.replace("5", "5,"): "malformed",
        valid_json.replace("5", "5e-0"): "ok",
        valid_json.replace("5", "1e999"): "flawed",
        valid_json.replace("5", '"5"'): "flawed",
        valid_json.replace("60", "-0"): "no_data",
        valid_json.replace("60", "60.0"): "no_data",
        valid_json.lower(): "no_data",
        "null": "no_data",
        wrap_in_envelope('"{\\"time\\":60}"'): "no_data",
        valid_json[:-1] + ',"Data":7}': "no_data",
        '{"Data":7,' + valid_json[1:]: "ok",
    }
    payloads_df = build_crypto_payloads(spark, statuses)
    assert collect_column(audit_payloads(payloads_df), "status", "request_id") == list(
        statuses.values()
    )
    reasons = [status for status in statuses.values() if status not in ("ok", "flawed")]
    assert (
        collect_column(
            get_rejected_payloads(parse_and_validate_payloads(payloads_df)),
            "reason",
            "request_id",
        )
        == reasons
    )


def test_duplicate_keys_and_records_keep_last_occurrence(spark):
    records = (
        '{"time":0,"close":1,"close":2},{"time":1,"close":1,"close":"x"},'
        '{"time":"x","time":2,"close":-0.5},{"time":3,"close":9},7,{"time":3,"close":0.1}'
    )
    bars_df = parse_history_bars(
        build_crypto_payloads(spark, [wrap_in_envelope(records)])
    )
    assert collect_column(bars_df, "close") == [2, None, -0.5, 0.1]


def test_extracts_additional_record_fields(spark):
    payloads_df = build_crypto_payloads(
        spark, [wrap_in_envelope('{"time":0,"volumeto":12.5}')]
    )
    assert collect_column(
        parse_history_bars(payloads_df, ["volumeto"]), "volumeto"
    ) == [12.5]
