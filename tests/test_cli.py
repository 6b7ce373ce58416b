from datetime import date

import pytest

from barsieve.cli import build_parser, main
from tests.build import bars, day, make_history_json, write_inputs
from tests.compare import collect_rows


def test_job_arguments_become_typed_options():
    options = build_parser().parse_args(
        ["equity_alert_run", "--run-date", "2024-01-05"]
    )
    assert (options.run_date, options.start) == (date(2024, 1, 5), date(2017, 10, 1))
    assert options.output is None


def test_alert_run_with_text_watchlist_writes_readable_outbox(spark, tmp_path, capsys):
    data = write_inputs(
        tmp_path / "data",
        equity_bars=bars("A", [9] * 5) + bars("B", [7] * 5),
        digest_sections=[(1, "equity", "EMA_50", "Near", "Look", "Stocks:")],
    )
    (tmp_path / "list.txt").write_text("B Bellows\nA Anvils\n")
    input_args = ["--data", data, "--input", f"watchlist_lines={tmp_path}/list.txt"]
    output = str(tmp_path / "out")
    main(["equity_alert_run", *input_args, "--output", output, "--show=0"])
    assert capsys.readouterr().out == ""
    main(["read_table", "--output", output, "--name", "outbox"])
    assert r"Stocks:\nB A\n" in capsys.readouterr().out


def test_crypto_screen_accepts_market_and_bar_size_options(spark, tmp_path):
    history_json = make_history_json([99] * 10 + [50, 2] * 5, first_day=1)
    data = write_inputs(
        tmp_path / "data",
        coin_list=[(1, "C")],
        crypto_payloads=[(1, "C", "EUR", "north", "day", day(30), history_json)],
    )
    market_args = ["--quote=EUR", "--exchange=north", "--multiple=2", "--n-bars=5"]
    main(
        [
            "crypto_screen",
            "--data",
            data,
            *market_args,
            "--save",
            str(tmp_path / "signals"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "signals"))) == [
        ("EMA_200_vicinity", "C", 1, day(19)),
        ("EMA_50", "C", 1, day(19)),
    ]


def test_missing_input_exits_with_clear_error(spark, capsys):
    with pytest.raises(SystemExit):
        main(["daily_rsi"])
    assert "no location was given for the input equity_bars" in capsys.readouterr().err
