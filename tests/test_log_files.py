"""Reading completed log files from a folder, in batch and as a stream.

The log lines below are made up for the test.
"""

from __future__ import annotations

import os

from cardsentry.sources import logs
from cardsentry.sources.logs import LOCK_LOG_GLOB, TRANSACTION_LOG_GLOB, parse_transaction_lines, read_log_files

TXN_FILE = "2000;l2;c1;k1;a1;50\n\n2001;l3;c1;k1;a1;7\r\nnot a record\n2002;l4;c2;;;-5\n"
LOCK_FILE = "c1;k1\nc2;k2;extra\n"


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_log_files_keep_line_numbers_and_carriage_returns(spark, scratch):
    _write(f"{scratch}/gw-1/logs", "transactions-2026110200.log", TXN_FILE)
    _write(f"{scratch}/gw-1/logs", "locked-cards-20261102.log", LOCK_FILE)
    lines = read_log_files(spark, scratch, TRANSACTION_LOG_GLOB).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [
        (1, "2000;l2;c1;k1;a1;50"),
        (2, ""),
        (3, "2001;l3;c1;k1;a1;7\r"),
        (4, "not a record"),
        (5, "2002;l4;c2;;;-5"),
    ]
    assert all(r["file_name"].endswith("gw-1/logs/transactions-2026110200.log") for r in lines)
    parsed = parse_transaction_lines(read_log_files(spark, scratch, TRANSACTION_LOG_GLOB))
    good = sorted(r["line_no"] for r in parsed.where("NOT rejected").collect())
    assert good == [1, 5]
    assert read_log_files(spark, scratch, LOCK_LOG_GLOB).count() == 2


def test_each_line_is_parsed_once_however_it_is_filtered(spark):
    """The filter on good lines does not repeat the parse, and odd lines are still rejected."""
    lines = ["5;t;c;k;a;7", ";;;;;", "5;t;c;k;a", "5;t;c;k;a;7;", "", None, " 5;t;c;k;a;7", "5;;;;;-7", "5;t;c;k;a;99999999999"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = logs.parse_transaction_lines(table)
    good = logs.transaction_log_rows(parsed)
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(tuple(r)[1:] for r in good.collect()) == [(0, 5, "t", "c", "k", "a", 7), (7, 5, "", "", "", "", -7)]
    assert sorted(r["line_no"] for r in logs.rejected_lines(parsed).collect()) == [1, 2, 3, 4, 5, 6, 8]
