"""The command line runs the journey pipelines over raw text archives."""

from __future__ import annotations

import glob
import os

from voyagelog import cli

GUID_A = "0b9af480-b5e2-4e17-8ddc-12b1a9560b0d"
GUID_B = "826d53af-3172-4c5a-a551-87808cf1a262"

# Made-up archive lines: two users, a confirmation, a mention of another user, a bad line.
HOUR_1 = [
    '{"context":{"user":{"guid":"%s"},"clientInfo":{"ipAddress":"192.0.2.7"}},"utcTimestamp":2000,'
    '"pageInfo":{"pageName":"page.Hotels.Checkout.Confirmation"}}' % GUID_A,
    '{"context":{"user":{"guid":"%s"}},"utcTimestamp":1000,"pageInfo":{"pageName":"page.Home"}}' % GUID_A,
    "{broken",
]
HOUR_2 = [
    '{"context":{"user":{"guid":"%s"}},"utcTimestamp":1500,"pageInfo":{"pageName":"page.Home"},'
    '"channelTracking":{"rawCookie":"%s"}}' % (GUID_B, GUID_A),
]


def _archive(tmp_path):
    for hour, lines in (("2024/01/15/01", HOUR_1), ("2024/01/15/02", HOUR_2)):
        folder = tmp_path / "logs" / hour
        folder.mkdir(parents=True)
        (folder / "part.log").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "logs")


def test_command_line_jobs(spark, tmp_path, capsys):
    logs = _archive(tmp_path)
    converted = str(tmp_path / "converted")
    assert cli.main(["converted-users", f"{logs}/**/*", converted]) == 0
    assert [r.value for r in spark.read.text(converted).collect()] == [GUID_A]

    paths = str(tmp_path / "paths")
    cli.main(["transaction-paths", converted, f"{logs}/**/*", paths])
    records = []
    for part in sorted(glob.glob(os.path.join(paths, "part-*"))):
        records += open(part).read().split("\n")[:-1]
    # both paths are shared by one user, so they follow in text order (user A's GUID sorts first)
    assert records == [f"(1,{HOUR_1[1]}", f"{HOUR_1[0]})", f"(1,{HOUR_2[0]})"]

    export = str(tmp_path / "export")
    cli.main(["sampled-export", converted, f"{logs}/**/*", export])
    (a_file,) = glob.glob(os.path.join(export, f"guid={GUID_A}", "part-*"))
    assert open(a_file).read().split("\n")[:-1] == [HOUR_1[1], HOUR_1[0]]

    profile = str(tmp_path / "distinct")
    capsys.readouterr()
    cli.main(["log-profile", logs, profile])
    assert capsys.readouterr().out.strip() == str(sum("b" in line for line in HOUR_1 + HOUR_2))
    assert spark.read.text(profile).count() == 4

    cli.main(["date-window", logs, "2024-01-01", "--days-back", "1"])
    assert capsys.readouterr().out.strip() == f"{logs}/{{2023/12/31,2024/01/01}}/*/*"


def test_window_buyers_reads_only_its_days(spark, tmp_path):
    logs = _archive(tmp_path)
    out = str(tmp_path / "buyers")
    cli.main(["window-buyers", logs, "2024-01-16", out])
    assert [r.value for r in spark.read.text(os.path.join(out, "buyers")).collect()] == [GUID_A]
    for guid, lines in ((GUID_A, [HOUR_1[1], HOUR_1[0]]), (GUID_B, HOUR_2)):
        (part,) = glob.glob(os.path.join(out, "messages", f"guid={guid}", "part-*"))
        assert open(part).read().split("\n")[:-1] == lines
    empty = str(tmp_path / "nobody")
    cli.main(["window-buyers", logs, "2024-02-16", empty])
    assert spark.read.text(os.path.join(empty, "buyers")).count() == 0
