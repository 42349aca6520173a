"""The command line lists every report in the catalogue."""

from __future__ import annotations

from paidtrail.__main__ import main
from paidtrail.plans.catalog import REPORTS


def test_list_prints_every_report(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == sorted(REPORTS)
