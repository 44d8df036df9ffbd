"""The command-line entry point: a dry run, then a delivered run, then a rerun."""

import json
import os
import tempfile

from syncframe.__main__ import main


def _run(capsys, *args):
    assert main(list(args)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_cli_runs_and_reruns(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="syncframe-cli-")
    common = ["--source", root, "--state", f"{work}/state", "--state-seed", f"{root}/sync_state.parquet",
              "--as-of", "2026-07-01 00:00:00", "--run-ts", "2027-01-01 00:00:00"]
    dry = _run(capsys, *common, "--run", f"{work}/dry")
    assert dry["requests"] > 0 and dry["state_version"] == 0
    live = _run(capsys, *common, "--run", f"{work}/live", "--sender", "tests.tracker_double:send")
    assert live["state_version"] == 1 and live["failed"] == 0
    again = _run(capsys, *common, "--run", f"{work}/again")
    assert again["requests"] == 0
