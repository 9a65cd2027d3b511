"""The build and refresh commands in processes of their own, on tables that last between them."""

from __future__ import annotations

import os
import re
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(command, folder, home, *options):
    settings = {
        "spark.sql.catalogImplementation": "hive", "spark.sql.warehouse.dir": f"{home}/warehouse", "spark.checkpoint.dir": f"{home}/shared",
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={home}/catalog;create=true",
        "spark.hadoop.datanucleus.schema.autoCreateAll": "true", "spark.hadoop.hive.metastore.schema.verification": "false",
        "spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC", "spark.sql.shuffle.partitions": "4"}
    submit = " ".join(f"--conf {k}={v}" for k, v in settings.items()) + " --master local[4] pyspark-shell"
    return subprocess.run([sys.executable, "-m", "ledgerkit", command, folder, *options], cwd=home, text=True, capture_output=True, timeout=600,
                          env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit, "PYTHONPATH": ROOT})


def test_commands_share_their_tables(small_dir, tmp_path):
    names = ["--namespaces", "b", "s", "g"]
    built = run("build-ledger", small_dir, str(tmp_path), *names, "--before", "2026-03-01")
    assert "built g.transaction and g.customers" in built.stdout, built.stderr[-3000:]
    again = run("build-ledger", small_dir, str(tmp_path), *names)
    assert again.returncode and "already built" in again.stderr
    refreshed = run("refresh-ledger", small_dir, str(tmp_path), *names, "--before", "2026-03-01")
    added = dict(re.findall(r"'(\w+)': (\d+)", refreshed.stdout))
    assert int(added["trades"]) > 0 and int(added["gold"]) > 0 and added["ticks"] == "0", refreshed.stderr[-3000:]
    idle = run("refresh-ledger", small_dir, str(tmp_path), *names, "--before", "2026-03-01")
    assert "{'trades': 0, 'ticks': 0, 'gold': 0}" in idle.stdout, idle.stderr[-3000:]
