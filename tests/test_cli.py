"""The command-line entry lists the jobs and writes a job's result."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from flotaspark.__main__ import job_names
from tests.conftest import sf_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_lists_every_job():
    names = job_names()
    assert "route_board" in names and "stream_gps_pings" in names and "_tables" not in names
    assert len(names) >= 77


def test_writes_a_result():
    out = os.path.join(tempfile.mkdtemp(prefix="flotaspark-cli-"), "dias")
    cmd = [sys.executable, "-m", "flotaspark", "busiest_days", sf_dir("0.001"), "--param", "k=3",
           "--output", out, "--master", "local[2]"]
    subprocess.run(cmd, check=True, cwd=ROOT, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.num_rows == 3
    assert table.column_names == ["fecha", "total_rutas", "etiqueta", "etiqueta_corta"]
