"""The Python helpers run on workers that cannot import the package."""

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    from snapdiff.sources.csv_bodies import csv_records
    from snapdiff.functions.text import text_fold
    # A made-up two-record file with a quoted comma.
    files = spark.createDataFrame([(1, 'a,b\\n1,"x, y"\\n2,z\\n')], "id long, body string")
    rows = csv_records(files, "body", ["a", "b"], ["id"]).select("a", "b").collect()
    folded = spark.createDataFrame([(" ÉTÉ ",)], "t string").select(text_fold("t")).first()[0]
    print(sorted(tuple(r) for r in rows), folded)
    spark.stop()
    """
)


def test_helpers_run_without_the_package_on_workers():
    cwd = tempfile.mkdtemp(prefix="snapdiff-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT)], cwd=cwd, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "[('1', 'x, y'), ('2', 'z')] été" in out.stdout
