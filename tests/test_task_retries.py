"""Jobs survive lost tasks: a failed first attempt of every task is retried cleanly.

Runs in its own process, because task retries need a session started with a
retry count (``local[2,3]``).
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import json, os, sys
    from pyspark import TaskContext, cloudpickle
    from pyspark.sql import SparkSession, functions as F
    from pyspark.sql import types as T

    out = sys.argv[1]
    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(os.path.join(out, "ckpt"))
    from tripline.sinks.publish import publish_parquet
    from tripline.sources.fetch import fetch_files

    class FirstAttemptFails:
        """A made-up host whose every first task attempt dies mid-download."""
        def __call__(self, url):
            def chunks():
                yield b"x" * 100
                if TaskContext.get().attemptNumber() == 0:
                    raise SystemExit("task lost")
                yield b"y" * 100
            return 200, chunks()

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    manifest = spark.createDataFrame([(f"https://h/f{i}.parquet",) for i in range(6)], "url string")
    status = fetch_files(manifest, os.path.join(out, "landing"), FirstAttemptFails(), retries=0, delay=0.0, tasks=3)
    fetched = [r.asDict() for r in status.collect()]

    @F.udf(T.LongType())
    def flaky(x):
        if TaskContext.get().attemptNumber() == 0 and x % 50 == 7:
            raise RuntimeError("task lost")
        return x

    rows = spark.range(1000, numPartitions=4).select(flaky("id").alias("id"), F.expr("uuid()").alias("uuid"))
    path = publish_parquet(rows, os.path.join(out, "pub"), "result.parquet")
    back = spark.read.parquet(path)
    print(json.dumps({
        "fetched": fetched,
        "landing": sorted(os.listdir(os.path.join(out, "landing"))),
        "rows": back.count(), "ids": back.select("id").distinct().count(),
        "uuids": back.select("uuid").distinct().count(),
    }))
''')


def test_lost_tasks_are_retried_without_partial_or_double_output(tmp_path):
    script = tmp_path / "retries.py"
    script.write_text(SCRIPT)
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, str(script), str(tmp_path)], capture_output=True, text=True,
                          timeout=600, env=env, cwd=os.getcwd())
    assert done.returncode == 0, done.stderr[-3000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert len(result["fetched"]) == 6
    assert all(r["fetched"] and r["bytes"] == 200 for r in result["fetched"])
    assert result["landing"] == [f"f{i}.parquet" for i in range(6)]
    assert result["rows"] == result["ids"] == result["uuids"] == 1000
