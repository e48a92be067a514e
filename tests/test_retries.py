"""Task failures: retried tasks must give the same star schema.

Runs in its own Spark process whose master allows task retries, and makes
the first attempt of one task of each stage that reads the sales lines or
the numbered rows fail (a failure made up for the test).
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from collections import Counter
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[4,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "5").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
    import tessera.queries as Q
    from tessera.plans import gold

    def flaky(df):
        def fail_once(batches):
            ctx = TaskContext.get()
            if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
                raise RuntimeError("injected task failure, made up for the test")
            yield from batches
        return df.mapInPandas(fail_once, df.schema)

    source = sys.argv[1]
    silver = Q.silver_tables(spark, source)
    products = gold.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    customers = gold.dim_customer(flaky(silver["crm_cust_info"]), silver["erp_cust_az12"], silver["erp_loc_a101"])
    fact = gold.fact_sales(flaky(silver["crm_sales_details"]), products, customers)
    retried = Counter(tuple(r) for r in fact.collect())
    clean = Counter(tuple(r) for r in Q.fact_sales(spark, source).collect())
    print("SAME" if retried == clean else "DIFFERENT", sum(clean.values()))
    """
)


def test_fact_is_unchanged_by_task_retries(odd, tmp_path):
    script = tmp_path / "retries.py"
    script.write_text(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, str(script), odd], capture_output=True, text=True, env=env, timeout=900, cwd=str(tmp_path)
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith(("SAME", "DIFFERENT"))]
    assert lines and lines[-1].startswith("SAME"), done.stdout[-2000:] + done.stderr[-4000:]
    # The failures did happen and were retried.
    assert "injected task failure" in done.stderr
