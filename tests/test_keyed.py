"""Tables bucketed by key."""

import re

from pyspark.sql import functions as F

from barlake.plans import lake
from barlake.schemas import KEY, STAGING
from barlake.session import run_time
from barlake.sources import tables as T
from barlake.sources.keyed import KeyedTable


def test_looking_up_keys_moves_only_the_incoming_rows(spark, sf0001, tmp_path):
    staged = T.staged_quotes(spark, sf0001)
    table = KeyedTable(spark, str(tmp_path / "it's staged"), STAGING, KEY, buckets=5)
    half = F.crc32(F.col("ticker").cast("binary")) % 2 == 0
    table.append(staged.where(half))
    table.append(staged.where(half).limit(0))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = table.unseen(staged)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning\(", plan)) == 1 and "Bucketed: true" in plan
        assert sorted(new.select(*KEY).collect()) == sorted(staged.where(~half).select(*KEY).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Another session's view of the same folder, and plain readers, see all rows.
    assert KeyedTable(spark.newSession(), table.path, STAGING, KEY, buckets=5).read().count() == spark.read.parquet(table.path).count()


def test_a_repeated_insert_adds_nothing(spark, sf0001, tmp_path):
    staged, root = T.staged_quotes(spark, sf0001), str(tmp_path / "lake")
    clean = staged.withColumn("quote_date", F.col("quote_date") + F.expr("INTERVAL 1 DAY")).unionByName(staged).dropDuplicates(KEY)
    want = clean.join(staged, KEY, "left_anti").count()
    counts = [lake.insert_unseen(clean, staged, root, run_time(None)).count() for _ in range(2)]
    assert counts == [want, 0] and spark.read.parquet(f"{root}/staging").count() == want
