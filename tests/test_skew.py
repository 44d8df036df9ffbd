"""Hot-key salting gives the same rows as the plain join."""

import os

from pyspark.sql import functions as F

from syncframe.operators import audit, extract, skew
from syncframe.plans.common import Sources
from syncframe.plans.expected_sql import ORACLES
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import rows


def test_salted_left_join_equals_plain_join(spark):
    # Made-up rows: key 'h' holds most of the left side, 'x' has no match, NULL never matches.
    left = spark.createDataFrame([(i, "h") for i in range(200)] + [(1000, "a"), (1001, "x"), (1002, None)],
                                 "id int, k string")
    right = spark.createDataFrame([("h", 1), ("a", 2), ("b", 3)], "rk string, v int")
    (hot,) = skew.hot_keys((left, F.col("k")), parts=4)
    assert list(hot) == ["h"]
    salted = skew.salted_left_join(left, right, F.col("k"), "rk", hot)
    plain = left.join(right, F.col("k") == right["rk"], "left")
    assert sorted(rows(salted), key=repr) == sorted(rows(plain), key=repr)


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(4000).select("id", F.lit(None).cast("string").alias("k"))
    right = spark.createDataFrame([("a", 1)], "rk string, v int")
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:  # a shuffled join whose partitions stay as they are
        for c, value in zip(before, ("false", "-1")):
            spark.conf.set(c, value)
        joined = skew.salted_left_join(left, right, F.col("k"), "rk", {})
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert sum(sizes) == 4000 and len(sizes) > 1 and max(sizes) < 3000


def test_repeated_links_are_joined_once_and_returned_as_often(spark):
    # Made-up links: one link of job 1 is stored 9000 times, job 2 has none.
    links = spark.range(9000).selectExpr("1L AS job_id", "'A' AS site_code").union(
        spark.sql("SELECT 1L, 'B' UNION ALL SELECT 1L, NULL UNION ALL SELECT NULL, 'A'"))
    jobs = spark.createDataFrame([(1,), (2,)], "job_id long")
    joined = extract.jobs_with_links(jobs, extract.counted_links(links), {1: 64})
    assert joined.count() == 4
    back = skew.repeat_rows(joined, "link_copies").groupBy("job_id", "link_code").count()
    assert set(rows(back)) == {(1, "A", 9000), (1, "B", 1), (1, None, 1), (2, None, 1)}


def test_rekeyed_pairs_salted_by_product_equal_brute_force(spark):
    # Made-up key sides: job '7' has 6 old x 9 new keys (hot by product, neither side hot
    # alone), '8' one of each, '9' only old keys, a NULL job text, and a repeated old key.
    old_rows = [(f"7-o{i}", 70 + i, "7") for i in range(6)] + [("8-a", 80, "8"), ("9-a", 90, "9"),
                                                             ("9-a", 91, "9"), (None, 99, None)]
    new_rows = [(f"7-n{i}", 7, "7") for i in range(9)] + [("8-b", 8, "8"), ("x-1", None, None)]
    old = spark.createDataFrame(old_rows, "old_key string, old_target_id long, old_job_text string")
    new = spark.createDataFrame(new_rows, "new_key string, job_id long, job_text string")
    hot = skew.hot_products(new, "job_text", old, "old_job_text", parts=4)
    assert list(hot) == ["7"]
    got = sorted(rows(audit.rekeyed_jobs(old, new, hot)), key=repr)
    want = sorted([(j, ok, nk, t) for nk, j, jt in new_rows for ok, t, ojt in old_rows
                   if jt is not None and jt == ojt], key=repr)
    assert len(want) == 6 * 9 + 1
    assert got == want
    assert sorted(rows(audit.rekeyed_jobs(old, new)), key=repr) == want


def test_extract_with_salting_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    src = Sources.load(spark, root)
    codes, jobs = skew.hot_keys((src.job_sites, F.rtrim("site_code")), (src.job_sites, F.col("job_id")), parts=3000)
    assert codes, "the test tables have hot site codes"
    assert jobs, "some jobs have several links"
    got = spark_rows(extract.extract_projects(src.jobs, src.job_sites, src.sites, src.admins, src.emails,
                                              src.invoices, hot_parts=3000))
    want = duck_rows(root, ORACLES["extract_projects"])
    assert got == want, diff(got, want)


def test_no_task_gets_twice_an_even_share(spark):
    # Made-up rows: one key holds a third of them, three more a tenth each, the rest are spread.
    key = F.when(F.col("id") % 3 == 0, "h").when(F.col("id") % 10 < 3, F.concat(F.lit("m"), F.col("id") % 10)).otherwise(
        F.col("id").cast("string"))
    left = spark.range(64_000).select("id", key.alias("k"))
    right = left.select(F.col("k").alias("rk")).distinct()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    before = {c: spark.conf.get(c) for c in settings}
    try:
        for c, value in settings.items():
            spark.conf.set(c, value)
        (hot,) = skew.hot_keys((left, F.col("k")))
        assert hot["h"] > hot["m1"] > 1 and len(hot) == 4
        joined = skew.salted_left_join(left, right, F.col("k"), "rk", hot)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert sum(sizes) == 64_000 and max(sizes) <= 2 * 64_000 / 16
