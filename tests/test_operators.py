"""Operators on small tables built here, including NULL, NaN, ties and repeated keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators import analytics, cleaning, features, joins, layout, quality, ranking
from shelfline.sources import files
from shelfline.workspace import list_files

NAN = float("nan")


def test_impute_mean_skips_nan_and_keeps_all_null(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (NAN,)], "x double")
    assert sorted(r.x for r in cleaning.impute_mean(df, ["x"]).collect()) == [1.0, 2.0, 2.0, 3.0]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in cleaning.impute_mean(empty, ["x"]).collect()] == [None, None]


def test_impute_by_key_falls_back_to_table_mean(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("a", 3.0), ("b", NAN), ("c", 5.0), (None, None), (None, 7.0)],
        "k string, x double",
    )
    out = sorted((r.k or "", r.x) for r in cleaning.impute_by_key(df, "x", "k").collect())
    assert out == [("", 7.0), ("", 7.0), ("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("c", 5.0)]


def test_price_bands_and_violations(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 99.99, 100.0, 199.99, 200.0, None, NAN]], "mrp double")
    out = features.add_band(df, "mrp", [100.0, 200.0], ["Low", "Medium", "High"], "band")
    assert [r.band for r in out.collect()] == ["Low", "Low", "Low", "Medium", "Medium", "High", "High", "High"]
    counts = {r.rule: r.violations for r in quality.rule_counts(df, {"bad": F.col("mrp") <= 0}).collect()}
    assert counts == {"bad": 2}


def test_standardize_exact_matches_only(spark):
    df = spark.createDataFrame([("LF",), ("low fat",), ("reg",), ("lf",), (None,), ("Low Fat ",)], "label string")
    fixes = {"low fat": "Low Fat", "LF": "Low Fat", "reg": "Regular"}
    out = [r.label for r in cleaning.standardize_values(df, "label", fixes).collect()]
    assert out == ["Low Fat", "Low Fat", "Regular", "lf", None, "Low Fat "]
    table = spark.createDataFrame(list(fixes.items()), "raw_label string, clean_label string")
    via_table = [r.label for r in cleaning.standardize_with_table(df, "label", table).collect()]
    assert sorted(via_table, key=str) == sorted(out, key=str)


def test_broadcast_join_drops_null_keys(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    dim = fact.select("k").distinct().where(F.col("k").isNotNull())
    out = joins.broadcast_join(fact, dim, ["k"])
    assert out.columns == ["k", "v"] and out.count() == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_share_of_total(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "v double")
    assert [r.p for r in analytics.share_of_total(df, "v", "p").collect()] == [25.0, 75.0, None]
    zero = spark.createDataFrame([(5.0,), (-5.0,)], "v double")
    assert [r.p for r in analytics.share_of_total(zero, "v", "p").collect()] == [None, None]


def test_pivot_names_are_unique_and_writable(spark, tmp_path):
    df = spark.createDataFrame(
        [("g", "Low Fat", 1.0), ("g", "low fat", 3.0), ("h", None, 2.0)], "g string, label string, v double"
    )
    out = analytics.pivot_mean(df, ["g"], "label", "v", ["Low Fat", "low fat", "Regular"], ["a", "b", "c"])
    rows = {r.g: (r.a, r.b, r.c) for r in out.collect()}
    assert rows == {"g": (1.0, 3.0, None), "h": (None, None, None)}
    out.write.parquet(str(tmp_path / "pivot"))


def test_deduplicate_with_order_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, seq int")
    out = cleaning.deduplicate(df, ["k"], order_by=[F.col("seq")])
    assert sorted((r.k or "", r.seq) for r in out.collect()) == [("", 3), ("a", 1)]
    assert cleaning.deduplicate(df, ["k"]).count() == 2


@pytest.mark.parametrize("splits", [1, 2, 3, 8])
def test_rank_ties_nan_null(spark, splits):
    df = spark.createDataFrame(
        [(1, 9.0), (2, 9.0), (3, 5.0), (4, None), (5, NAN), (6, None)], "id int, v double"
    ).withColumn("g", F.lit("x"))
    ranks = {r.id: r.r for r in ranking.rank_within(df, ["g"], "v", "r", "rank", splits=splits).collect()}
    assert ranks == {5: 1, 1: 2, 2: 2, 3: 4, 4: 5, 6: 5}
    rn = {r.id: r.r for r in ranking.rank_within(df, ["g"], "v", "r", "row_number", splits=splits).collect()}
    assert sorted(rn.values()) == [1, 2, 3, 4, 5, 6]
    assert rn[5] == 1 and {rn[1], rn[2]} == {2, 3} and rn[3] == 4 and {rn[4], rn[6]} == {5, 6}


def test_observed_metric_is_not_inflated(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.5,), (None,)], "v double")
    observed, obs = quality.observe_counts(df, {"zero": F.col("v") == 0})
    rows = observed.collect()
    assert obs.get["zero"] == 2
    assert sorted(rows, key=lambda r: (r.v is None, r.v or 0)) == sorted(df.collect(), key=lambda r: (r.v is None, r.v or 0))
    observed.count()
    assert obs.get["zero"] == 2


def test_map_column_keeps_double(spark):
    df = spark.createDataFrame([(0.25,), (None,), (1.5,)], "v double")
    out = features.map_column(df, "v", lambda x: x)
    assert dict(out.dtypes)["v"] == "double"
    assert [r.v for r in out.collect()] == [0.25, None, 1.5]


def test_tier_lookup(spark):
    df = spark.createDataFrame([("Tier 1",), ("Tier 2",), ("Tier 3",), (None,)], "tier string")
    out = features.lookup_map(df, "tier", {"Tier 1": 1.2, "Tier 2": 1.1}, "f")
    assert [r.f for r in out.collect()] == [1.2, 1.1, None, None]


def test_skew_join_equals_plain_join_on_hot_key(spark):
    rows = [(1 if i % 10 else 2 + i % 7, i) for i in range(2000)]
    left = spark.createDataFrame(rows, "k bigint, id bigint")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(0, 6)], "k bigint, name string")
    plain = left.join(right, "k").select("k", "id", "name")
    for limit in (1_000_000, 2):  # broadcast path, then the salted shuffle path
        salted = joins.skew_join(left, right, ["k"], buckets=8, hot_share=0.05, max_broadcast_rows=limit)
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_counts_merge_back(spark):
    df = spark.range(1000).withColumn("k", F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id") % 3))
    merged = {r.k: r["count"] for r in analytics.salted_count(df, "k", 10, merge=True).collect()}
    plain = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert merged == plain
    buckets = analytics.salted_count(df, "k", 10).collect()
    assert all(0 <= r.salt < 10 for r in buckets)


def test_cached_releases(spark):
    df = spark.range(100)
    with layout.cached(df) as c:
        assert c.storageLevel.useMemory or c.storageLevel.useDisk
        assert c.count() == 100
    assert not df.storageLevel.useMemory and not df.storageLevel.useDisk


def test_checkpoint_cuts_lineage(spark):
    saved = layout.checkpoint_table(spark.range(50).withColumn("x", F.col("id") * 2))
    assert saved.count() == 50
    plan = saved._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Range" not in plan


def test_checkpoint_computes_every_row_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return value

    layout.checkpoint_table(spark.range(50).repartition(3).withColumn("x", counted("id"))).count()
    assert seen.value == 50


def test_resize_partitions(spark):
    df = spark.range(0, 1000, numPartitions=4)
    assert layout.resize_partitions(df, 10).rdd.getNumPartitions() == 10
    assert layout.resize_partitions(df, 1, shuffle=False).rdd.getNumPartitions() == 1
    assert layout.resize_partitions(df, 10, shuffle=False).rdd.getNumPartitions() == 4


def test_dirty_csv_quarantine(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    # Made up for the test: a CSV file with malformed records.
    path.write_text("p,q\n1,2.5\nzz,3.5\n4\n5,6.5,7\n6,\n")
    good, bad = files.read_csv_quarantine(spark, str(path), schema=T.StructType.fromDDL("p int, q double"))
    assert sorted((r.p, r.q) for r in good.collect()) == [(1, 2.5), (6, None)]
    assert bad.count() == 3


def test_typed_and_inferred_csv_files(spark, tmp_path):
    path = tmp_path / "c.csv"
    # Made up for the test: a leading-zero number that inference reads as an integer.
    path.write_text("a,b\n007,x\n8,y\n")
    typed = files.read_csv_typed(spark, str(path), schema=T.StructType.fromDDL("a string, b string"))
    assert [r.a for r in typed.collect()] == ["007", "8"]
    inferred = files.read_csv_inferred(spark, str(path))
    assert dict(inferred.dtypes)["a"] == "int"


def test_lines_of_a_large_file_are_read_in_blocks(spark, tmp_path):
    texts = {1: [f"line {i}" + "x" * (i % 50) + "\r" * (i % 2) for i in range(3_000)], 2: ["a", "", "b", ""]}
    for i, said in texts.items():
        (tmp_path / f"file_id={i}").mkdir()
        (tmp_path / f"file_id={i}" / "part.txt").write_bytes("".join(f"{line}\n" for line in said).encode())
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = files.read_csv_lines(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.file_id, r.line_no, r.line) for r in rows) == [(i, n, line) for i, said in texts.items() for n, line in enumerate(said, 1)]
    assert len({r.task for r in rows if r.file_id == 1}) > 2


def test_schema_merge_and_conflict(spark, tmp_path):
    base = str(tmp_path / "gen")
    spark.createDataFrame([(1, "a")], "id int, k string").write.parquet(base)
    spark.createDataFrame([(2, 0.5)], "id int, x double").write.mode("append").parquet(base)
    merged = files.read_parquet_merged(spark, base)
    assert sorted(merged.columns) == ["id", "k", "x"] and merged.count() == 2
    spark.createDataFrame([(3,)], "id bigint").write.mode("append").parquet(base)
    with pytest.raises(Exception):
        files.read_parquet_merged(spark, base).collect()


def test_static_and_dynamic_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    only_a = spark.createDataFrame([(3, "a")], "id int, k string")
    static, dynamic = str(tmp_path / "s"), str(tmp_path / "d")
    for path, dyn in ((static, False), (dynamic, True)):
        files.write_partitioned(df, path, ["k"])
        files.write_partitioned(only_a, path, ["k"], dynamic=dyn)
    assert sorted(r.k for r in spark.read.parquet(static).collect()) == ["a"]
    assert sorted((r.id, r.k) for r in spark.read.parquet(dynamic).collect()) == [(2, "b"), (3, "a")]


def test_refuses_to_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "self")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        files.write_parquet(spark.read.parquet(path), path)


def test_compacted_write_caps_rows_per_file(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=20)
    path = str(tmp_path / "small")
    n = files.write_compacted(df, path, max_rows_per_file=300)
    parquet = list_files(spark, path, ".parquet")
    assert n == 4 and len(parquet) == 4
    sizes = [spark.read.parquet(p).count() for p in parquet]
    assert max(sizes) <= 300 and sum(sizes) == 1000


def test_pruned_read_uses_partition_filters(spark, tmp_path):
    path = str(tmp_path / "tiers")
    df = spark.createDataFrame([(1, "Tier 1"), (2, "Tier 2"), (3, "Tier 2")], "id int, tier string")
    files.write_partitioned(df, path, ["tier"])
    pruned = files.read_pruned(spark, path, F.col("tier") == "Tier 2")
    assert pruned.count() == 2
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tier" in plan


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "k string, v double")
    assert quality.null_profile(empty).count() == 2
    assert {r.violations for r in quality.rule_counts(empty, {"a": F.col("v") < 0}).collect()} == {0}
    assert ranking.rank_within(empty, ["k"], "v", "r").count() == 0
    assert analytics.share_of_total(empty, "v", "p").count() == 0
    assert cleaning.impute_by_key(empty, "v", "k").count() == 0


def test_validate_csv_file_schema(spark, tmp_path):
    # Made up for the test: files with a drifted header and a mistyped column, in keyed folders.
    for day, text in enumerate(["a,b,extra\n1,x,2.5\n2,y,3.5\n", "a,b,c\n1,2.5,z\n", "c,a\nz,1\n"]):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "v.csv").write_text(text)
    expected = T.StructType.fromDDL("a int, b double, c string")
    found = lambda path: {(r.column_name, r.status): r.files for r in files.validate_schema(spark, str(path), expected).collect()}
    assert found(tmp_path / "day=0" / "v.csv") == {("a", "ok"): 1, ("b", "type_mismatch"): 1, ("c", "missing"): 1, ("extra", "unexpected"): 1}
    assert found(tmp_path) == {("a", "ok"): 3, ("b", "type_mismatch"): 1, ("b", "ok"): 1, ("b", "missing"): 1, ("c", "missing"): 1, ("c", "ok"): 2, ("extra", "unexpected"): 1}


def test_small_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "k string, v double")
    assert analytics.summarize(df, {"t": F.sum("v")}).first().t == 9.0
    assert {r.k: r.m for r in analytics.group_mean(df, ["k"], "v", "m").collect()} == {"a": 2.0, None: 5.0}
    assert {r.k: r["count"] for r in analytics.group_count(df, ["k"]).collect()} == {"a": 2, None: 1}
    assert analytics.distinct_values(df, ["k"]).count() == 2
    assert quality.quality_check(df, {"neg": F.col("v") < 0}).first().violations == 0


def test_skew_join_salts_only_hot_keys(spark):
    rows = [(1 if i % 10 else 2 + i % 7, i) for i in range(2000)]
    left = spark.createDataFrame(rows, "k bigint, id bigint")
    hot = {r.k for r in joins.hot_keys(left, ["k"], 0.05).collect()}
    assert hot == {1}
    right = spark.createDataFrame([(k, f"r{k}") for k in range(0, 9)], "k bigint, name string")
    out = joins.skew_join(left, right, ["k"], buckets=8, hot_share=0.05, max_broadcast_rows=2)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and "Generate explode" in plan
    assert out.count() == left.count()


def test_partition_sizes_cover_all_rows(spark):
    df = spark.range(0, 1000, numPartitions=4)
    sizes = {r.partition: r.rows for r in layout.partition_sizes(layout.resize_partitions(df, 10)).collect()}
    assert len(sizes) == 10 and sum(sizes.values()) == 1000


def test_stratified_sample_with_per_stratum_fractions(spark):
    df = spark.range(20000).withColumn("k", F.when(F.col("id") % 4 == 0, None).otherwise(F.col("id") % 2))
    sample = analytics.stratified_sample(df, "k", {0: 0.5, 1: 0.0}, seed=3, null_fraction=1.0)
    kept = {r.k: r["count"] for r in sample.groupBy("k").count().collect()}
    assert kept.get(1, 0) == 0
    assert kept[None] == df.where(F.col("k").isNull()).count()
    n0 = df.where(F.col("k") == 0).count()
    assert abs(kept[0] - 0.5 * n0) <= 4 * (0.25 * n0) ** 0.5 + 1
    again = analytics.stratified_sample(df, "k", {0: 0.5, 1: 0.0}, seed=3, null_fraction=1.0)
    assert sample.exceptAll(again).count() == 0
