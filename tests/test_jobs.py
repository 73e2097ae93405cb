"""Jobs whose output has open choices (ties, salts, estimates, samples, models) are
checked against the laws they must satisfy, on the stored tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shelfline.plans import analytics, cleaning, consolidated, features, incremental, model, profiling, storage
from shelfline.schema import SALES_COLUMNS
from shelfline.sources.tables import sales
from tests.compare import assert_same_rows
from tests.conftest import duck


def _key(v):
    """Sort key for sales descending with NaN first and NULL last."""
    if v is None:
        return (2, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (0, 0.0)
    return (1, -v)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_row_numbers_follow_sales_order(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = analytics.outlet_type_row_number(spark, source).collect()
    assert len(rows) == sales(spark, source).count()
    groups = defaultdict(list)
    for r in rows:
        groups[r.outlet_type].append((r.rn, _key(r.sales)))
    for items in groups.values():
        items.sort()
        assert [rn for rn, _ in items] == list(range(1, len(items) + 1))
        keys = [k for _, k in items]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top5_matches_duckdb_positions(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = [(r.outlet_id, r.rn, r.sales) for r in analytics.outlet_top5_rows(spark, source).collect()]
    expected = duck(source).sql(
        "SELECT outlet_id, CAST(rn AS INTEGER), sales FROM (SELECT outlet_id, sales, row_number() OVER "
        "(PARTITION BY outlet_id ORDER BY sales DESC NULLS LAST) AS rn FROM outlet_sales) WHERE rn <= 5"
    ).fetchall()
    assert_same_rows(got, expected)


def test_salt_key_laws(spark, odd):
    df = features.add_salt_key(spark, odd)
    rows = df.collect()
    assert len(rows) == sales(spark, odd).count()
    by_row = defaultdict(set)
    for r in rows:
        if r.outlet_type is None:
            assert r.salt_key is None
        else:
            prefix, bucket = r.salt_key.rsplit("_", 1)
            assert prefix == r.outlet_type and bucket in {str(i) for i in range(10)}
        by_row[tuple(r)[:16]].add(r.salt_key)
    assert all(len(keys) == 1 for keys in by_row.values())
    assert df.drop("salt_key").exceptAll(sales(spark, odd)).count() == 0


def test_salted_counts_sum_to_group_sizes(spark, odd):
    salted = analytics.salted_outlet_type_counts(spark, odd).collect()
    totals = Counter()
    for r in salted:
        assert 0 <= r.salt <= 9
        totals[r.outlet_type] += r["count"]
    plain = {r.outlet_type: r["count"] for r in sales(spark, odd).groupBy("outlet_type").count().collect()}
    assert dict(totals) == plain


def test_dedup_keeps_one_input_row_per_key(spark, odd):
    out = cleaning.item_outlet_dedup(spark, odd)
    keys = [(r.item_id, r.outlet_id) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert len(keys) == sales(spark, odd).select("item_id", "outlet_id").distinct().count()
    assert out.exceptAll(sales(spark, odd)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    source = request.getfixturevalue(folder)
    values = defaultdict(list)
    for r in sales(spark, source).select("outlet_type", "sales").collect():
        if r.sales is not None and not math.isnan(r.sales):
            values[r.outlet_type].append(r.sales)
    for r in analytics.approx_sales_quantiles(spark, source).collect():
        vals = sorted(values.get(r.outlet_type, []))
        assert r.rows == len(vals)
        for q, got in ((0.5, r.sales_p50), (0.9, r.sales_p90)):
            if not vals:
                assert got is None
                continue
            target = math.ceil(q * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(vals)


def test_distinct_items_within_five_percent(spark, sf001):
    exact = {
        r.outlet_id: r.n
        for r in sales(spark, sf001).groupBy("outlet_id").agg(F.count_distinct("item_id").alias("n")).collect()
    }
    for r in analytics.approx_distinct_items_per_outlet(spark, sf001).collect():
        assert abs(r.approx_items - exact[r.outlet_id]) <= round(0.05 * exact[r.outlet_id])


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    a = analytics.stratified_sample_by_outlet_type(spark, sf001)
    b = analytics.stratified_sample_by_outlet_type(spark, sf001)
    assert_same_rows(a.collect(), b.collect())
    assert a.exceptAll(sales(spark, sf001)).count() == 0
    sizes = {r.outlet_type: r["count"] for r in sales(spark, sf001).groupBy("outlet_type").count().collect()}
    kept = {r.outlet_type: r["count"] for r in a.groupBy("outlet_type").count().collect()}
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_stratified_sample_does_not_depend_on_splits(spark, sf001):
    whole = analytics.stratified_sample_by_outlet_type(spark, sf001).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        assert_same_rows(analytics.stratified_sample_by_outlet_type(spark, sf001).collect(), whole)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_regression_beats_baseline(spark, sf001):
    scored = model.sales_regression_model(spark, sf001)
    rows = scored.collect()
    assert all(r.predicted_sales is not None for r in rows)
    test_rows = (
        sales(spark, sf001)
        .where((F.col("week_start") >= "2024-07-01") & F.col("sales").isNotNull() & ~F.isnan("sales"))
        .count()
    )
    assert len(rows) == test_rows
    assert model.baseline_rmse_ratio(spark, sf001, scored) <= 0.9


def test_consolidated_job(spark, odd, tmp_path):
    out = consolidated.sales_consolidated_job(spark, odd, target=str(tmp_path / "job"))
    metrics = out.job_metrics.get()
    src = sales(spark, odd)
    assert out.columns == SALES_COLUMNS + ["outlet_age", "salt_key", "rank", "location_factor"]
    joined = src.where(F.col("item_type").isNotNull())
    assert metrics["invalid_mrp"] == src.where(F.col("mrp") <= 0).count()
    assert metrics["tier2_rows"] == joined.where(F.col("location_tier") == "Tier 2").count()
    assert metrics["zero_visibility"] == joined.where(F.col("visibility") == 0).count()
    rows = out.collect()
    assert len(rows) == joined.count()
    factor = {"Tier 1": 1.2, "Tier 2": 1.1}
    groups = defaultdict(list)
    for r in rows:
        assert r.location_factor == factor.get(r.location_tier)
        assert r.outlet_age == (None if r.opened_year is None else 2026 - r.opened_year)
        groups[r.outlet_type].append((r.rank, _key(r.sales)))
    for items in groups.values():
        items.sort()
        assert [x for x, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k in items] == sorted(k for _, k in items)
    again = consolidated.sales_consolidated_job(spark, odd, target=str(tmp_path / "job2")).collect()
    assert_same_rows(again, rows)


def test_publishing_the_consolidated_job_needs_no_shuffle(spark, sf0001, tmp_path, monkeypatch):
    write, shuffled = consolidated.files.write_partitioned, []

    def watched(df, path, by, dynamic=False, rebalance=True):
        shuffled.append(rebalance or "Exchange" in df._jdf.queryExecution().executedPlan().toString())
        write(df, path, by, dynamic, rebalance)

    monkeypatch.setattr(consolidated.files, "write_partitioned", watched)
    assert consolidated.sales_consolidated_job(spark, sf0001, target=str(tmp_path / "job")).count() > 0
    assert shuffled == [False]


def test_upsert_is_idempotent(spark, odd, tmp_path):
    target = str(tmp_path / "latest")
    first = incremental.latest_report_upsert(spark, odd, target=target).collect()
    again = incremental.latest_report_upsert(spark, odd, target=target).collect()
    assert_same_rows(again, first)


def test_incremental_resume_after_half_written_batch(spark, sf0001, tmp_path):
    target = str(tmp_path / "inc")
    df = sales(spark, sf0001)
    assert incremental.incremental_load(spark, df, target, max_batches=1) == 1
    log = incremental.LoadLog(spark, target)
    # A stopped run: rows of further loads are written but never committed.
    incremental.staged_batches(spark, df, f"{log.data}/run-stopped", "quarter")
    assert log.read(df.schema).count() < df.count()
    incremental.incremental_load(spark, df, target)
    assert_same_rows(log.read(df.schema).select(*df.columns).collect(), df.collect())


def test_zero_visibility_metric(spark, odd):
    out = profiling.zero_visibility_observed(spark, odd)
    out.limit(5).collect()  # a partial first action changes nothing
    assert out.count() == sales(spark, odd).count()
    assert out.job_metrics.get()["zero_visibility"] == sales(spark, odd).where(F.col("visibility") == 0).count()


def test_partition_resize_reports_count(spark, sf0001):
    assert storage.partition_resize(spark, sf0001).job_metrics.get()["partitions"] == 10
    assert storage.partition_resize(spark, sf0001, n=1, shuffle=False).job_metrics.get()["partitions"] == 1


def test_dynamic_overwrite_leaves_other_weeks_alone(spark, sf0001, tmp_path):
    import datetime as dt

    from shelfline.workspace import list_files

    df = sales(spark, sf0001)
    target = str(tmp_path / "weeks")
    cutoff = dt.datetime(2024, 7, 1)
    storage.write_arrived_weeks(df, target, cutoff)
    before = set(list_files(spark, target, ".parquet"))
    touched = {
        str(r.week_start)
        for r in df.where(F.col("reported_at") >= F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
        .select("week_start").distinct().collect()
    }
    storage.rewrite_touched_weeks(df, target, cutoff)
    after = set(list_files(spark, target, ".parquet"))

    def week(path):
        return path.split("week_start=")[1].split("/")[0]

    untouched_before = {p for p in before if week(p) not in touched}
    assert untouched_before and untouched_before <= after
    assert all(p not in before for p in after if week(p) in touched)
    back = spark.read.schema(df.schema).parquet(target).select(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_compacted_write_uses_the_fewest_files(spark, sf001, tmp_path):
    from shelfline.workspace import list_files

    target = str(tmp_path / "compact")
    out = storage.compacted_parquet_write(spark, sf001, target=target)
    assert out.count() == sales(spark, sf001).count()
    assert len(list_files(spark, target, ".parquet")) == 1


def test_checkpointed_count_reads_the_checkpoint(spark, sf0001):
    df = storage.checkpointed_sales_count(spark, sf0001)
    read = df.inputFiles()
    assert read and all("/checkpoint-" in path for path in read)
    assert df.first().rows == sales(spark, sf0001).count()


def test_cached_counts_release_the_cache(spark, sf0001):
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    rows = analytics.cached_item_type_counts(spark, sf0001).collect()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
    assert sum(r["count"] for r in rows) == sales(spark, sf0001).count()


def test_incremental_records_every_committed_load(spark, sf0001, tmp_path):
    target = str(tmp_path / "inc_loads")
    df = sales(spark, sf0001)
    incremental.incremental_load(spark, df, target)
    log = incremental.LoadLog(spark, target)
    recorded = {r.load_id for r in log.read(df.schema).select("load_id").distinct().collect()}
    assert recorded == {r.load_id for r in df.select("load_id").distinct().collect()}
    assert incremental.incremental_load(spark, df, target) == 0


def test_incremental_load_takes_new_loads_of_a_committed_period(spark, sf0001, tmp_path):
    target = str(tmp_path / "inc_late")
    df = sales(spark, sf0001)
    incremental.incremental_load(spark, df.where(F.col("load_id") % 2 == 0), target, "year")
    assert incremental.incremental_load(spark, df, target, "year") > 0
    assert_same_rows(incremental.LoadLog(spark, target).read(df.schema).select(*df.columns).collect(), df.collect())
