"""Streaming and incremental jobs: equal to their batch counterparts, safe to restart and replay."""

import datetime
import os

from pyspark.sql import functions as F

from wagescope.operators import benchmarking as bench
from wagescope.operators import salaries
from wagescope.plans import inputs
from wagescope.sources import raw as rawsrc
from wagescope.streaming import curation as stream_curation
from wagescope.streaming import offers as stream_offers
from wagescope.streaming import trends as stream_trends
from wagescope.streaming import upsert
from compare import rows_of
from helpers import raw_postings


def _same(a, b):
    return rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_stream_curation_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = stream_curation.stream_curate_postings(spark, sf001, out, ckpt)
    assert _same(first, inputs.postings(spark, sf001))
    again = stream_curation.stream_curate_postings(spark, sf001, out, ckpt)   # restart: nothing new
    assert again.count() == first.count()


def test_stream_trends_equal_batch_trends(spark, sf001, tmp_path):
    got = stream_trends.stream_salary_trends(spark, sf001, str(tmp_path / "c"), str(tmp_path / "k"))
    assert _same(got, salaries.salary_trends(inputs.postings(spark, sf001)))
    rerun = stream_trends.stream_salary_trends(spark, sf001, str(tmp_path / "c"), str(tmp_path / "k"))
    assert _same(rerun, got)


def test_stream_offers_equal_batch(spark, sf001, tmp_path):
    got = stream_offers.stream_offer_benchmarks(spark, sf001, str(tmp_path / "o"), str(tmp_path / "k"))
    batch = bench.benchmark_offer_submissions(rawsrc.read_table(spark, sf001, "offer_submissions"),
                                              inputs.postings(spark, sf001))
    assert _same(got, batch)
    rerun = stream_offers.stream_offer_benchmarks(spark, sf001, str(tmp_path / "o"), str(tmp_path / "k"))
    assert rerun.count() == got.count() == rerun.select("offer_id").distinct().count()


def _versions(spark):
    """Made-up advert versions for the tests: newer pay, a lost salary, an exact repeat, no id."""
    t0 = datetime.datetime(2024, 1, 1)
    day = datetime.timedelta(days=1)
    return raw_postings(spark, [
        dict(job_id=1, title="Analyst", med_salary=50000.0, ingested_at=t0),
        dict(job_id=1, title="Analyst", med_salary=55000.0, ingested_at=t0 + day),       # newer pay
        dict(job_id=2, title="Nurse", med_salary=40.0, compensation_type="HOURLY", ingested_at=t0),
        dict(job_id=2, title="Nurse", med_salary=None, ingested_at=t0 + day),            # lost its salary
        dict(job_id=3, title="Driver", med_salary=30000.0, ingested_at=t0),
        dict(job_id=3, title="Driver", med_salary=30000.0, ingested_at=t0),              # exact repeat
        dict(job_id=None, title="No id", med_salary=1000.0, ingested_at=t0),
    ])


def _table_after(spark, landed, batches, path):
    companies = spark.createDataFrame([], "company_id long, name string, city string, state string, "
                                          "country string, employee_count long")
    primary = spark.createDataFrame([], "job_id long, industry_id long, Industry string")
    table = upsert.PostingsTable(spark, path)
    for batch_id, rows in enumerate(batches):
        upsert.merge_batch(table, landed.where(F.col("_row").isin(rows)), batch_id, companies, primary,
                           os.path.join(path, "rejected"))
    return table


def test_upsert_keeps_latest_version_whatever_the_batches(spark, tmp_path):
    landed = _versions(spark).cache()
    splits = [[[0, 1, 2, 3, 4, 5, 6]], [[1, 3], [0, 2, 4], [5, 6]], [[6], [5, 4], [3, 2, 1, 0]]]
    results = []
    for i, batches in enumerate(splits):
        table = _table_after(spark, landed, batches, str(tmp_path / f"t{i}"))
        results.append(sorted((r["PostingID"], r["SalaryMid"]) for r in table.read().collect()))
    assert results[0] == [(1, 55000), (3, 30000)]          # job 2's latest version has no salary
    assert results[1] == results[0] and results[2] == results[0]


def test_upsert_replayed_batch_changes_nothing(spark, tmp_path):
    landed = _versions(spark)
    path = str(tmp_path / "t")
    table = _table_after(spark, landed, [[0, 2], [1, 3]], path)
    before = sorted(tuple(r) for r in table.read().collect())
    companies = spark.createDataFrame([], "company_id long, name string, city string, state string, "
                                          "country string, employee_count long")
    primary = spark.createDataFrame([], "job_id long, industry_id long, Industry string")
    assert not upsert.merge_batch(table, landed.where("_row IN (1, 3)"), 1, companies, primary)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    assert len(table.commits()) == 2
    rejected = spark.read.parquet(os.path.join(path, "rejected"))
    assert rejected.count() == 0


def test_upsert_stream_over_raw_table(spark, sf001, tmp_path):
    got = upsert.upsert_postings(spark, sf001, str(tmp_path / "t"), str(tmp_path / "k"))
    assert got.count() == got.select("PostingID").distinct().count()
    raw = inputs.landed_postings(spark, sf001)
    assert got.count() <= raw.where(F.col("job_id").isNotNull()).select("job_id").distinct().count()


def _arrivals_folder(spark, sf001, tmp_path, files=4):
    """A copy of the raw tables whose adverts are split into several files (one per arrival)."""
    folder = tmp_path / "raw"
    for name in ("companies", "job_industries", "industry_map", "job_skills", "skill_map", "offer_submissions"):
        rawsrc.read_table(spark, sf001, name).write.parquet(str(folder / f"{name}.parquet"))
    adverts = rawsrc.read_table(spark, sf001, "job_postings").withColumn(
        "_part", F.pmod(F.xxhash64("job_id", "ingested_at", "title"), F.lit(files)))
    paths = []
    for part in range(files):
        path = str(tmp_path / f"arrival{part}")
        adverts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return str(folder), paths


def _deliver(paths, target):
    import shutil
    os.makedirs(target, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(path, name), os.path.join(target, f"{os.path.basename(path)}-{name}"))


def test_upsert_stream_resumes_across_arrivals(spark, sf001, tmp_path):
    folder, paths = _arrivals_folder(spark, sf001, tmp_path)
    target = os.path.join(folder, "job_postings.parquet")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _deliver(paths[:2], target)
    upsert.run_upsert_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    first = upsert.PostingsTable(spark, table)
    assert len(first.commits()) == 2
    _deliver(paths[2:], target)
    upsert.run_upsert_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    resumed = upsert.PostingsTable(spark, table)
    assert len(resumed.commits()) == 4
    once = upsert.upsert_postings(spark, folder, str(tmp_path / "once"), str(tmp_path / "ckpt_once"))
    assert _same(resumed.read(), once)
    landed = inputs.landed_postings(spark, sf001).where(F.col("job_id").isNotNull())
    assert resumed.read().count() <= landed.select("job_id").distinct().count()


def test_curation_stream_resumes_across_arrivals(spark, sf001, tmp_path):
    folder, paths = _arrivals_folder(spark, sf001, tmp_path, files=3)
    target = os.path.join(folder, "job_postings.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(paths[:1], target)
    stream_curation.run_curation_stream(spark, folder, out, ckpt, max_files_per_trigger=1)
    _deliver(paths[1:], target)
    stream_curation.run_curation_stream(spark, folder, out, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(out).where(F.col("PostingID") > 1000000).drop("_row", "industry_id")
    expected = inputs.postings(spark, sf001).where(F.col("PostingID") > 1000000)
    assert _same(got.select(expected.columns), expected)
    trends = stream_trends.stream_salary_trends(spark, folder, str(tmp_path / "c"), str(tmp_path / "k"))
    assert _same(trends, salaries.salary_trends(inputs.postings(spark, sf001)))


def test_upsert_compaction_keeps_the_same_table(spark, tmp_path):
    landed = _versions(spark).cache()
    companies = spark.createDataFrame([], "company_id long, name string, city string, state string, "
                                          "country string, employee_count long")
    primary = spark.createDataFrame([], "job_id long, industry_id long, Industry string")
    table = upsert.PostingsTable(spark, str(tmp_path / "t"))
    for batch_id, rows in enumerate([[1, 3], [0, 2]]):
        upsert.merge_batch(table, landed.where(F.col("_row").isin(rows)), batch_id, companies, primary)
    assert table.pending() == 2 and table.compact() == 1 and table.pending() == 0
    for batch_id, rows in enumerate([[4], [5, 6]], start=2):
        upsert.merge_batch(table, landed.where(F.col("_row").isin(rows)), batch_id, companies, primary)
    got = sorted((r["PostingID"], r["SalaryMid"]) for r in table.read().collect())
    assert got == [(1, 55000), (3, 30000)] and table.pending() == 2
    assert table.compact() == 3
    assert sorted((r["PostingID"], r["SalaryMid"]) for r in table.read().collect()) == got


def test_upsert_any_batches_any_order(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    landed = _versions(spark).cache()
    expected = [(1, 55000), (3, 30000)]
    runs = iter(range(1000))

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.permutations(list(range(7))), st.lists(st.integers(0, 2), min_size=7, max_size=7))
    def check(order, groups):
        batches = [[row for row, g in zip(order, groups) if g == k] for k in range(3)]
        batches = [b for b in batches if b]
        table = _table_after(spark, landed, batches, str(tmp_path / f"run{next(runs)}"))
        assert sorted((r["PostingID"], r["SalaryMid"]) for r in table.read().collect()) == expected

    check()


def _half(spark, sf001, tmp_path, part):
    """The raw tables with every second advert and offer, as folders."""
    folder = tmp_path / f"half{part}"
    for name in ("companies", "job_industries", "industry_map", "job_skills", "skill_map"):
        rawsrc.read_table(spark, sf001, name).write.parquet(str(folder / f"{name}.parquet"))
    for name, key in (("job_postings", "job_id"), ("offer_submissions", "offer_id")):
        (rawsrc.read_table(spark, sf001, name).where(F.pmod(F.coalesce(key, F.lit(0)), F.lit(2)) == part)
         .write.parquet(str(folder / f"{name}.parquet")))
    return str(folder)


def test_two_sources_merge_into_one_table(spark, sf001, tmp_path):
    halves = [_half(spark, sf001, tmp_path, part) for part in (0, 1)]
    for part, folder in enumerate(halves):
        upsert.run_upsert_stream(spark, folder, str(tmp_path / "table"), str(tmp_path / f"ckpt{part}"))
    both = upsert.PostingsTable(spark, str(tmp_path / "table")).read()
    once = upsert.upsert_postings(spark, sf001, str(tmp_path / "once"), str(tmp_path / "ckpt_once"))
    ids = lambda df: sorted(r[0] for r in df.select("PostingID").collect())
    assert ids(both) == ids(once)


def test_new_checkpoint_loses_and_repeats_nothing(spark, sf001, tmp_path):
    halves = [_half(spark, sf001, tmp_path, part) for part in (0, 1)]
    results = [stream_offers.stream_offer_benchmarks(spark, folder, str(tmp_path / "offers"), str(tmp_path / f"offer_ckpt{k}"))
               for k, folder in enumerate([*halves, halves[1]])]
    expected = rawsrc.read_table(spark, sf001, "offer_submissions").select("offer_id")
    got = results[-1].select("offer_id")
    assert sorted(r[0] for r in got.collect()) == sorted(
        r[0] for r in stream_offers.stream_offer_benchmarks(spark, sf001, str(tmp_path / "all"), str(tmp_path / "all_ckpt"))
        .select("offer_id").collect())
    assert got.count() <= expected.count()


def test_folder_table_given_by_uri(spark, sf001, tmp_path):
    folder = _half(spark, sf001, tmp_path, 0)
    by_path = stream_curation.stream_curate_postings(spark, folder, str(tmp_path / "a"), str(tmp_path / "ka"))
    by_uri = stream_curation.stream_curate_postings(spark, f"file://{folder}", str(tmp_path / "b"), str(tmp_path / "kb"))
    assert by_path.count() == by_uri.count() > 0


def test_job_folder_of_a_uri_does_not_depend_on_the_current_folder(tmp_path, monkeypatch):
    from wagescope.session import data_key
    before = data_key("s3://bucket/raw"), data_key("raw")
    monkeypatch.chdir(tmp_path)
    assert data_key("s3://bucket/raw") == before[0] and data_key("raw") != before[1]
