"""Pay history, salary records, running totals and CSV exports on hand-made rows (all content is made up)."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.functions.attributes import parse_written_date
from wagescope.operators import benchmarking, history, salary_records
from wagescope.operators.curation import curate_postings_ordered
from wagescope.operators.running import running_totals
from wagescope.session import checkpoint_source
from wagescope.sources.raw_csv import read_exports_csv
from helpers import raw_postings, table

DAY = lambda n: datetime.datetime(2024, 1, n)


def test_pay_that_returns_starts_a_new_period(spark):
    rows = [dict(job_id=1, med_salary=50.0, ingested_at=DAY(3)), dict(job_id=1, med_salary=40.0, ingested_at=DAY(1)),
            dict(job_id=1, med_salary=40.0, ingested_at=DAY(2), title="new title"), dict(job_id=1, med_salary=40.0, ingested_at=DAY(4)),
            dict(job_id=2, ingested_at=DAY(1)), dict(job_id=2, min_salary=-1.0, ingested_at=DAY(5)), dict(job_id=None, med_salary=9.0),
            dict(job_id=3, med_salary=1.0, ingested_at=DAY(1)), dict(job_id=3, med_salary=2.0, ingested_at=DAY(1))]
    got = sorted((r["job_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["SalaryMid"]) for r in history.pay_periods(raw_postings(spark, rows)).collect())
    assert got == [(1, 1, 3, 40), (1, 3, 4, 50), (1, 4, None, 40), (2, 1, None, None), (3, 1, None, 2)]


def test_reconciliation_equals_all_pairs(spark):
    """One job has thousands of adverts and records; pairs are only built here, for the comparison."""
    rng = random.Random(2)
    periods = {"HOURLY": 2080, "weekly": 52, "BIWEEKLY": 26, "MONTHLY": 12, "YEARLY": 1, None: 1}
    amount = lambda: rng.choice([None, 0.0, -1.0, 100.0, 101.0, 99.0, float(rng.randrange(90, 110)), round(rng.uniform(90, 110), 2)])
    adverts = {(rng.choice(list(periods)), amount(), amount(), amount()) for _ in range(2500)}
    records = [(rng.choice(list(periods)), amount(), amount(), amount()) for _ in range(2000)]
    raw = raw_postings(spark, [dict(job_id=7, compensation_type=p, min_salary=a, med_salary=b, max_salary=c) for p, a, b, c in [*adverts, *list(adverts)[:50]]]
                       + [dict(job_id=8, med_salary=5.0), dict(job_id=None, med_salary=5.0)])
    salaries = table(spark, schemas.RAW_TABLES["job_salaries"], [
        tuple({"salary_id": k, "job_id": 7, "pay_period": p, "min_salary": a, "med_salary": b, "max_salary": c}.get(f, None)
              for f in schemas.RAW_TABLES["job_salaries"].fieldNames()) for k, (p, a, b, c) in enumerate(records)])
    expected = Counter()
    for p, *pay in adverts:
        for q, *record in records:
            f, g = periods[p], periods[q]
            expected["period"] += f != g
            for name, a, r in zip(("min", "med", "max"), pay, record):
                if a and r and a > 0 and r > 0:
                    a, r = round(a * f * 100), round(r * g * 100)  # whole cents, so that exactly 1% is no more than 1%
                    expected[name] += 100 * abs(a - r) > r
    got = {r["job_id"]: r for r in salary_records.reconcile(raw, salaries).collect()}
    assert (got[7]["adverts"], got[7]["records"], got[8]["adverts"], got[8]["records"]) == (len(adverts), len(records), 1, 0)
    assert {k: got[7][f"{k}_disagreements"] for k in ("period", "min", "med", "max")} == expected and set(got) == {7, 8}


def test_running_totals_over_several_tasks(spark):
    """One group is spread over many ranges, and each task reads only a part of it."""
    rng = random.Random(3)
    weights = {("one", v): rng.randrange(5) for v in range(3000)} | {("two", v): 1 for v in range(5)}
    values = spark.createDataFrame([(g, v, w) for (g, v), w in weights.items()], "g string, v long, w long")
    got = running_totals(values, ["g"], "v", "w").collect()
    assert len(got) == len(weights)
    so_far = Counter()
    for r in sorted(got):
        so_far[r["g"]] += weights[r["g"], r["v"]]
        assert r["at_most"] == so_far[r["g"]]
    assert {(r["g"], r["total"]) for r in got} == set(so_far.items())


def test_percentiles_of_repeated_postings(spark):
    rows = [(1, "Mid", 10), (1, "Mid", 10), (2, "Mid", 30), (3, "Senior", 20)]
    df = spark.createDataFrame(rows, "PostingID long, RoleLevel string, SalaryMid_Normalized long")
    got = sorted(tuple(r) for r in benchmarking.posting_pay_percentiles(df).collect())
    assert got == [(1, "Mid", 10, 50.0, pytest.approx(200 / 3))] * 2 + [(2, "Mid", 30, 100.0, 100.0), (3, "Senior", 20, 75.0, 100.0)]


def test_exports_with_different_headers(spark, tmp_path):
    """Neither the order of exports nor that of their columns matters."""
    text = 'a "quoted", line\n  and another '
    (tmp_path / "one").mkdir()
    (tmp_path / "one/a.csv").write_text('title,job_id,city,location,company_id,med_salary\n"{}",1,Oslo,"Rome, IT",5,10\nnan,,,Rome,5,10\n,3,,,5,10\n'.format(text.replace('"', '""')))
    (tmp_path / "two").mkdir()
    (tmp_path / "two/b.csv").write_text("med_salary,employer_id,City,jobId,job_title\n10,5,Lima,4,x\n10,6,Lima,,y\n")
    companies = table(spark, schemas.RAW_TABLES["companies"], [
        tuple({"company_id": 5, "name": "Acme", "city": "Bonn"}.get(f) for f in schemas.RAW_TABLES["companies"].fieldNames())])
    results = []
    for order in (["one", "two"], ["two", "one"]):
        raw = read_exports_csv(spark, [str(tmp_path / name) for name in order])
        results.append(sorted(tuple(r) for r in curate_postings_ordered(raw, companies, None).select("PostingID", "JobTitle", "Location", "City").collect()))
    assert results[0] == results[1] == [(1, text, "Oslo", "Oslo"), (2, "Acme", "Rome", "Rome"), (2, "y", "Lima", "Lima"), (3, "Acme", "Bonn", "Bonn"), (4, "x", "Bonn", "Bonn")]


def test_dates_followed_by_a_line_break_do_not_parse(spark):
    texts = ["2024-01-05", "2024-01-05\n", "01/05/2024", "01/05/2024\n", "2024-01-05T10:00Z\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_written_date(F.col("t")).alias("d")).collect()
    assert [r["d"] is not None for r in got] == [True, False, True, False, False]


def test_half_written_source_id_is_replaced(spark, tmp_path):
    (tmp_path / "source_id").mkdir()
    first = checkpoint_source(spark, str(tmp_path))
    assert first and checkpoint_source(spark, str(tmp_path)) == first
