"""Properties over generated postings: partitioning never changes a result, counts add up."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagescope.functions.salary import salary_range
from wagescope.operators import benchmarking as bench
from wagescope.operators import salaries

PROFILE = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

posting = st.tuples(
    st.integers(1, 40),                                             # PostingID (repeats allowed)
    st.sampled_from(["Analyst", "Nurse", "analyst", " Nurse"]),     # JobTitle, case and blanks matter
    st.sampled_from(["Austin", "Reno"]),                            # Location
    st.sampled_from(["Tech", "Health", None, "Unknown", "nan"]),    # Industry
    st.sampled_from(["Yearly", "Hourly"]),                          # CompensationType
    st.integers(1, 700000),                                         # SalaryMid
    st.integers(0, 700),                                            # day offset of PostedDate
)


def _frame(spark, rows):
    start = datetime.date(2023, 1, 1)
    data = [(p, t, loc, ind, pay, mid, mid - 1, mid + 1, start + datetime.timedelta(days=d), "Mid")
            for p, t, loc, ind, pay, mid, d in rows]
    return spark.createDataFrame(data, "PostingID long, JobTitle string, Location string, Industry string, "
                                       "CompensationType string, SalaryMid long, SalaryMin long, "
                                       "SalaryMax long, PostedDate date, RoleLevel string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@PROFILE
@given(st.lists(posting, min_size=1, max_size=40))
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)
    spread = df.repartition(5, "Location")
    for query in (salaries.salary_by_industry, salaries.salary_by_role, salaries.salary_trends,
                  salaries.salary_summary, bench.market_stats):
        assert _rows(query(df)) == _rows(query(spread))


@PROFILE
@given(st.lists(posting, min_size=0, max_size=40))
def test_histogram_counts_add_up(spark, rows):
    df = _frame(spark, rows)
    counts = [r["count"] for r in salaries.salary_distribution(df).collect()]
    bounded = sum(1 for r in rows if 20000 <= r[5] <= 500000)
    assert len(counts) == 10 and sum(counts) == bounded


@PROFILE
@given(st.lists(posting, min_size=1, max_size=40),
       st.lists(st.tuples(st.sampled_from(["Analyst", "Nurse", "Pilot"]), st.sampled_from(["Austin", "Reno"]),
                          st.one_of(st.none(), st.integers(0, 800000))), min_size=1, max_size=10))
def test_offer_percentiles_are_brute_force_shares(spark, rows, offers):
    df = _frame(spark, rows)
    subs = spark.createDataFrame([(i, r, loc, s) for i, (r, loc, s) in enumerate(offers)],
                                 "offer_id long, role string, location string, salary_offer long")
    got = {r["offer_id"]: r["MarketPercentile"] for r in bench.benchmark_offer_submissions(subs, df).collect()}
    for i, (role, loc, salary) in enumerate(offers):
        market = [r[5] for r in rows if r[1] == role and r[2] == loc]
        if salary is None or not market:
            assert got[i] is None
        else:
            expected = 100.0 * sum(1 for m in market if m <= salary) / len(market)
            assert abs(got[i] - expected) < 1e-9 and 0.0 <= got[i] <= 100.0


@PROFILE
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 1e6))] * 3),
                min_size=1, max_size=20))
def test_salary_range_is_all_or_nothing(spark, triples):
    df = spark.createDataFrame(triples, "med double, low double, high double")
    smin, smid, smax = salary_range(F.col("med"), F.col("low"), F.col("high"))
    for lo, mid, hi in df.select(smin, smid, smax).collect():
        assert (lo is None) == (mid is None) == (hi is None)
        if mid is not None:
            assert lo >= 0 and mid >= 0 and hi >= 0


@PROFILE
@given(st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=60), st.integers(1, 6))
def test_dense_ranks_follow_code_point_order(spark, words, partitions):
    from wagescope.operators.features import dense_ranks
    values = spark.createDataFrame([(w,) for w in words], "value string").distinct()
    got = {r["value"]: r["code"] for r in dense_ranks(values, "value", "code", partitions).collect()}
    assert got == {w: i for i, w in enumerate(sorted(set(words)))}
