"""Employers' pay, vacancies, title spellings and repaired pay on hand-made rows (all content is made up)."""

import datetime
import random
import statistics

import pytest

from wagescope.operators import employers, pay_repair, predictions, titles, vacancies
from helpers import golden_postings, golden_predictions, raw_postings

DAY = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(days=n)


def test_pay_position_equals_all_pairs(spark):
    """One market spans many blocks of places, one employer has most of its postings, and many salaries are equal."""
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), "Cook", "Oslo", rng.choice([0, 500, rng.randrange(3000)])) for _ in range(4000)]
    rows += [(2, "Cook", "Rome", 10), (4, "Cook", "Bonn", 10), (5, "Baker", "Rome", 7), (None, "Baker", "Rome", 0)]
    df = spark.createDataFrame([(c, f"Employer {c}", t, p, s) for c, t, p, s in rows],
                               "company_id long, Company string, JobTitle string, Location string, SalaryMid_Normalized long")
    expected = {}
    for company in (1, 2, 3, 4, 5):
        own, gaps = [r for r in rows if r[0] == company], []
        middles = {}
        for _, title, place, pay in own:
            if (title, place) not in middles:
                others = [r[3] for r in rows if r[1:3] == (title, place) and r[0] != company]
                middles[title, place] = statistics.median(others) if others else 0
            if middles[title, place] > 0:
                gaps.append(100 * (pay - middles[title, place]) / middles[title, place])
        expected[company] = (len(own), len(gaps), pytest.approx(statistics.median(gaps)) if gaps else None)
    got = {r["company_id"]: r for r in employers.employer_pay_position(df).collect()}
    assert {c: (r["postings"], r["compared"], r["GapPct"]) for c, r in got.items()} == expected
    assert got[4]["Category"] is None and got[5]["Category"] is None and got[1]["Company"] == "Employer 1"
    assert employers.employer_pay_position(df.limit(0)).collect() == []


def test_vacancies_end_after_a_long_gap(spark):
    rows = [(5, 1, "Cook", 0), (4, 1, "Cook", 30), (3, 1, "Cook", 60), (2, 1, "Cook", 91), (9, 1, "Baker", 0), (7, None, "Cook", 0), (8, None, "Cook", 0),
            (9, 2, "Cook", 5), (6, 1, "Baker", 0)]
    df = spark.createDataFrame([(p, c, t, "Oslo", DAY(d), i) for i, (p, c, t, d) in enumerate(rows)],
                               "PostingID long, company_id long, JobTitle string, Location string, PostedDate date, _row long")
    adverts = vacancies.vacancy_adverts(df)
    assert {r["PostingID"]: r["vacancy_id"] for r in adverts.collect()} == {5: 3, 4: 3, 3: 3, 2: 2, 9: 6, 6: 6, 7: 7, 8: 8}
    got = {r["vacancy_id"]: (r["company_id"], r["first_posted"], r["last_posted"], r["adverts"]) for r in vacancies.vacancies(adverts).collect()}
    assert got[3] == (1, DAY(0), DAY(60), 3) and got[7] == (None, DAY(0), DAY(0), 1) and sum(v[3] for v in got.values()) == 8


def test_title_spellings(spark):
    column = lambda *values: spark.createDataFrame([(v,) for v in values], "title string")
    found = titles.title_dictionary(
        postings=column("Head  Chef", "Head  Chef", "head chef", "Café", None, "ÉCOLE"),
        offers=column(" HEAD \n chef　", "Cafe"), requests=column("école", "head chef", "head chef", ""))
    got = {r["spelling"]: tuple(r)[1:] for r in found.collect()}
    assert got == {"Head  Chef": ("Head  Chef", 2, 0, 0), "head chef": ("Head  Chef", 1, 0, 2), " HEAD \n chef　": ("Head  Chef", 0, 1, 0),
                   "Café": ("Café", 1, 0, 0), "Cafe": ("Cafe", 0, 1, 0), "ÉCOLE": ("ÉCOLE", 1, 0, 0), "école": ("ÉCOLE", 0, 0, 1), "": ("", 0, 0, 1)}


def test_repaired_pay(spark):
    cases = [(50000.0, None, 50000, 50000, "none"), (10.0, "hourly", 20800, 20800, "none"), (4000.0, "Monthly", 48000, 48000, "none"),
             (10.0, None, 10, 10000, "thousands"), (500.0, "YEARLY", 500, 500000, "thousands"), (9.0, None, 9, None, "unresolved"),
             (500001.0, None, 500001, None, "unresolved"), (1000000.0, None, 1000000, 10000, "hundredfold"), (1000.0, "WEEKLY", 52000, 52000, "none"),
             (2500.0, "HOURLY", 5200000, 52000, "hundredfold")]
    raw = raw_postings(spark, [dict(job_id=i, med_salary=c[0], compensation_type=c[1]) for i, c in enumerate(cases)] + [dict(job_id=99)])
    got = [tuple(r)[2:] for r in pay_repair.repair_yearly_pay(raw).orderBy("_row").collect()]
    assert got == [c[2:] for c in cases]


def test_accuracy_of_every_industry(spark):
    got = {r["Industry"]: r for r in predictions.industry_accuracy(golden_predictions(spark), golden_postings(spark)).collect()}
    assert {k: (r["mae"], r["count"]) for k, r in got.items()} == {"Tech": (10000, 3), "Health": (10000, 2)}
    assert got["Health"]["r2"] == pytest.approx(1 - 2e8 / (2 * 18800 ** 2))
    assert predictions.prediction_residuals(golden_predictions(spark), golden_postings(spark), n=None).count() == 5
