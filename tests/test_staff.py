import csv
import datetime as dt

import pytest

from tablewright.plans import staff as s
from tests.oracle import assert_matches

CASES = [
    (s.department_gender_salary_pivot_job, s.DEPARTMENT_GENDER_SALARY_PIVOT_SQL),
    (s.distinct_staff_rows_job, s.DISTINCT_STAFF_ROWS_SQL),
    (s.staff_earning_more_than_manager_job, s.STAFF_EARNING_MORE_THAN_MANAGER_SQL),
    (s.top_paid_per_department_job, s.TOP_PAID_PER_DEPARTMENT_SQL),
    (s.staff_above_department_average_job, s.STAFF_ABOVE_DEPARTMENT_AVERAGE_SQL),
    (s.staff_gender_counts_by_department_job, s.STAFF_GENDER_COUNTS_BY_DEPARTMENT_SQL),
    (s.mean_salary_by_department_job, s.MEAN_SALARY_BY_DEPARTMENT_SQL),
    (s.staff_salary_rank_in_department_job, s.STAFF_SALARY_RANK_IN_DEPARTMENT_SQL),
    (s.payslip_monthly_totals_job, s.PAYSLIP_MONTHLY_TOTALS_SQL),
    (s.payslips_with_department_job, s.PAYSLIPS_WITH_DEPARTMENT_SQL),
    (s.staff_not_null_validation_job, s.STAFF_NOT_NULL_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _python_parse(line: str):
    """Brute-force reading of one roster line with the csv module."""
    fields = next(csv.reader([line]))
    def long_or_bad(t, trim=False, bits=63):
        t = t.strip(" ") if trim else t
        if t == "":
            return None, False
        body = t[1:] if t[:1] in "+-" else t
        if not body.isdigit() or not body.isascii():
            return None, True
        v = int(t)
        if not -(1 << bits) <= v < (1 << bits):
            return None, True
        return v, False
    def date_or_bad(t):
        if t == "":
            return None, False
        try:
            d, m, y = t.split(".")
            assert len(d) == 2 and len(m) == 2 and len(y) == 4
            return dt.date(int(y), int(m), int(d)), False
        except Exception:
            return None, True
    def get(i):
        return fields[i] if i < len(fields) else None

    i_v, i_b = long_or_bad(get(0)) if get(0) is not None else (None, False)
    d_v, d_b = date_or_bad(get(2)) if get(2) is not None else (None, False)
    s_v, s_b = long_or_bad(get(3), trim=True, bits=31) if get(3) is not None else (None, False)
    bad = len(fields) != 4 or i_b or d_b or s_b
    return (i_v, get(1), d_v, s_v), bad


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_roster_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    perm = s.roster_csv_permissive_job(spark, data_dir)
    good = s.roster_csv_drop_malformed_job(spark, data_dir)
    bad = s.roster_csv_quarantine_job(spark, data_dir)
    assert sorted(good.collect()) == sorted(perm.where("corrupt_record IS NULL").drop("corrupt_record").collect())
    assert bad.count() == perm.where("corrupt_record IS NOT NULL").count()
    assert good.count() + bad.count() == perm.count()


def test_schema_drift_and_union(spark, odd):
    drift = {r.column_name: r for r in s.staff_payslips_schema_drift_job(spark, odd).collect()}
    assert drift["emp_id"].same_type and drift["emp_id"].left_position == 1
    assert drift["gender"].right_type is None and drift["salary_dt"].left_type is None
    staff_n = spark.read.parquet(odd + "/staff.parquet").count()
    assert drift["emp_id"].left_non_null == staff_n
    u = s.staff_roster_union_job(spark, odd)
    roster = u.where("source = 'roster'")
    assert roster.where("dept_name <> 'NA' OR gender <> 'NA' OR mgr_id IS NOT NULL").count() == 0
    assert u.where("source = 'staff'").count() == staff_n
