"""Employee jobs over ``staff``, ``departments``, ``payslips`` and roster CSV lines.

``staff`` repeats whole rows and spells department names loosely; an employee's
department is the ``departments`` name equal to it ignoring case and outer spaces.  The
departments table is tiny and fixed, so Spark broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parsing import short_year_date
from tablewright.functions.text import last_part, split_to_columns, upper_prefix
from tablewright.operators.analytics import exceeds_parent
from tablewright.operators.cleaning import enforce_not_null, schema_drift, union_missing_columns
from tablewright.operators.hierarchy import all_ancestors
from tablewright.operators.ordering import rank_by, row_number_by, top_n_per_group
from tablewright.sources import csv_lines
from tablewright.tables import read_table, run_folder

GENDERS = ["M", "F"]


def unique_staff(staff: DataFrame) -> DataFrame:
    """One row per emp_id; rows sharing an emp_id are exact copies."""
    return staff.distinct()


def with_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff rows whose department name matches a department, with the canonical name."""
    d = departments.select(F.lower(F.trim("dept_name")).alias("_dkey"), F.col("dept_name").alias("_dname"))
    s = staff.withColumn("_dkey", F.lower(F.trim("dept_name")))
    return s.join(d, "_dkey").drop("_dkey", "dept_name").withColumnRenamed("_dname", "dept_name")


def department_gender_salary_pivot(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Salary totals per department, one column per gender (known values, no discovery job)."""
    s = with_department(unique_staff(staff), departments).withColumn("g", F.upper(F.trim("gender")))
    p = s.groupBy("dept_name").pivot("g", GENDERS).agg(F.sum("salary"))
    return p.select("dept_name", F.col("M").alias("m_salary"), F.col("F").alias("f_salary"))


def distinct_staff_rows(staff: DataFrame) -> DataFrame:
    """Whole-row distinct (NULL equals NULL)."""
    return staff.distinct()


def staff_earning_more_than_manager(staff: DataFrame) -> DataFrame:
    """Employees paid strictly more than their manager."""
    above = exceeds_parent(unique_staff(staff), "emp_id", "mgr_id", "salary", name="emp_name")
    return above.select(
        "emp_id", "emp_name", "salary", "mgr_id", F.col("parent_emp_name").alias("mgr_name"), F.col("parent_salary").alias("mgr_salary")
    )


def staff_directory(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee of a known department with first and last name and a code such as ``SA-1042``.

    The code starts with two letters of the department.  A name of one word is both first and last name.
    """
    s = with_department(unique_staff(staff), departments).withColumn("name", F.trim("emp_name"))
    code = F.concat_ws("-", upper_prefix("dept_name"), "emp_id")
    return s.select(code.alias("code"), "emp_id", *split_to_columns("name", " ", ["first_name"]), last_part("name", " ").alias("last_name"), "dept_name")


def salaried_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    return with_department(unique_staff(staff), departments).where(F.col("salary").isNotNull())


def top_paid_per_department(staff: DataFrame, departments: DataFrame, n: int = 1) -> DataFrame:
    """Highest-paid employees per department; tied salaries share a rank."""
    s = salaried_staff(staff, departments)
    top = top_n_per_group(s, "dept_name", [F.col("salary").desc()], n, ties=True)
    return top.select("dept_name", "emp_id", "emp_name", "salary")


def staff_above_department_average(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees paid strictly more than their department's mean salary.

    The means are an aggregate (combined map-side) joined back, not a window, so a large
    department never has to fit one task.  They have at most one row for each row of
    ``departments``, so they are broadcast and the staff are not shuffled by department.
    """
    s = salaried_staff(staff, departments)
    avgs = s.groupBy("dept_name").agg(F.avg("salary").alias("dept_avg"))
    return s.join(F.broadcast(avgs), "dept_name").where(F.col("salary") > F.col("dept_avg")).select(
        "dept_name", "emp_id", "emp_name", "salary", "dept_avg"
    )


def staff_gender_counts_by_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and male / female counts per department."""
    s = with_department(unique_staff(staff), departments).withColumn("g", F.upper(F.trim("gender")))
    return s.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("g") == "M").alias("male"),
        F.count_if(F.col("g") == "F").alias("female"),
    )


def mean_salary_by_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Salaried headcount and mean salary per department."""
    s = with_department(unique_staff(staff), departments)
    return s.groupBy("dept_name").agg(F.count("salary").alias("n_salaried"), F.avg("salary").alias("avg_salary"))


def staff_salary_rank_in_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Row number (ties by emp_id), rank and dense rank of salary within each department.

    Row numbers come from range-partitioned pieces and ranks from a salary histogram, so
    neither needs a whole department in one task.
    """
    s = salaried_staff(staff, departments).select("dept_name", "emp_id", "salary")
    numbered = row_number_by(s, "dept_name", [F.col("salary").desc(), F.col("emp_id").asc()], out="row_num")
    ranked = rank_by(numbered, "dept_name", "salary", descending=True, rank="rnk", dense_rank="dense_rnk")
    return ranked.select("dept_name", "emp_id", "salary", "row_num", "rnk", "dense_rnk")


def payslip_monthly_totals(payslips: DataFrame, departments: DataFrame) -> DataFrame:
    """Pay per department, manager, employee, year and month, with the manager's name.

    Manager names come from one row per emp_id (the smallest name), so a manager with
    many pay lines never multiplies the totals.
    """
    p = payslips.distinct()
    d = departments.select("dept_id", "dept_name")
    dated = p.join(d, "dept_id").withColumn("_d", short_year_date("salary_dt"))
    totals = dated.groupBy(
        "dept_name", "mgr_id", "emp_id", "emp_name",
        F.year("_d").alias("pay_year"), F.month("_d").alias("pay_month"),
    ).agg(F.sum("salary").alias("total_salary"))
    names = payslips.groupBy(F.col("emp_id").alias("mgr_id")).agg(F.min("emp_name").alias("mgr_name"))
    return totals.join(names, "mgr_id", "left").select(
        "dept_name", "mgr_id", "mgr_name", "emp_id", "emp_name",
        F.col("pay_year").cast("int"), F.col("pay_month").cast("int"), "total_salary",
    )


def payslips_with_department(payslips: DataFrame, departments: DataFrame) -> DataFrame:
    """Every pay line with its department name (NULL when unknown); row count unchanged."""
    d = departments.select("dept_id", "dept_name")
    return payslips.join(d, "dept_id", "left").select(*payslips.columns, "dept_name")


def manager_total_reports(staff: DataFrame) -> DataFrame:
    """Direct and indirect reports of every manager and what they are paid together.

    Each employee counts once under a manager, also where chains run in a circle; nobody reports to themselves.
    """
    people = unique_staff(staff).select("emp_id", "emp_name", "salary", "mgr_id")
    managers = people.select(F.col("emp_id").alias("mgr_id"), F.col("emp_name").alias("mgr_name"))
    links = people.select("emp_id", "mgr_id").join(managers.select("mgr_id"), "mgr_id", "left_semi")
    direct = links.where("emp_id <> mgr_id").groupBy("mgr_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    reports = all_ancestors(links, "emp_id", "mgr_id").where("node <> ancestor")
    paid = reports.join(people.select(F.col("emp_id").alias("node"), "salary"), "node")
    totals = paid.groupBy(F.col("ancestor").alias("mgr_id")).agg(F.count(F.lit(1)).alias("all_reports"), F.sum("salary").alias("payroll"))
    return totals.join(managers, "mgr_id").join(direct, "mgr_id", "left").select(
        F.col("mgr_id").alias("emp_id"), F.col("mgr_name").alias("emp_name"), F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
        "all_reports", "payroll",
    )


def roster_current_records(roster_lines: DataFrame) -> DataFrame:
    """The whole good roster line with the latest joining date for each id, and how many good lines it has."""
    good = csv_lines.read_drop_malformed(roster_lines).where(F.col("id").isNotNull())
    record = F.struct("name", "join_date", "salary", "file_name", "line_no")
    newest = F.max_by(record, F.struct("join_date", "file_name", "line_no"))  # a NULL date is less than any other
    return good.groupBy("id").agg(newest.alias("_r"), F.count(F.lit(1)).alias("n_lines")).select("id", "_r.*", "n_lines")


def staff_roster_union(staff: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Staff rows and good roster rows in one list; absent string columns are 'NA'."""
    roster = csv_lines.read_drop_malformed(roster_lines).select(
        F.col("id").alias("emp_id"), F.col("name").alias("emp_name"), "join_date",
        F.col("salary").cast("bigint").alias("salary"), F.lit("roster").alias("source"),
    )
    s = staff.select(
        "emp_id", "emp_name", F.try_to_date("join_date", "dd.MM.yyyy").alias("join_date"), "salary",
        "dept_name", "gender", "mgr_id", F.lit("staff").alias("source"),
    )
    cols = ["emp_id", "emp_name", "join_date", "salary", "dept_name", "gender", "mgr_id", "source"]
    return union_missing_columns([s, roster], default_text="NA").select(*cols)


REQUIRED_STAFF_FIELDS = ["emp_id", "emp_name", "dept_name", "gender", "salary"]


# Jobs over a folder of tables -------------------------------------------------------------


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def department_gender_salary_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_gender_salary_pivot(_staff(spark, data_dir), _departments(spark, data_dir))


def distinct_staff_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_staff_rows(_staff(spark, data_dir))


def staff_earning_more_than_manager_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_earning_more_than_manager(_staff(spark, data_dir))


def staff_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_directory(_staff(spark, data_dir), _departments(spark, data_dir))


def top_paid_per_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paid_per_department(_staff(spark, data_dir), _departments(spark, data_dir))


def staff_above_department_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_above_department_average(_staff(spark, data_dir), _departments(spark, data_dir))


def staff_gender_counts_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_gender_counts_by_department(_staff(spark, data_dir), _departments(spark, data_dir))


def mean_salary_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_salary_by_department(_staff(spark, data_dir), _departments(spark, data_dir))


def staff_salary_rank_in_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_salary_rank_in_department(_staff(spark, data_dir), _departments(spark, data_dir))


def payslip_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payslip_monthly_totals(read_table(spark, data_dir, "payslips"), _departments(spark, data_dir))


def payslips_with_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payslips_with_department(read_table(spark, data_dir, "payslips"), _departments(spark, data_dir))


def staff_payslips_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift(_staff(spark, data_dir), read_table(spark, data_dir, "payslips"))


def staff_roster_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_roster_union(_staff(spark, data_dir), read_table(spark, data_dir, "roster_lines"))


def staff_not_null_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the valid staff rows to their own folder and returns the violations."""
    valid, violations = enforce_not_null(_staff(spark, data_dir), REQUIRED_STAFF_FIELDS, ["emp_id", "emp_name"])
    valid.write.parquet(run_folder(spark, "staff-valid"))
    return violations


def manager_total_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manager_total_reports(_staff(spark, data_dir))


def roster_current_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_current_records(read_table(spark, data_dir, "roster_lines"))


def roster_csv_permissive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.read_permissive(read_table(spark, data_dir, "roster_lines"))


def roster_csv_drop_malformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.read_drop_malformed(read_table(spark, data_dir, "roster_lines"))


def roster_csv_fail_fast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.read_fail_fast(read_table(spark, data_dir, "roster_lines"))


def roster_csv_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes good rows to a typed table and bad lines to a quarantine folder; returns the
    quarantine read back."""
    good, bad = csv_lines.quarantine(read_table(spark, data_dir, "roster_lines"))
    good.write.parquet(run_folder(spark, "roster-good"))
    bad_path = run_folder(spark, "roster-quarantine")
    bad.write.parquet(bad_path)
    return spark.read.parquet(bad_path)


# DuckDB statements of the same results -----------------------------------------------------

_STAFF_DEPT = """
WITH s AS (SELECT DISTINCT * FROM staff),
sd AS (SELECT s.* EXCLUDE (dept_name), d.dept_name FROM s JOIN departments d
       ON lower(trim(s.dept_name)) = lower(trim(d.dept_name)))
"""

DEPARTMENT_GENDER_SALARY_PIVOT_SQL = _STAFF_DEPT + """
SELECT dept_name, sum(salary) FILTER (WHERE upper(trim(gender)) = 'M') AS m_salary,
       sum(salary) FILTER (WHERE upper(trim(gender)) = 'F') AS f_salary
FROM sd GROUP BY dept_name
"""

DISTINCT_STAFF_ROWS_SQL = "SELECT DISTINCT * FROM staff"

STAFF_EARNING_MORE_THAN_MANAGER_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff)
SELECT e.emp_id, e.emp_name, e.salary, e.mgr_id, m.emp_name AS mgr_name, m.salary AS mgr_salary
FROM s e JOIN s m ON e.mgr_id = m.emp_id WHERE e.salary > m.salary
"""

TOP_PAID_PER_DEPARTMENT_SQL = _STAFF_DEPT + """
SELECT dept_name, emp_id, emp_name, salary FROM sd WHERE salary IS NOT NULL
QUALIFY rank() OVER (PARTITION BY dept_name ORDER BY salary DESC) <= 1
"""

STAFF_ABOVE_DEPARTMENT_AVERAGE_SQL = _STAFF_DEPT + """
, a AS (SELECT *, avg(salary) OVER (PARTITION BY dept_name) AS dept_avg FROM sd WHERE salary IS NOT NULL)
SELECT dept_name, emp_id, emp_name, salary, dept_avg FROM a WHERE salary > dept_avg
"""

STAFF_GENDER_COUNTS_BY_DEPARTMENT_SQL = _STAFF_DEPT + """
SELECT dept_name, count(*) AS total, count(*) FILTER (WHERE upper(trim(gender)) = 'M') AS male,
       count(*) FILTER (WHERE upper(trim(gender)) = 'F') AS female
FROM sd GROUP BY dept_name
"""

MEAN_SALARY_BY_DEPARTMENT_SQL = _STAFF_DEPT + """
SELECT dept_name, count(salary) AS n_salaried, avg(salary) AS avg_salary FROM sd GROUP BY dept_name
"""

STAFF_SALARY_RANK_IN_DEPARTMENT_SQL = _STAFF_DEPT + """
SELECT dept_name, emp_id, salary,
  (row_number() OVER (PARTITION BY dept_name ORDER BY salary DESC, emp_id))::INT AS row_num,
  (rank() OVER (PARTITION BY dept_name ORDER BY salary DESC))::INT AS rnk,
  (dense_rank() OVER (PARTITION BY dept_name ORDER BY salary DESC))::INT AS dense_rnk
FROM sd WHERE salary IS NOT NULL
"""

PAYSLIP_MONTHLY_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payslips),
n AS (SELECT emp_id AS mgr_id, min(emp_name) AS mgr_name FROM payslips GROUP BY emp_id),
j AS (SELECT d.dept_name, p.*, strptime(p.salary_dt, '%d-%m-%y') AS dt FROM p JOIN departments d USING (dept_id))
SELECT j.dept_name, j.mgr_id, n.mgr_name, j.emp_id, j.emp_name, year(dt)::INT AS pay_year,
       month(dt)::INT AS pay_month, sum(j.salary)::BIGINT AS total_salary
FROM j LEFT JOIN n USING (mgr_id)
GROUP BY j.dept_name, j.mgr_id, n.mgr_name, j.emp_id, j.emp_name, year(dt), month(dt)
"""

PAYSLIPS_WITH_DEPARTMENT_SQL = """
SELECT p.*, d.dept_name FROM payslips p LEFT JOIN departments d USING (dept_id)
"""

STAFF_NOT_NULL_VALIDATION_SQL = """
SELECT emp_id, emp_name, field, 'null' AS reason
FROM (
  SELECT emp_id, emp_name, 'emp_id' AS field, 1 AS o FROM staff WHERE emp_id IS NULL
  UNION ALL SELECT emp_id, emp_name, 'emp_name', 2 FROM staff WHERE emp_name IS NULL
  UNION ALL SELECT emp_id, emp_name, 'dept_name', 3 FROM staff WHERE dept_name IS NULL
  UNION ALL SELECT emp_id, emp_name, 'gender', 4 FROM staff WHERE gender IS NULL
  UNION ALL SELECT emp_id, emp_name, 'salary', 5 FROM staff WHERE salary IS NULL)
"""

MANAGER_TOTAL_REPORTS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT emp_id, emp_name, salary, mgr_id FROM staff),
l AS (SELECT a.emp_id, a.mgr_id FROM u a JOIN u b ON a.mgr_id = b.emp_id),
t AS (SELECT emp_id, mgr_id FROM l UNION SELECT t.emp_id, l.mgr_id FROM t JOIN l ON t.mgr_id = l.emp_id)
SELECT m.emp_id, m.emp_name, (SELECT count(*) FROM l WHERE l.mgr_id = m.emp_id AND l.emp_id <> l.mgr_id) AS direct_reports,
       count(*) AS all_reports, sum(e.salary)::BIGINT AS payroll
FROM t JOIN u m ON t.mgr_id = m.emp_id JOIN u e ON t.emp_id = e.emp_id WHERE t.emp_id <> t.mgr_id GROUP BY 1, 2
"""

STAFF_DIRECTORY_SQL = """
SELECT concat_ws('-', upper(d.dept_name[:2]), s.emp_id) AS code, s.emp_id, split_part(trim(s.emp_name), ' ', 1) AS first_name,
       split_part(trim(s.emp_name), ' ', -1) AS last_name, d.dept_name
FROM (SELECT DISTINCT * FROM staff) s JOIN departments d ON lower(trim(s.dept_name)) = lower(trim(d.dept_name))
"""
