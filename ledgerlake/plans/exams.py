"""Exam score grading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table


def exam_score_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average, grade, grade number, pass flags and label per student.

    Grade A from an average of 90, B from 80, else C; overall pass from 85;
    subject pass needs maths >= 85, science >= 80 and english >= 80; Topper
    above 85.  A NULL mark makes the total NULL and fails the checks.
    """
    m = read_table(spark, data_dir, "exam_marks")
    total = F.col("maths") + F.col("science") + F.col("english")
    avg = total / F.lit(3.0)
    grade = F.when(avg >= 90, "A").when(avg >= 80, "B").otherwise("C")
    subject_pass = F.coalesce((F.col("maths") >= 85) & (F.col("science") >= 80)
                              & (F.col("english") >= 80), F.lit(False))
    return m.select(
        "std_id", "student", total.cast("int").alias("total"), avg.alias("average"),
        grade.alias("grade"),
        F.when(grade == "A", 1).when(grade == "B", 2).otherwise(3).alias("grade_num"),
        F.when(avg >= 85, "Pass").otherwise("Fail").alias("result"),
        F.when(subject_pass, "Pass").otherwise("Fail").alias("subject_result"),
        F.when(avg > 85, "Topper").otherwise("Regular").alias("label"))


EXAM_SCORE_GRADING_SQL = """
SELECT std_id, student, CAST(t AS INTEGER) AS total, t / 3.0 AS average,
       CASE WHEN t / 3.0 >= 90 THEN 'A' WHEN t / 3.0 >= 80 THEN 'B' ELSE 'C' END AS grade,
       CASE WHEN t / 3.0 >= 90 THEN 1 WHEN t / 3.0 >= 80 THEN 2 ELSE 3 END AS grade_num,
       CASE WHEN t / 3.0 >= 85 THEN 'Pass' ELSE 'Fail' END AS result,
       CASE WHEN COALESCE(maths >= 85 AND science >= 80 AND english >= 80, false) THEN 'Pass' ELSE 'Fail' END AS subject_result,
       CASE WHEN t / 3.0 > 85 THEN 'Topper' ELSE 'Regular' END AS label
FROM (SELECT *, maths + science + english AS t FROM exam_marks)
"""
