"""Per-subject exam results, written with Python user-defined functions.

A table function (UDTF) turns each student row into one row per subject, and
a vectorised pandas UDF maps marks to letter grades batch by batch (Arrow).
Both run inside tasks on Spark's partitions; built-in expressions would do
the same job, these show the supported way to plug Python logic in.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ship_package
from ledgerlake.tables import read_table

# Pass mark per subject.
PASS_MARKS = {"maths": 85, "science": 80, "english": 80}


class SubjectRows:
    """One output row per subject of a student's marks."""

    def eval(self, maths, science, english):
        for subject, mark in (("maths", maths), ("science", science), ("english", english)):
            yield subject, mark, (mark is not None and mark >= PASS_MARKS[subject])


def letter_grade(marks: pd.Series) -> pd.Series:
    """A from 90, B from 80, else C; NULL marks get C."""
    grades = pd.Series("C", index=marks.index)
    grades[marks >= 80] = "B"
    grades[marks >= 90] = "A"
    return grades


def exam_subject_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student and subject: mark, pass flag and letter grade."""
    ship_package(spark)
    marks = read_table(spark, data_dir, "exam_marks", "std_id", "student", "maths", "science", "english")
    subject_rows = F.udtf(SubjectRows, returnType="subject: string, mark: int, passed: boolean")
    grade = F.pandas_udf(letter_grade, "string")
    rows = marks.lateralJoin(subject_rows(F.col("maths").outer(), F.col("science").outer(),
                                          F.col("english").outer()))
    return rows.select("std_id", "student", "subject", "mark", "passed", grade(F.col("mark")).alias("grade"))


EXAM_SUBJECT_RESULTS_SQL = """
SELECT std_id, student, subject, mark,
       COALESCE(mark >= CASE subject WHEN 'maths' THEN 85 ELSE 80 END, false) AS passed,
       CASE WHEN mark >= 90 THEN 'A' WHEN mark >= 80 THEN 'B' ELSE 'C' END AS grade
FROM (SELECT std_id, student, 'maths' AS subject, maths AS mark FROM exam_marks
      UNION ALL SELECT std_id, student, 'science', science FROM exam_marks
      UNION ALL SELECT std_id, student, 'english', english FROM exam_marks)
"""
