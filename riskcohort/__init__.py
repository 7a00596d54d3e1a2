"""riskcohort: longitudinal cohort analytics and complication-risk modelling on Spark.

Event tables (labs, diagnoses, dispensings, vitals) go in; cohorts, per-patient
feature panels, horizon labels, validated risk scores, attributions and cohort
reports come out, all as Spark DataFrames.
"""

from riskcohort.plans.study import Study, StudyConfig

__all__ = ["Study", "StudyConfig"]
