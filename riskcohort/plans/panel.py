"""The yearly feature panel of one cohort and the baseline features built on it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.functions import vocab as V
from riskcohort.operators import features as FT


class CohortPanel:
    """Long-form panel pieces for one population of a Study."""

    def __init__(self, study, population: str = "diabetes", min_test_rows: int | None = None):
        self.study = study
        self.population = population
        self.config = study.config
        self.min_test_rows = self.config.min_test_rows if min_test_rows is None else min_test_rows

    @cached_property
    def cohort(self) -> DataFrame:
        return self.study.cohort(self.population)

    @cached_property
    def year_labs(self) -> DataFrame:
        """Yearly mean of every test of the members, however rare, and its number of readings n."""
        members = self.study.labs.join(self.cohort.select("patient_id"), "patient_id", "left_semi")
        yearly = members.groupBy("patient_id", "year", "test").agg(F.avg("test_outcome").alias("value"), F.count("*").alias("n"))
        return self.study.keep(yearly)

    @cached_property
    def frequent(self) -> DataFrame:
        s = self.study
        return s.keep(FT.frequent_categories(s.diagnoses, self.year_labs, self.cohort, self.config.min_prefix_rows, self.min_test_rows))

    @cached_property
    def frequent_prefixes(self) -> DataFrame:
        return FT.frequent_family(self.frequent, "prefix", "icd9_prefix")

    @cached_property
    def frequent_tests(self) -> DataFrame:
        return FT.frequent_family(self.frequent, "test", "test")

    @cached_property
    def lab_values(self) -> DataFrame:
        """Yearly mean lab values of members for frequent tests."""
        return self.year_labs.drop("n").join(self.frequent_tests, "test", "left_semi")

    @cached_property
    def vitals(self) -> DataFrame:
        return self.study.keep(self.study.yearly_vitals.join(self.cohort.select("patient_id"), "patient_id", "left_semi"))

    @cached_property
    def dx_flags(self) -> DataFrame:
        return self.study.keep(FT.diagnosis_flags(self.study.diagnoses, self.cohort, self.frequent_prefixes))

    @cached_property
    def med_flags(self) -> DataFrame:
        return self.study.keep(FT.medication_flags(self.study.med_classes, self.cohort))

    @cached_property
    def rows(self) -> DataFrame:
        return self.study.keep(FT.panel_rows(
            self.cohort, self.study.patients, self.config.baseline, self.lab_values, self.vitals, self.dx_flags, self.med_flags
        ))

    @cached_property
    def carried_labs(self) -> DataFrame:
        return self.study.keep(FT.carry_forward(self.rows, self.lab_values, "test"))

    @cached_property
    def ever(self) -> DataFrame:
        return self.study.keep(FT.ever_flags(self.rows, self.dx_flags))

    def meds_carried(self, n: int) -> DataFrame:
        return FT.carry_forward_rows(self.rows, self.med_flags, "class_id", n)

    @cached_property
    def top_tests(self) -> DataFrame:
        return self.study.keep(FT.top_tests(self.carried_labs, self.config.baseline, self.config.n_tests))

    @cached_property
    def top_codes(self) -> DataFrame:
        c = self.config
        return self.study.keep(FT.top_codes(self.ever, c.baseline, c.n_codes, list(c.barred_prefixes), c.drop_250))

    def baseline_labs(self) -> DataFrame:
        """(patient_id, test, value) carried-forward values of top tests at baseline."""
        tests = self.top_tests.select("test")
        return (
            self.carried_labs.where(F.col("year") == self.config.baseline)
            .join(tests, "test", "left_semi")
            .select("patient_id", "test", "value")
        )

    def baseline_long(self, tests: list[str] | None = None) -> DataFrame:
        """Baseline features of every member in long form (patient_id, feature, value).

        Age, sex and vitals of the baseline year, and carried-forward labs of the
        given tests (top tests when None). Absent values are absent rows.
        """
        b = self.config.baseline
        rows = self.rows.where(F.col("year") == b)
        demo = rows.select(
            "patient_id",
            F.explode(
                F.array(
                    F.struct(F.lit("age").alias("feature"), F.col("age").cast("double").alias("value")),
                    F.struct(F.lit("sex").alias("feature"), F.col("sex").cast("double").alias("value")),
                )
            ).alias("f"),
        ).select("patient_id", "f.feature", "f.value")
        vit = self.vitals.where(F.col("year") == b).select(
            "patient_id",
            F.explode(F.array(*[F.struct(F.lit(v).alias("feature"), F.col(v).alias("value")) for v in V.VITALS])).alias("f"),
        ).select("patient_id", "f.feature", "f.value")
        labs = self.carried_labs.where(F.col("year") == b)
        if tests is None:
            labs = labs.join(self.top_tests.select("test"), "test", "left_semi")
        else:
            labs = labs.where(F.col("test").isin(tests))
        lab_rows = labs.select("patient_id", F.col("test").alias("feature"), "value")
        return demo.unionByName(vit).unionByName(lab_rows).where(F.col("value").isNotNull())

    def baseline_matrix(self, features: list[str]) -> DataFrame:
        """(patient_id, x): every member's baseline values of `features` as one array.

        Age and sex come from the baseline panel row; vitals and lab tests are
        their last yearly value carried forward to baseline along the panel
        rows. A feature without any value is null in the array.
        """
        b = self.config.baseline
        vital_names = [f for f in features if f in V.VITALS]
        tests = [f for f in features if f not in V.VITALS and f not in ("age", "sex")]
        demo = self.rows.where(F.col("year") == b).select(
            "patient_id",
            F.explode(
                F.array(
                    F.struct(F.lit("age").alias("feature"), F.col("age").cast("double").alias("value")),
                    F.struct(F.lit("sex").alias("feature"), F.col("sex").cast("double").alias("value")),
                )
            ).alias("f"),
        ).select("patient_id", "f.feature", "f.value")
        vit = FT.vitals_long(self.vitals).where(F.col("measure").isin(vital_names))
        vit = FT.carry_forward(self.rows, vit, "measure").where(F.col("year") == b)
        labs = FT.carry_forward(self.rows, self.year_labs.where(F.col("test").isin(tests)), "test").where(F.col("year") == b)
        long = demo.unionByName(vit.select("patient_id", F.col("measure").alias("feature"), "value")).unionByName(
            labs.select("patient_id", F.col("test").alias("feature"), "value")
        )
        wide = long.groupBy("patient_id").agg(
            F.array(*[F.max(F.when(F.col("feature") == f, F.col("value"))) for f in features]).alias("x")
        )
        members = self.cohort.select("patient_id")
        empty = F.array(*[F.lit(None).cast("double") for _ in features])
        return members.join(wide, "patient_id", "left").select("patient_id", F.coalesce(F.col("x"), empty).alias("x"))
