"""The study plan: raw extracts -> cleaned tables -> cohorts -> labels -> features.

`Study` wires the operators together for one folder of extracts and one
`StudyConfig`. Every attribute is a lazy DataFrame built once per Study, so a
query that needs the cohort twice shares one logical plan (and Spark reuses
the exchanges).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C
from riskcohort.functions import vocab as V
from riskcohort.operators import cleaning, cohorts, features
from riskcohort.operators.sizing import cut_lineage
from riskcohort.sources.tables import Tables


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of a complication-risk study; defaults are the diabetes preset."""

    baseline: int = 2008
    history_start: int = 2003
    follow_up_year: int = 2013
    horizon: int = 5
    # Events of later years are left out everywhere, as if the study had been made then.
    last_event_year: int | None = None
    hba1c_test: str = V.HBA1C_TEST
    diabetes_hba1c: float = 6.5
    prediabetes_low: float = 5.7
    prediabetes_code: str = V.PREDIABETES_CODE
    diabetes_prefix: int = V.DIABETES_PREFIX
    antidiabetic_class: int = V.ANTIDIABETIC_CLASS
    albumin_test: str = V.ALBUMIN_RATIO_TEST
    albumin_level: float = 30.0
    egfr_level: float = 60.0
    include_kidney_labs: bool = True
    outcome_patterns: dict = field(default_factory=lambda: dict(V.OUTCOME_PATTERNS))
    outcomes: tuple = tuple(V.OUTCOMES)
    # Rows that a code or test needs among the cohort to become a feature. National extracts want about 5,000 per test.
    min_prefix_rows: int = 50
    min_test_rows: int = 50
    n_tests: int = 60
    n_codes: int = 60
    drop_250: bool = True
    barred_prefixes: tuple = tuple(V.BARRED_PREFIXES)


class Study:
    """Lazy DataFrames of one study over one folder of extracts."""

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig | None = None, materialize: bool = True, loaded_by: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.config = config or StudyConfig()
        self.tables = Tables(spark, folder, loaded_by, self.config.last_event_year)
        self.materialize = materialize

    def of_years(self, **changes) -> Study:
        """The same extracts studied with other years. Both studies read the same cleaned events, which are stored once."""
        other = Study(self.spark, self.folder, replace(self.config, **changes), self.materialize, self.tables.loaded_by)
        last = other.config.last_event_year
        if self.config.last_event_year is None:
            other.patients = self.patients
            for name in ("rule_labs", "diagnoses", "med_classes"):
                events = getattr(self, name)
                setattr(other, name, events.where(F.col("year") <= last) if last else events)
        return other

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a table that many later steps reuse.

        Cohorts, labels and panel pieces are small next to the raw events but
        feed dozens of joins; cutting their lineage keeps every later plan
        short and computes each of them once. The same goes for cleaned events,
        whose texts take longer to clean than to read back.
        """
        return cut_lineage(df) if self.materialize else df

    # ---- cleaned tables -------------------------------------------------
    @cached_property
    def patients(self) -> DataFrame:
        return self.keep(cleaning.clean_patients(self.tables.demographics))

    @cached_property
    def vitals(self) -> DataFrame:
        t = self.tables
        return cleaning.clean_vitals(t.bmi_readings, t.bp_readings, self.patients)

    @property
    def measured(self) -> DataFrame:
        """Patients with any row in the vitals table, found without joining its readings."""
        t = self.tables
        return cleaning.bmi_rows(t.bmi_readings).select("patient_id").union(cleaning.bp_rows(t.bp_readings).select("patient_id"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.keep(cleaning.clean_diagnoses(self.tables.diagnosis_events))

    @cached_property
    def medications(self) -> DataFrame:
        return cleaning.clean_medications(self.tables.medication_orders)

    @cached_property
    def med_classes(self) -> DataFrame:
        t = self.tables
        return self.keep(cleaning.medication_classes(self.medications, t.drug_names, t.drug_class_map))

    @cached_property
    def labs(self) -> DataFrame:
        return cleaning.clean_labs(self.tables.lab_results)

    @cached_property
    def rule_labs(self) -> DataFrame:
        """Readings of the few tests that cohorts and outcomes are defined by."""
        c = self.config
        chosen = self.labs.where(F.col("test").isin(c.hba1c_test, c.albumin_test, V.CREATININE_TEST))
        return self.keep(chosen.select("patient_id", "year", "test", "test_outcome"))

    # ---- clinical derivations -------------------------------------------
    def creatinine_with_age(self) -> DataFrame:
        """Serum creatinine readings of patients with known birth year and sex."""
        return (
            self.rule_labs.where(F.col("test") == V.CREATININE_TEST)
            .join(self.patients, "patient_id")
            .where(F.col("birthyear").isNotNull() & F.col("sex").isNotNull())
            .select(
                "patient_id",
                "year",
                F.col("test_outcome").alias("creatinine"),
                (F.col("year") - F.col("birthyear")).alias("age"),
                (F.col("sex") == 1).alias("female"),
            )
        )

    def egfr(self, method: str = "ckd-epi") -> DataFrame:
        """Estimated GFR per creatinine reading by CKD-EPI or MDRD."""
        base = self.creatinine_with_age()
        if method == "ckd-epi":
            value = C.egfr_ckd_epi("creatinine", "age", "female")
        elif method == "mdrd":
            value = C.egfr_mdrd("creatinine", "age", "female")
        else:
            raise ValueError(f"unknown eGFR method {method!r}")
        return base.select("patient_id", "year", "creatinine", value.alias("egfr"))

    def hba1c_mmol(self) -> DataFrame:
        return self.labs.where(F.col("test") == V.HBA1C_TEST).select(
            "patient_id",
            "year",
            F.col("test_outcome").alias("hba1c_pct"),
            C.hba1c_mmol_mol("test_outcome").alias("hba1c_mmol"),
        )

    # ---- cohorts and labels ---------------------------------------------
    @cached_property
    def follow_up(self) -> DataFrame:
        return self.keep(cohorts.complete_follow_up(self.diagnoses, self.config.follow_up_year))

    @cached_property
    def diabetes_onset(self) -> DataFrame:
        c = self.config
        return self.keep(cohorts.diabetes_onset(
            self.rule_labs,
            self.diagnoses,
            self.med_classes,
            hba1c_test=c.hba1c_test,
            hba1c_threshold=c.diabetes_hba1c,
            diabetes_prefix=c.diabetes_prefix,
            antidiabetic_class=c.antidiabetic_class,
        ))

    @cached_property
    def prediabetes_onset(self) -> DataFrame:
        c = self.config
        return self.keep(cohorts.prediabetes_onset(
            self.rule_labs, self.diagnoses, hba1c_test=c.hba1c_test, low=c.prediabetes_low, high=c.diabetes_hba1c, code_text=c.prediabetes_code
        ))

    @cached_property
    def diabetes(self) -> DataFrame:
        c = self.config
        return self.keep(cohorts.diabetes_cohort(
            self.rule_labs,
            self.diagnoses,
            self.med_classes,
            self.measured,
            self.follow_up,
            baseline=c.baseline,
            hba1c_test=c.hba1c_test,
            hba1c_threshold=c.diabetes_hba1c,
            diabetes_prefix=c.diabetes_prefix,
            antidiabetic_class=c.antidiabetic_class,
        ))

    @cached_property
    def prediabetes(self) -> DataFrame:
        c = self.config
        return self.keep(cohorts.prediabetes_cohort(
            self.rule_labs,
            self.diagnoses,
            self.measured,
            self.follow_up,
            self.diabetes,
            baseline=c.baseline,
            hba1c_test=c.hba1c_test,
            low=c.prediabetes_low,
            high=c.diabetes_hba1c,
            code_text=c.prediabetes_code,
        ))

    def cohort(self, population: str) -> DataFrame:
        if population == "diabetes":
            return self.diabetes
        if population == "prediabetes":
            return self.prediabetes
        raise ValueError(f"unknown population {population!r}")

    @cached_property
    def cohorts(self) -> dict[str, DataFrame]:
        return {"diabetes": self.diabetes, "prediabetes": self.prediabetes}

    @cached_property
    def outcome_onset(self) -> DataFrame:
        c = self.config
        extra = {}
        if c.include_kidney_labs:
            albumin = cohorts.repeated_threshold_onset(self.rule_labs, c.albumin_test, c.albumin_level).select(
                "patient_id", F.col("onset_year").alias("year")
            )
            low_gfr = self.egfr("ckd-epi").where(F.col("egfr") < c.egfr_level).select("patient_id", "year")
            extra["renal"] = [albumin, low_gfr]
        return self.keep(cohorts.outcome_onset(self.diagnoses, patterns=c.outcome_patterns, extra=extra))

    @cached_property
    def labels(self) -> DataFrame:
        c = self.config
        return self.keep(cohorts.training_labels(
            self.cohorts, self.outcome_onset, list(c.outcomes), baseline=c.baseline, horizon=c.horizon
        ))

    def population_labels(self, population: str) -> DataFrame:
        return self.labels.where(F.col("population") == population)

    @cached_property
    def complication_free(self) -> DataFrame:
        return cohorts.complication_free(self.labels, len(self.config.outcomes))

    # ---- features ---------------------------------------------------------
    @cached_property
    def year_labs(self) -> DataFrame:
        return features.lab_year_values(self.labs, "mean")

    @cached_property
    def yearly_vitals(self) -> DataFrame:
        return features.vitals_per_period(self.vitals)

    def panel(self, population: str = "diabetes", min_test_rows: int | None = None):
        key = (population, min_test_rows)
        cache = self.__dict__.setdefault("_panels", {})
        if key not in cache:
            from riskcohort.plans.panel import CohortPanel

            cache[key] = CohortPanel(self, population, min_test_rows)
        return cache[key]
