"""Clinical constants of the diabetes-complication study preset.

These are values, not logic: code patterns, chapter ranges and the predictor
list that define the study. Every operator takes them as parameters, so another
study passes its own.
"""

# Complication outcome -> ICD-9 text patterns; a cleaned code matches an
# outcome when it contains any of the patterns anywhere in the code.
OUTCOME_PATTERNS = {
    "renal": ["250.4", "585"],
    "eyes": ["250.5", "362.0"],
    "nerves": ["250.6", "357.2"],
    "pvd": ["250.7", "443.9", "440"],
    "cevd": ["430", "431", "432", "433", "434", "435", "437", "438"],
    "cavd": ["410", "411", "412", "413", "414"],
}

# Outcome order used by reports and multi-label sets.
OUTCOMES = ["eyes", "renal", "nerves", "pvd", "cevd", "cavd"]

# Diagnosis prefixes that define an outcome and are therefore never used as
# predictors.
BARRED_PREFIXES = [357, 362, 410, 411, 412, 413, 414, 430, 431, 432, 433, 434, 435, 437, 438, 440, 443, 585]

# ICD-9 chapters: (chapter number, first prefix, last prefix), inclusive.
ICD9_CHAPTERS = [
    (1, 1, 139),
    (2, 140, 239),
    (3, 240, 279),
    (4, 280, 289),
    (5, 290, 319),
    (6, 320, 389),
    (7, 390, 459),
    (8, 460, 519),
    (9, 520, 579),
    (10, 580, 629),
    (11, 630, 679),
    (12, 680, 709),
    (13, 710, 739),
    (14, 740, 759),
    (15, 760, 779),
    (16, 780, 799),
    (17, 800, 999),
]

# Smoking is recorded by these exact codes.
SMOKING_CODES = ["305.1", "V15.82"]

# Normalised lab test names used by the cohort and outcome rules.
HBA1C_TEST = "hba1c(%)"
GLUCOSE_TEST = "glucose"
CREATININE_TEST = "creatinineserum"
ALBUMIN_RATIO_TEST = "albumin/creatineratio-u"

# Text a diagnosis code contains when it records prediabetes.
PREDIABETES_CODE = "790.2"
DIABETES_PREFIX = 250
ANTIDIABETIC_CLASS = 2

# Vital-sign measures.
VITALS = ["bmi", "systolic_bp", "diastolic_bp"]

# The compact eight-predictor set: demographics, vitals and three labs.
EIGHT_PREDICTORS = ["age", "sex", "bmi", "systolic_bp", "diastolic_bp", "glucose", "hba1c(%)", "creatinineserum"]
