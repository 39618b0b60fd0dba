"""Claim-specific rules, vocabularies and text layouts.

Every operator takes its rules as arguments; this module holds the values the
claims jobs pass by default. Values here are business rules and must stay
exactly as written: they decide which records go to review and what the
canonical labels are.
"""

from __future__ import annotations

# The twelve claim fields of a landed record, in export order.
CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "diagnosis",
    "icd10_code",
    "claim_amount",
    "service_date",
    "submission_date",
    "decision_date",
    "status",
    "denial_reason",
    "notes",
)

# Landing metadata carried next to the claim fields.
LANDING_COLUMNS = ("received_at", "source_file")

# Whole-cell, case-sensitive spellings of a missing value: the placeholders
# submitters write plus the ones common CSV readers treat as missing.
NULL_TOKENS = (
    "",
    " ",
    "N/A",
    "n/a",
    "NA",
    "None",
    "null",
    "NULL",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Required-field review rules, first failing rule wins: (column, label).
# The ninth label keeps its historical spelling because downstream reports key on it.
REQUIRED_FIELD_RULES = (
    ("claim_id", "Missing Claim ID"),
    ("patient_id", "Missing Patient ID"),
    ("provider_id", "Missing Provider ID"),
    ("diagnosis", "Missing Diagnosis / ICD Code"),
    ("claim_amount", "Missing Billed Amount"),
    ("service_date", "Missing Service Date"),
    ("submission_date", "Missing Submission Date"),
    ("decision_date", "Missing Decision Date"),
    ("icd10_code", "Missing IDC10 code"),
)

# The conditional rule that follows the required fields: a claim whose status is
# exactly this value must carry a denial reason.
DENIED_STATUS = "Denied"
DENIED_WITHOUT_REASON_LABEL = "Denied Claim Missing Denial Reason"

# All review labels in rule order (position + 1 is the rule number).
REVIEW_LABELS = tuple(label for _, label in REQUIRED_FIELD_RULES) + (DENIED_WITHOUT_REASON_LABEL,)

# Vocabularies: folded (trimmed, lower-cased) spelling -> canonical label.
STATUS_VOCAB = {
    "approved": "Approved",
    "approve": "Approved",
    "completed": "Approved",
    "denied": "Denied",
    "declined": "Denied",
    "reject": "Denied",
    "pending": "Pending",
    "in review": "Pending",
    "processing": "Pending",
    "appealed": "Appealed",
    "reopened": "Appealed",
}

DIAGNOSIS_VOCAB = {
    "dm2": "Type 2 Diabetes",
    "t2d": "Type 2 Diabetes",
    "diabetes mellitus": "Type 2 Diabetes",
    "diabetes": "Type 2 Diabetes",
    "hypertension": "Hypertension",
    "high bp": "Hypertension",
    "htn": "Hypertension",
    "asthma": "Asthma",
    "covid": "COVID-19",
    "covid-19": "COVID-19",
    "sars cov 2": "COVID-19",
    "heart disease": "Heart Disease",
    "cad": "Heart Disease",
    "cardiac condition": "Heart Disease",
    "cancer": "Cancer",
    "oncology case": "Cancer",
}

# Further spellings that only the condition report maps.
EXTRA_DIAGNOSIS_VOCAB = {
    "type 2 diabetes": "Type 2 Diabetes",
    "diabtes": "Type 2 Diabetes",
    "hypertensoin": "Hypertension",
    "reactive airway disease": "Asthma",
    "sars-cov-2": "COVID-19",
    "carcinoma": "Cancer",
}

# ICD-10 codes and the conditions they stand for.
CODE_CONDITIONS = {
    "E11.9": "Type 2 Diabetes",
    "I10": "Hypertension",
    "J45.909": "Asthma",
    "U07.1": "COVID-19",
    "C80.1": "Cancer",
    "I25.10": "Heart Disease",
}

DENIAL_REASON_VOCAB = {
    "missing docs": "Missing documentation",
    "missing documentation": "Missing documentation",
    "incorrect coding": "Incorrect coding",
    "coding error": "Incorrect coding",
    "not covered": "Not covered service",
    "not covered service": "Not covered service",
    "duplicate": "Duplicate claim",
    "duplicate claim": "Duplicate claim",
    "eligibility issue": "Eligibility issue",
    "policy expired": "Policy expired",
}

GENDER_VOCAB = {
    "m": "Male",
    "male": "Male",
    "f": "Female",
    "female": "Female",
    "other": "Other",
}

SPECIALTY_VOCAB = {
    "cardiology": "Cardiology",
    "endocrinology": "Endocrinology",
    "general medicine": "General Medicine",
    "pulmonology": "Pulmonology",
    "oncology": "Oncology",
    "family physician": "Family Medicine",
}

# Text rendering of a missing value inside rendered passages.
NULL_TEXT = "nan"

# Classifier input sentence; the long form also names status and denial reason.
FEATURE_TEXT_FIELDS = (("Diagnosis", "diagnosis"), ("Amount", "claim_amount"), ("Notes", "notes"))
FEATURE_TEXT_FIELDS_WITH_LABEL = (
    ("Diagnosis", "diagnosis"),
    ("Amount", "claim_amount"),
    ("Status", "status"),
    ("Denial reason", "denial_reason"),
    ("Notes", "notes"),
)

# Answer-context line: (title, column), joined as "Title: value, ...".
CONTEXT_FIELDS = (
    ("Claim Id", "claim_id"),
    ("Diagnosis", "diagnosis"),
    ("Status", "status"),
    ("Claim Amount", "claim_amount"),
    ("Service Date", "service_date"),
    ("Decision Date", "decision_date"),
    ("Denial Reason", "denial_reason"),
)

# Question understanding: the first listed word found in the folded question wins.
QUESTION_STATUS_WORDS = (
    ("denied", "Denied"),
    ("approved", "Approved"),
    ("pending", "Pending"),
    ("appealed", "Appealed"),
)
QUESTION_DIAGNOSIS_WORDS = ("diabetes", "asthma", "hypertension", "covid", "cancer", "heart")

# Imputation defaults when no neighbour has a value.
DEFAULT_DENIAL_REASON = "Not Applicable"
DEFAULT_NOTE = "No additional information provided."

# Screening of generated SQL.
SQL_WRITE_COMMANDS = ("DELETE", "DROP", "INSERT", "UPDATE", "TRUNCATE", "ALTER")
SQL_DISALLOWED_KEYWORDS = (
    "JOIN", "INNER", "LEFT", "RIGHT", "FULL", "OUTER", "CROSS", "ON", "USING", "GROUP",
    "HAVING", "DISTINCT", "UNION", "INTERSECT", "EXCEPT", "WITH", "AS", "CASE", "WHEN",
    "THEN", "ELSE", "END", "INTO", "VALUES", "SET", "CREATE", "TABLE", "ALL", "ANY",
    "EXISTS", "OVER", "PARTITION",
)
SQL_ALLOWED_TABLE = "claims_cleaned"

# Lockout rule of the claims portal login.
LOCKOUT_THRESHOLD = 5
LOCKOUT_SECONDS = 120
