"""Column names, declared types and value sets of the subscriber data.

Every operator takes column names as arguments; the defaults below describe the
telecom subscriber extract (raw CSV), its cleaned staging form and the change
feed, so a job on that data needs no extra configuration.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 header names of the delivered subscriber CSV, in delivered order.
RAW_COLUMNS: tuple[str, ...] = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)
RAW_KEY = "customerID"
RAW_ATTRIBUTES: tuple[str, ...] = RAW_COLUMNS[1:]

# Row-order columns recorded by the landing job.
SOURCE_FILE = "source_file"
LINE_NUMBER = "line_number"
BRONZE_COLUMNS: tuple[str, ...] = RAW_COLUMNS + (SOURCE_FILE, LINE_NUMBER)

# Raw header name -> staging column name. Not a mechanical snake-case:
# Contract becomes contract_type and Churn becomes the churned label.
RENAME_MAP: dict[str, str] = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract_type",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

# Cell texts that count as a missing value (the pandas CSV defaults): empty text,
# NA, N/A, n/a, NULL, null, None, NaN, nan, -NaN, -nan, <NA>, #NA, #N/A, #N/A N/A,
# 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN. A single space is not missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Text-to-boolean recoding of the yes/no flags (case-sensitive, untrimmed).
TRUE_TEXTS: tuple[str, ...] = ("Yes",)
FALSE_TEXTS: tuple[str, ...] = ("No", "No phone service", "No internet service")
LABEL_TRUE: tuple[str, ...] = ("Yes",)
LABEL_FALSE: tuple[str, ...] = ("No",)

FLAG_COLUMNS: tuple[str, ...] = ("partner", "dependents", "phone_service", "paperless_billing")
SERVICE_COLUMNS: tuple[str, ...] = (
    "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies",
)
# Category collapsing: service columns fold "No internet service" into "No",
# multiple_lines folds "No phone service" into "No".
COLLAPSE_MAP: dict[str, dict[str, str]] = {
    **{c: {"No internet service": "No"} for c in SERVICE_COLUMNS},
    "multiple_lines": {"No phone service": "No"},
}

# Tenure segments: [0, 12] New, (12, 36] Growing, (36, 100] Loyal; anything else
# (negative, above 100) is the text 'nan'.
SEGMENT_EDGES: tuple[int, ...] = (0, 12, 36, 100)
SEGMENT_LABELS: tuple[str, ...] = ("New", "Growing", "Loyal")
SEGMENT_OTHER = "nan"

# Staging (silver) table: name, type, description, in table order.
SILVER_FIELDS: tuple[tuple[str, T.DataType, str], ...] = (
    ("customer_id", T.StringType(), "Subscriber key"),
    ("gender", T.StringType(), "Gender, title case"),
    ("senior_citizen", T.BooleanType(), "Senior citizen flag"),
    ("partner", T.BooleanType(), "Has a partner"),
    ("dependents", T.BooleanType(), "Has dependents"),
    ("tenure", T.IntegerType(), "Months with the provider"),
    ("phone_service", T.BooleanType(), "Has phone service"),
    ("multiple_lines", T.StringType(), "Multiple lines: Yes / No"),
    ("internet_service", T.StringType(), "DSL / Fiber optic / No"),
    ("online_security", T.StringType(), "Online security: Yes / No"),
    ("online_backup", T.StringType(), "Online backup: Yes / No"),
    ("device_protection", T.StringType(), "Device protection: Yes / No"),
    ("tech_support", T.StringType(), "Tech support: Yes / No"),
    ("streaming_tv", T.StringType(), "Streaming TV: Yes / No"),
    ("streaming_movies", T.StringType(), "Streaming movies: Yes / No"),
    ("contract_type", T.StringType(), "Month-to-month / One year / Two year"),
    ("paperless_billing", T.BooleanType(), "Paperless billing"),
    ("payment_method", T.StringType(), "Payment method"),
    ("monthly_charges", T.DecimalType(10, 2), "Current monthly charge"),
    ("total_charges", T.DecimalType(12, 2), "Charges to date"),
    ("avg_monthly_revenue", T.DecimalType(10, 2), "Total charges per month of tenure"),
    ("customer_segment", T.StringType(), "New (0-12), Growing (13-36), Loyal (37-100), else nan"),
    ("churned", T.BooleanType(), "The subscriber has left"),
    ("ingestion_timestamp", T.TimestampNTZType(), "Load time of the batch"),
)
SILVER_COLUMNS: tuple[str, ...] = tuple(f[0] for f in SILVER_FIELDS)
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True, {"comment": d}) for n, t, d in SILVER_FIELDS])
# The 22 value columns compared between two staging versions.
SILVER_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for c in SILVER_COLUMNS if c not in ("customer_id", "ingestion_timestamp")
)

# Declared staging rules: maximum text lengths in characters.
MAX_LENGTHS: dict[str, int] = {
    "customer_id": 50,
    "gender": 10,
    "multiple_lines": 20,
    "internet_service": 20,
    "online_security": 20,
    "online_backup": 20,
    "device_protection": 20,
    "tech_support": 20,
    "streaming_tv": 20,
    "streaming_movies": 20,
    "contract_type": 30,
    "payment_method": 50,
}
NONNEGATIVE_COLUMNS: tuple[str, ...] = ("tenure", "monthly_charges", "total_charges")

# Allowed raw values of each categorical CSV column (exact text).
ALLOWED_VALUES: dict[str, tuple[str, ...]] = {
    "gender": ("Male", "Female"),
    "SeniorCitizen": ("0", "1"),
    "Partner": ("Yes", "No"),
    "Dependents": ("Yes", "No"),
    "PhoneService": ("Yes", "No"),
    "MultipleLines": ("Yes", "No", "No phone service"),
    "InternetService": ("DSL", "Fiber optic", "No"),
    "OnlineSecurity": ("Yes", "No", "No internet service"),
    "OnlineBackup": ("Yes", "No", "No internet service"),
    "DeviceProtection": ("Yes", "No", "No internet service"),
    "TechSupport": ("Yes", "No", "No internet service"),
    "StreamingTV": ("Yes", "No", "No internet service"),
    "StreamingMovies": ("Yes", "No", "No internet service"),
    "Contract": ("Month-to-month", "One year", "Two year"),
    "PaperlessBilling": ("Yes", "No"),
    "PaymentMethod": (
        "Electronic check", "Mailed check",
        "Bank transfer (automatic)", "Credit card (automatic)",
    ),
    "Churn": ("Yes", "No"),
}
# Categorical raw columns: every CSV column except the key and the three numbers.
CATEGORICAL_RAW_COLUMNS: tuple[str, ...] = tuple(
    c for c in RAW_COLUMNS if c not in ("customerID", "tenure", "MonthlyCharges", "TotalCharges")
)

# Usual values of the staging columns that have few.
STAGED_VALUES: dict[str, tuple] = {
    "gender": ("Male", "Female"),
    **{c: (True, False) for c in ("senior_citizen", *FLAG_COLUMNS, "churned")},
    **{c: ("Yes", "No") for c in ("multiple_lines", *SERVICE_COLUMNS)},
    "internet_service": ALLOWED_VALUES["InternetService"],
    "contract_type": ALLOWED_VALUES["Contract"],
    "payment_method": ALLOWED_VALUES["PaymentMethod"],
    "customer_segment": (*SEGMENT_LABELS, SEGMENT_OTHER),
}

# Change feed columns.
CHANGE_ID = "change_id"
CHANGE_OP = "op"
CHANGED_AT = "changed_at"
RECEIVED_AT = "received_at"
CHANGE_COLUMNS: tuple[str, ...] = (CHANGE_ID, RAW_KEY, CHANGE_OP, CHANGED_AT, RECEIVED_AT) + RAW_ATTRIBUTES
OP_UPSERT = "upsert"
OP_DELETE = "delete"


def raw_string_schema(columns=RAW_COLUMNS) -> T.StructType:
    """All-text schema for reading delivered CSV files without type inference."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
