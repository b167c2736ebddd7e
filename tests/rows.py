"""Small hand-made subscriber rows for tests (all values are made up for the tests)."""

from __future__ import annotations

from churnlake.schema import RAW_COLUMNS

DEFAULTS = {
    "gender": "Female", "SeniorCitizen": "0", "Partner": "Yes", "Dependents": "No", "PhoneService": "Yes",
    "MultipleLines": "No", "InternetService": "DSL", "OnlineSecurity": "No", "OnlineBackup": "No",
    "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No", "StreamingMovies": "No",
    "Contract": "Month-to-month", "PaperlessBilling": "Yes", "PaymentMethod": "Mailed check",
}


def raw_row(customer_id, tenure, monthly, total, churn, line, source="subscribers_20260101_000000.csv", **kw):
    values = dict(DEFAULTS, customerID=customer_id, tenure=tenure, MonthlyCharges=monthly,
                  TotalCharges=total, Churn=churn, **kw)
    return tuple(values[c] for c in RAW_COLUMNS) + (source, line)


def raw_frame(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + ", source_file string, line_number bigint"
    return spark.createDataFrame(rows, schema)


# The edge rows: blank total, bin edges, a rounding tie, a missing-value token, a NULL
# label, out-of-range and negative tenure, junk numbers, truncation, a later
# duplicate and two NULL keys.
EDGE_ROWS = [
    raw_row("A", "0", "20.00", " ", "No", 1),
    raw_row("B", "12", "50.00", "600.00", "Yes", 2),
    raw_row("C", "13", "30.00", "400.00", "No", 3),
    raw_row("D", "36", "70.00", "2520.18", "Yes", 4),
    raw_row("E", "37", "80.00", "n/a", "No", 5),
    raw_row("F", "100", "90.00", "9000.00", "Unknown", 6),
    raw_row("G", "101", "10.00", "1010.00", "No", 7),
    raw_row("H", "-3", "-5.00", "15.00", "Yes", 8),
    raw_row("I", "abc", "12d", "-7.00", "No", 9),
    raw_row("J", "12.7", "40.00", "480.00", "No", 10),
    raw_row("B", "50", "99.00", "4950.00", "No", 11),
    raw_row(None, "5", "25.00", "125.00", "Yes", 12),
    raw_row(None, "6", "35.00", "210.00", "No", 13),
]
