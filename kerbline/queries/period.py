"""Reporting period and cutoffs for the predefined queries."""

from datetime import date, datetime

FIRST_DAY = date(2024, 4, 24)
LAST_DAY = date(2024, 4, 30)
MONTH_PREFIX = f"{FIRST_DAY:%Y-%m-}"

# Yard rows published at or after this timestamp arrived too late for the initial curation run.
YARD_SHEET_CUTOFF = datetime(2024, 4, 29)
# Models are trained on trips before this timestamp; the remaining trips are held out for prediction.
TRAINING_CUTOFF = datetime(2024, 4, 8)
