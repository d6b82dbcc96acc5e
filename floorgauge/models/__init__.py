"""Statistical models fitted with DataFrame operations, without processing rows in Python."""

from datetime import date

# By default, predictive models are trained on data from before this date.
DEFAULT_CUTOFF = date(2026, 4, 1)
