"""Column names and business constants shared across jobs."""

from datetime import date

# Composite key of an order line: the order number and the line number within that order.
LINE_KEY = ("document_number", "line_id")

# Jobs never read the system clock. This date is used when the caller passes no run date.
DEFAULT_RUN_DATE = date(2025, 6, 15)

# Days allowed from the planned production-ready date to delivery.
PLANNED_DELIVERY_DAYS = 55

# Placeholder strings that upstream tools write for null values.
NULL_STRINGS = ("None", "none", "NaN", "nan", "Null", "null")
