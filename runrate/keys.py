"""Key columns that identify a row at each grain of the model."""

# Identifies a retention curve.
CURVE_KEYS = ("package_type", "trial_duration_months", "term_cadence")

# Identifies a term (a product as sold).
TERM_KEYS = (
    "package_type",
    "term_cadence",
    "geo",
    "term_price",
    "trial_price",
    "trial_duration",
)

# Identifies a cohort: subscribers with the same term, price and signup month.
COHORT_KEYS = (
    *CURVE_KEYS,
    "trial_price_value",
    "trial_price",
    "term_price",
    "term_price_value",
    "payment_currency",
    "geo",
    "signup_cohort",
    "trial_duration",
)

# Groups cohorts by parsed prices and durations rather than by raw labels.
KPI_KEYS = (
    "package_type",
    "trial_duration_months",
    "trial_price_value",
    "term_price_value",
    "payment_currency",
    "geo",
    "signup_cohort",
    "term_cadence_months",
)

# Identifies a row of the churn and trial conversion reports.
REPORT_KEYS = (
    "geo",
    "package_type",
    "term_cadence_months",
    "term_price_value",
    "trial_duration_months",
    "trial_price_value",
    "calendar_month",
)

# Identifies a discounted offer.
OFFER_KEYS = (
    "geo",
    "term_cadence",
    "package_type",
    "customer_type",
    "monthly_amount_paid",
)

# Identifies a segment of the billing ledger.
BILLING_KEYS = (
    "term_name",
    "term_id",
    "currency",
    "term_cadence",
    "geo",
    "customer_type",
    "package_type",
    "is_trialist",
    "flash_tenure",
    "trial_price",
    "term_price",
    "tax_type",
    "month_index",
    "trial_cadence",
)

# Identifies a billing segment split by term type for the month-end estimate.
MONTH_END_KEYS = (*BILLING_KEYS, "term_type")

# Groups subscriptions with the same term, tenure and next billing date.
RENEWAL_KEYS = ("next_billing_date", "month_index", "customer_type", *TERM_KEYS)

# Product join keys shared by externally supplied curves and the ledger.
PRODUCT_KEYS = (
    "geo",
    "trial_cadence",
    "trial_price",
    "term_cadence",
    "term_price",
    "term_type",
)
