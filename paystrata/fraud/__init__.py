"""Fraud detectors and features computed from validated payments.

Payments can be heavily skewed towards one account, so no window here runs directly over an account's payments.
They are pre-aggregated to one row per account and hour (at most 8,760 a year), day or load, and the results
are joined back to the payments with `skew_safe_join`.
"""
