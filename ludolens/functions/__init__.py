"""Column expressions shared across jobs for prices, ratings, indie classification and more.

Functions without a column argument use the standard catalogue column names.
"""
