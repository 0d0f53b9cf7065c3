"""Datasets for the support dashboard.

Panels are built from a DataFrame of current results with the derived columns from `plans.current`.
"""
