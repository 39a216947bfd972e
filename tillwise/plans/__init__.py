"""Whole jobs: each reads its tables from a folder and chains operators into one report."""
