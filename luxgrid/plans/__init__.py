"""Whole jobs built from the operators, and their runs over a folder of tables.

Each ``<job>(spark, folder)`` function reads the tables of ``folder`` and
returns the job's result with the default parameters of :mod:`luxgrid.plans.defaults`.
"""
