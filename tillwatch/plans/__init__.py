"""Batch jobs, with one package per domain.

Each package's modules take and return DataFrames. Its ``queries`` module runs them against a
snapshot directory, and its ``sql`` directory contains the equivalent queries in plain SQL.
"""
