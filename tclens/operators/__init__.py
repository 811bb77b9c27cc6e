"""Distributed operators: one-pass moments, correlation, PCA, regression solvers and quantiles."""
