"""Runnable reports and jobs, which wire sources, operators and models together."""
