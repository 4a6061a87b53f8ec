"""Operators: DataFrame-to-DataFrame steps of the audit and repair work."""
