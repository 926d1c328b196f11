"""Reusable DataFrame -> DataFrame steps of the CDM build."""
