"""Audits of the reports and their source data. Audits report findings and never fail a job."""
