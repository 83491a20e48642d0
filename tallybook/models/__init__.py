"""Predictive models for trial conversion, churn risk, cash forecasting and subscriber projection."""
