"""Rosters: drill-down lists of the subscriptions and orders behind the dashboard counts, used for follow-up."""
