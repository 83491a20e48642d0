"""Readers for the billing tables, saved ledger files and relational databases."""
