"""Transform the source tables into the datasets that every metric reads: the order ledger and subscription facts."""
