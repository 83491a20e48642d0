"""Text preprocessing for language-model training: filtering, scoring, deduplication, tokenization and packing.

Spark handles partitioning and shuffling; NumPy and Arrow do the computation within each task, in chunks of a few
megabytes. Operators that return one row per input row, or per piece of an input row, preserve the input columns, and
an output column overwrites an input column of the same name. Operators that generate new rows (sequences, search
results, conversations) ignore columns they do not reference. ``work_scope`` cleans up the intermediate tables that
results read from.
"""
