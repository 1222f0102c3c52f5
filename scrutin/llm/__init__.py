"""Text-corpus operators: scoring, filtering, near-copies, tokenizing, packing.

Every operator takes a DataFrame with a text column and leaves partitioning and
shuffles to Spark; numpy and Arrow do the work inside a task. Models that are
sent to the executors have a size fixed by their parameters, never by the
corpus. ``queries`` applies the operators to the tables of a data folder.
"""
