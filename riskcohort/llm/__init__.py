"""Text-corpus operators for language-model training data.

Each module holds one operator on plain DataFrames (documents, conversations,
embeddings); `corpus_jobs` applies them to a folder of tables. Python functions
run inside Spark tasks, so executors need this package on their path.
"""
