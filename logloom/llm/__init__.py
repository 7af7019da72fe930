"""Training-data preparation over a documents table: filtering, near duplicates,
secrets, mixing, tokenisation, sharding, classifiers, host reputation and search.

Nothing else in the package imports this subpackage.
"""
