"""Column-to-column functions: cleansing expressions and quality predicates."""
