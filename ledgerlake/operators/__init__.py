"""DataFrame operators: history, cleaning, serving tables, checks, quality and reports."""
