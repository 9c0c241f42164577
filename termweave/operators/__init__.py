"""DataFrame operators: text analysis and posting-list construction."""
