"""DataFrame operators over ledgers, account tables and score tables."""
