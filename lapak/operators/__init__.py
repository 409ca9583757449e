"""Table-level jobs: settlement matching, profit, portfolio analytics, cost
catalog maintenance, live-session analytics and models."""
