"""DataFrame jobs: facts, reports, views, searches, audits, cleaning and merges."""
