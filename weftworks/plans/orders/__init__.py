"""Shop orders: CSV ingestion, customer value tiers and sales dashboard tables."""
