"""Query plans: cleaning of each entity and the business reports."""
