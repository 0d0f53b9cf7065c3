"""File ingestion and validation for ticket exports and meeting notes."""
