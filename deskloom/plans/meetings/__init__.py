"""Transform meeting documents into CRM calls, follow-up drafts and notes."""
