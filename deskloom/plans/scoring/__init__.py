"""Ticket scoring with a text service, and maintenance of the results table."""
