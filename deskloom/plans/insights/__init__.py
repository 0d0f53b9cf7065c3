"""Analytics across tickets, results, customers and meetings."""
