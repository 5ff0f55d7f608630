"""Sales reports: customers, salespeople, categories and account reach."""
