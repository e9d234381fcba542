"""Layer loads and full refreshes of the warehouse."""
