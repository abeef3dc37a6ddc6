"""Tower, customer, mobility and storm analytics on the silver and gold layers."""
