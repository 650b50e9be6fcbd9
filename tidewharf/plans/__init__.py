"""Load plans: warehouse table definitions and the logic to load and update them."""
