"""The layered model: bronze, silver and gold tables and the run metric sets."""
