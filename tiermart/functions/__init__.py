"""Column expressions: drift between runs, run ids and JSON metric records."""
