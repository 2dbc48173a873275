"""End-to-end screening jobs and reports built from the operators."""
