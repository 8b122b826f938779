"""Data profiling, quality checks and the quality gates that block writes of invalid layers."""
