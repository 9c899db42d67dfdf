"""Column builders shared by the operators and jobs."""
