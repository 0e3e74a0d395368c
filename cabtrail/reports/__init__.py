"""Revenue reports and what-if analyses."""
