"""Multi-stage batch plans built from the operators."""
