"""Business jobs built from the operators: each module is one subject area."""
