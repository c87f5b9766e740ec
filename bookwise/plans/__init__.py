"""Business jobs built from the operators: warehouse loads, marts, reports."""
