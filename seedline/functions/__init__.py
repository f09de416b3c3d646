"""Column expressions shared by the operators: seeds, dates, rates, text and tail probabilities."""
