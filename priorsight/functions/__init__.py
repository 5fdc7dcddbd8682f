"""Column expressions shared by the operators: cleaning, exact rounding, UTC calendar."""
