"""Column expressions shared by the operators: text cleaning, tiers, rates and keyed draws."""
